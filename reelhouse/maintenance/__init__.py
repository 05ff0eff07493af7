"""Table maintenance: retention, erasure, truncation, compaction, snapshots, run history."""
