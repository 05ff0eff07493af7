"""Storage: file-system access, segment tables, archive layout, scans and exports."""
