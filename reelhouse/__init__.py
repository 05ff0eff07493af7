"""reelhouse: a Spark-native archive for recorded message streams.

Producers write messages to topics; the recorder appends them to a raw table
(`topic_records`) and, routed by id rules, to a per-entity table
(`entity_records`), and keeps an entity registry (`known_entities`).  This
package reads those tables back at scale (deduplicated replays, keyset pages,
per-entity histories), folds entity histories into state, diffs, timelines and
portraits, runs ordered-pattern and funnel queries over every entity in one
job, applies message transforms as DataFrame columns, prepares replays to other
topics and maintains the tables (retention, erasure, compaction, snapshots).

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"


def _ship_with_jobs() -> None:
    """Pickle this package's functions by value so executors need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_jobs()
