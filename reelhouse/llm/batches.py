"""How much memory Python workers take: rows handed over at once, and memory that is given back."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_small(spark: SparkSession) -> None:
    """Let tasks take at most ``ROWS`` rows at once; texts are long, and Spark's default of 10 000 fills an executor."""
    if not 0 < int(spark.conf.get(_SETTING)) <= ROWS:
        spark.conf.set(_SETTING, ROWS)


# Python workers with these settings return freed memory to the system at once.
_GIVE_BACK = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "1", "MALLOC_MMAP_THRESHOLD_": str(1 << 18),
              "MALLOC_TRIM_THRESHOLD_": str(1 << 22)}


def sparing(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage of a pipeline, ``(spark, ...)``, whose Python workers take little memory and keep none.

    Spark keeps workers for later tasks, and what they have freed but not
    returned adds up from stage to stage.
    """
    @wraps(stage)
    def run(spark: SparkSession, *args) -> DataFrame:
        keep_small(spark)
        environment = spark.sparkContext.environment
        before = dict(environment)
        environment.update(_GIVE_BACK)
        try:
            return stage(spark, *args)
        finally:
            environment.clear()
            environment.update(before)

    return run
