"""Scans that do not rely on the archive's manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_all_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below ``root``, recursively, columns unioned by name.

    Columns missing from a file read as null; ``_file`` names the source file.
    Partition folders are not interpreted, so a damaged layout still reads.
    """
    return (spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(root)
            .withColumn("_file", F.input_file_name()))


def schema_drift(declared: T.StructType, found: T.StructType) -> list[tuple[str, str]]:
    """Column names present on one side only: missing_in_files or extra_in_files."""
    d = [f.name for f in declared.fields]
    s = [f.name for f in found.fields]
    out = [(c, "missing_in_files") for c in d if c not in s]
    out += [(c, "extra_in_files") for c in s if c not in d]
    return out
