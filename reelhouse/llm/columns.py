"""Keep columns of the caller out of the way of those that an operator works with."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, names: list[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The documents with their columns of these names renamed, and a function that restores names and order."""
    taken = {c: f"_own_{c}" for c in docs.columns if c.lower() in names}

    def restore(result: DataFrame) -> DataFrame:
        return result.drop(*taken).withColumnsRenamed({own: c for c, own in taken.items()}).select(docs.columns)

    return docs.withColumnsRenamed(taken), restore
