"""Header list helpers.

Headers are ``array<struct<key, value>>`` in arrival order; a key may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def headers_get(headers: Column | str, key: str) -> Column:
    """Value of the first header whose key equals ``key`` exactly, else null."""
    h = _col(headers)
    return F.get(F.filter(h, lambda x: x["key"] == F.lit(key)), 0)["value"]


def headers_get_all(headers: Column | str, key: str) -> Column:
    """All values of headers with ``key``, in order; empty when none, null for null headers."""
    h = _col(headers)
    return F.transform(F.filter(h, lambda x: x["key"] == F.lit(key)), lambda x: x["value"])


def headers_put(headers: Column | str, key: str, value: Column | str) -> Column:
    """Append one header (duplicates allowed); null headers count as empty."""
    h = F.coalesce(_col(headers), F.array().cast("array<struct<key:string,value:string>>"))
    v = F.lit(value) if isinstance(value, str) else value
    return F.array_append(h, F.struct(F.lit(key).alias("key"), v.cast("string").alias("value")))


def headers_remove(headers: Column | str, key: str) -> Column:
    """Drop every header with ``key``."""
    return F.filter(_col(headers), lambda x: x["key"].isNull() | (x["key"] != F.lit(key)))


def headers_has(headers: Column | str, key: str) -> Column:
    """True when a header with ``key`` exists (false for null headers)."""
    return F.coalesce(F.exists(_col(headers), lambda x: x["key"] == F.lit(key)), F.lit(False))


def headers_to_map(headers: Column | str) -> Column:
    """Map of header key to value; the last value of a repeated key wins.

    Empty headers give an empty map and null headers give null.
    """
    h = _col(headers)
    last_of_key = F.filter(
        h,
        lambda x, i: x["key"].isNotNull()
        & ~F.exists(F.slice(h, i + 2, F.size(h)), lambda y: y["key"] == x["key"]),
    )
    return F.map_from_entries(last_of_key)


ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def header_text(value: Column | str) -> Column:
    """Header bytes as UTF-8 text when valid, base64 otherwise, '' for null or empty."""
    v = _col(value)
    text = F.when(F.is_valid_utf8(v), v.cast("string")).otherwise(F.regexp_replace(F.base64(v), "[\\r\\n]", ""))
    return F.when(v.isNull() | (F.length(v) == 0), F.lit("")).otherwise(text)


def shift_instant_headers(headers: Column | str, shift_ms: int) -> Column:
    """Headers whose value is an ISO-8601 instant, moved by ``shift_ms``; others unchanged."""
    from reelhouse.functions.instants import add_millis, iso_instant

    def shift(h):
        is_instant = F.coalesce(h["value"].rlike(ISO_INSTANT), F.lit(False))
        moved = iso_instant(add_millis(F.to_timestamp(h["value"]), shift_ms))
        return F.struct(h["key"].alias("key"), F.when(is_instant, moved).otherwise(h["value"]).alias("value"))

    return F.transform(_col(headers), shift)
