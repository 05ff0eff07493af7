"""Instant formatting and millisecond arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(ts: Column | str) -> Column:
    """ISO-8601 UTC text with 'Z' and only the fraction digits needed (0, 3 or 6).

    Assumes the session time zone is UTC (see :mod:`reelhouse.session`).
    """
    t = _col(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    return (F.when(t.isNull(), F.lit(None))
            .when(micros == 0, F.concat(base, F.lit("Z")))
            .when(F.pmod(micros, F.lit(1000)) == 0,
                  F.concat(base, F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0"), F.lit("Z")))
            .otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"), F.lit("Z"))))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds, truncated."""
    return F.unix_millis(_col(ts))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (F.when(diff >= 0, F.floor(diff / 1000)).otherwise(-F.floor(-diff / 1000))).cast("bigint")


def at_most(later: Column | str, earlier: Column | str, ms: int) -> Column:
    """Whether ``later - earlier`` is within ``ms`` milliseconds, to the microsecond."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier)) <= F.lit(ms * 1000)


def add_millis(ts: Column | str, ms: int | Column) -> Column:
    """Timestamp plus a number of milliseconds."""
    m = F.lit(ms) if isinstance(ms, int) else ms
    return F.timestamp_micros(F.unix_micros(_col(ts)) + m.cast("bigint") * 1000)
