"""Metrics over pattern matches that say why they could not be computed.

A metric is a pair of columns, its value and the cause of a failure, plus the
per-sequence aggregates that both rest on.  Python operators combine metrics:
a failed operand fails the result with the same cause, a value that is merely
missing gives a missing result.  All metrics of a match are computed in one
pass over the events, so a tag may span any number of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import payload as P
from reelhouse.functions.instants import millis_between
from reelhouse.operators.patterns import Sequences

NO_TAG = "tag not defined"
NO_EVENT = "index out of range"
NO_NUMBER = "non-numeric operand"
NO_DIVISOR = "division by zero"
NO_FUNCTION = "function not defined"

_NUMBERS = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")

FUNCTIONS: dict[str, Callable[..., Column]] = {
    "abs": F.abs, "round": lambda x: F.bround(x, 0), "floor": F.floor, "ceiling": F.ceil, "log": F.log10,
    "lower": F.lower, "upper": F.upper, "strlen": F.length, "like": F.like, "similar": F.regexp_like,
    "concat": lambda *parts: F.concat(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts]),
    "coalesce": F.coalesce, "if": lambda c, a, b: F.when(c, a).otherwise(b), "now": F.current_timestamp,
}


def _first_cause(*causes: Column) -> Column:
    return F.coalesce(*causes, F.lit(None).cast("string"))


@dataclass(frozen=True, eq=False)
class Metric:
    value: Column
    cause: Column = field(default_factory=lambda: F.lit(None).cast("string"))
    aggregates: dict[str, Column] = field(default_factory=dict)
    tags: frozenset[str] = frozenset()

    def __add__(self, other): return combined(lambda a, b: a + b, self, other)
    def __sub__(self, other): return combined(lambda a, b: a - b, self, other)
    def __mul__(self, other): return combined(lambda a, b: a * b, self, other)
    def __pow__(self, other): return combined(F.pow, self, other)
    def __lt__(self, other): return combined(lambda a, b: a < b, self, other)
    def __le__(self, other): return combined(lambda a, b: a <= b, self, other)
    def __gt__(self, other): return combined(lambda a, b: a > b, self, other)
    def __ge__(self, other): return combined(lambda a, b: a >= b, self, other)
    def __eq__(self, other): return combined(lambda a, b: a == b, self, other)
    def __ne__(self, other): return combined(lambda a, b: a != b, self, other)
    def __and__(self, other): return combined(lambda a, b: a & b, self, other)
    def __or__(self, other): return combined(lambda a, b: a | b, self, other)
    def __invert__(self): return combined(lambda a: ~a, self)

    def __truediv__(self, other):
        return combined(F.try_divide, self, other, check=lambda a, b: F.when(b == 0, F.lit(NO_DIVISOR)))


def combined(function: Callable[..., Column], *parts, check: Callable[..., Column] | None = None) -> Metric:
    """A function of metrics and plain values; ``check`` may name a failure of its own."""
    metrics = [p if isinstance(p, Metric) else Metric(F.lit(p)) for p in parts]
    values = [m.value for m in metrics]
    cause = _first_cause(*(m.cause for m in metrics), *([check(*values)] if check else []))
    return Metric(F.when(cause.isNull(), function(*values)), cause,
                  reduce(lambda a, b: a | b, (m.aggregates for m in metrics), {}), frozenset().union(*(m.tags for m in metrics)))


def call(name: str, *parts) -> Metric:
    """A function by name; one that is not known fails."""
    if name in FUNCTIONS:
        return combined(FUNCTIONS[name], *parts)
    return combined(lambda *values: F.lit(None), *parts, check=lambda *values: F.lit(NO_FUNCTION))


def minutes_between(later: Metric, earlier: Metric) -> Metric:
    """The time between two events in minutes, from whole milliseconds."""
    return combined(lambda a, b: millis_between(a, b) / 60_000, later, earlier)


@dataclass(frozen=True)
class Tag:
    """The events of a match that one tag covers; the first is 0, the last -1."""

    name: str

    def _edges(self) -> tuple[Column, Column]:
        return F.col(f"{self.name.lower()}_from"), F.col(f"{self.name.lower()}_to")

    def _metric(self, value: Column, *causes: Column, **aggregates: Column) -> Metric:
        missing = F.when(self._edges()[0].isNull(), F.lit(NO_TAG))
        cause = _first_cause(missing, *causes)
        return Metric(F.when(cause.isNull(), value), cause, aggregates, frozenset({self.name}))

    def _event(self, what: str, k: int, read: Column, *causes: Callable[[Column], Column]) -> Metric:
        first, end = self._edges()
        at = first + k if k >= 0 else end + k
        name = f"{self.name}_{k}_{what}".replace("-", "m").replace(".", "_").replace("$", "")
        absent = F.when((at < first) | (at >= end), F.lit(NO_EVENT))
        return self._metric(F.col(f"`{name}`"), absent, *(c(F.col(f"`{name}`")) for c in causes),
                            **{name: F.max(F.when(F.col("pos") == at, read))})

    def count(self) -> Metric:
        """How many events the tag covers."""
        first, end = self._edges()
        return self._metric(end - first)

    def time(self, k: int) -> Metric:
        """The time of an event."""
        return self._event("time", k, F.col("kafka_timestamp"))

    def text(self, k: int, path: str) -> Metric:
        """The text at a payload path of an event."""
        return self._event(f"text{path}", k, P.json_text("kafka_value", path))

    def number(self, k: int, path: str) -> Metric:
        """The number at a payload path of an event; anything else there fails, a missing value does not."""
        found = self._event(f"number{path}", k, F.struct(P.json_number("kafka_value", path).alias("number"), _odd(path).alias("odd")),
                            lambda event: F.when(event["odd"], F.lit(NO_NUMBER)))
        return combined(lambda event: event["number"], found)

    def total(self, path: str, function: Callable[[Column], Column] = F.sum, every: bool = False) -> Metric:
        """The sum, or another aggregate, of the numbers at a payload path.

        It fails if anything else is there, and with ``every`` also if an event lacks the number.
        """
        first, end = self._edges()
        inside, number = (F.col("pos") >= first) & (F.col("pos") < end), P.json_number("kafka_value", path)
        odd = number.isNull() if every else _odd(path)
        name = f"{self.name}_{function.__name__}{path}".replace(".", "_").replace("$", "")
        return self._metric(F.col(f"`{name}`"), F.when(F.col(f"`{name}_odd`"), F.lit(NO_NUMBER)),
                            **{name: function(F.when(inside, number)), f"{name}_odd": F.bool_or(inside & odd)})


def _odd(path: str) -> Column:
    """Whether something other than a number stands at a payload path."""
    kind = P.json_kind("kafka_value", path)
    return F.coalesce(~(kind.isin("VOID", *_NUMBERS) | kind.startswith("DECIMAL")), F.lit(False))


def evaluate(seqs: Sequences, matches: DataFrame, metrics: dict[str, Metric]) -> DataFrame:
    """One row for each sequence of ``matches`` and each metric: ``metric``, ``value`` as double, and ``cause``.

    ``matches`` has the keys and ``<tag>_from`` and ``<tag>_to`` for each tag,
    null where a sequence has no match.  Tags that it lacks are not defined.
    """
    for tag in sorted(frozenset().union(*(m.tags for m in metrics.values()))):
        for column in (f"{tag.lower()}_from", f"{tag.lower()}_to"):
            if column not in matches.columns:
                matches = matches.withColumn(column, F.lit(None).cast("int"))
    edges = [c for c in matches.columns if c.endswith(("_from", "_to"))]
    aggregates = reduce(lambda a, b: a | b, (m.aggregates for m in metrics.values()), {})
    found = matches.select(*seqs.keys, *edges)
    if aggregates:
        events = seqs.events.join(found.where(reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in edges))), seqs.keys)
        found = found.join(events.groupBy(*seqs.keys).agg(*[a.alias(name) for name, a in aggregates.items()]), seqs.keys, "left")
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), m.value.cast("double").alias("value"), m.cause.alias("cause"))
                     for name, m in metrics.items()])
    return found.select(*seqs.keys, F.inline(rows))
