"""Message predicates over payload and envelope fields.

Leaves read a field by path (see :func:`reelhouse.functions.payload.field`)
and never yield null: a missing field makes EQ, GT, LT, CONTAINS and MATCHES
false and NEQ, GTE, LTE true, so a predicate tree folds into one boolean
Column with plain ``& | ~``.  EQ compares numerically when both sides are
numbers (numeric text counts), else as exact text.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.payload import field


def _numeric(c: Column) -> Column:
    return F.try_cast(c, "double") if hasattr(F, "try_cast") else c.try_cast("double")


@dataclass(frozen=True)
class Leaf:
    """One comparison on a field.  ``missing="exclude"`` makes a missing field fail every
    comparison (plain SQL null handling) instead of the default rules above."""

    path: str
    op: str
    value: Any = None
    missing: str = "default"

    def column(self, resolve=field) -> Column:
        f = resolve(self.path)
        op = self.op.upper()
        if op == "IS_NULL":
            return f.isNull()
        if op == "IS_NOT_NULL":
            return f.isNotNull()
        if op in ("EQ", "NEQ"):
            eq = _equals(f, self.value)
            if op == "NEQ" and self.missing == "exclude":
                return f.isNotNull() & ~eq
            return eq if op == "EQ" else ~eq
        if op in ("GT", "GTE", "LT", "LTE"):
            cmp = _compare(f, self.value, op)
            if self.missing == "exclude":
                return F.coalesce(cmp, F.lit(False))
            return F.coalesce(cmp, F.lit(op in ("GTE", "LTE")))
        if op == "CONTAINS":
            return F.coalesce(f.contains(str(self.value)), F.lit(False))
        if op == "MATCHES":
            return F.coalesce(f.rlike(str(self.value)), F.lit(False))
        raise ValueError(f"unknown operator {self.op!r}")


def _equals(f: Column, value: Any) -> Column:
    if value is None:
        return f.isNull()
    if isinstance(value, bool):
        return F.coalesce(f == F.lit("true" if value else "false"), F.lit(False))
    if isinstance(value, (int, float)):
        return F.coalesce(_numeric(f) == F.lit(float(value)), F.lit(False))
    text = str(value)
    try:
        as_number = float(text)
    except ValueError:
        as_number = None
    exact = f == F.lit(text)
    if as_number is not None:
        return F.coalesce(exact | (_numeric(f) == F.lit(as_number)), F.lit(False))
    return F.coalesce(exact, F.lit(False))


def _compare(f: Column, value: Any, op: str) -> Column:
    try:
        lit = F.lit(float(value))
        left = _numeric(f)
    except (TypeError, ValueError):
        lit = F.lit(str(value))
        left = f
    return {"GT": left > lit, "GTE": left >= lit, "LT": left < lit, "LTE": left <= lit}[op]


@dataclass(frozen=True)
class And:
    parts: tuple = dc_field(default_factory=tuple)

    def column(self, resolve=field) -> Column:
        out = F.lit(True)
        for p in self.parts:
            out = out & p.column(resolve)
        return out


@dataclass(frozen=True)
class Or:
    parts: tuple = dc_field(default_factory=tuple)

    def column(self, resolve=field) -> Column:
        out = F.lit(False)
        for p in self.parts:
            out = out | p.column(resolve)
        return out


@dataclass(frozen=True)
class Not:
    part: Any

    def column(self, resolve=field) -> Column:
        return ~self.part.column(resolve)


def leaf(path: str, op: str, value: Any = None) -> Leaf:
    return Leaf(path, op, value)


def all_of(*parts) -> And:
    return And(tuple(parts))


def any_of(*parts) -> Or:
    return Or(tuple(parts))


def negate(part) -> Not:
    return Not(part)
