"""Filter sets: per-table ANDs of list, numeric-range and date-range conditions.

A filter set describes the conditions one table's rows must meet *on the same
row*.  Conditions compare exactly (text case and spaces matter) and a null
value fails every condition.  An empty value list means "no condition".
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class InList:
    """``column`` is one of ``values``; an empty list is no condition."""

    column: str
    values: tuple

    kind = "list"

    def predicate(self) -> Column:
        return F.col(self.column).isin(list(self.values))

    def is_noop(self) -> bool:
        return len(self.values) == 0

    def to_sql(self) -> str:
        return f"{self.column} IN ({', '.join(_sql_literal(v) for v in self.values)})"


@dataclass(frozen=True)
class Between:
    """Numeric range, both ends included."""

    column: str
    low: float
    high: float

    kind = "range"

    def predicate(self) -> Column:
        return F.col(self.column).between(F.lit(self.low), F.lit(self.high))

    def is_noop(self) -> bool:
        return False

    def to_sql(self) -> str:
        return f"{self.column} BETWEEN {self.low} AND {self.high}"


@dataclass(frozen=True)
class DateBetween:
    """Date range, both ends included."""

    column: str
    start: _dt.date
    end: _dt.date

    kind = "date"

    def predicate(self) -> Column:
        return F.col(self.column).between(F.lit(_as_date(self.start)), F.lit(_as_date(self.end)))

    def is_noop(self) -> bool:
        return self.start is None or self.end is None

    def to_sql(self) -> str:
        return f"{self.column} BETWEEN DATE '{_as_date(self.start)}' AND DATE '{_as_date(self.end)}'"


def _as_date(value) -> _dt.date:
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return value


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def passes_sql(conditions) -> str:
    """SQL text of :func:`passes` (for reference queries): null fails."""
    if not conditions:
        return "true"
    return "coalesce(" + " AND ".join(f"({c.to_sql()})" for c in conditions) + ", false)"


def in_list(column: str, *values) -> InList:
    return InList(column, tuple(values))


def between(column: str, low, high) -> Between:
    return Between(column, low, high)


def date_between(column: str, start, end) -> DateBetween:
    return DateBetween(column, _as_date(start), _as_date(end))


def active(conditions, bounds: dict | None = None) -> list:
    """Drop conditions that restrict nothing.

    Empty lists and half-entered date ranges are always dropped.  When the
    current facet ``bounds`` (``{column: (low, high)}``) are given, a range equal
    to them is dropped too, as a screen does when a slider is left at its ends.
    """
    kept = []
    for cond in conditions or ():
        if cond.is_noop():
            continue
        if bounds and cond.kind == "range" and cond.column in bounds:
            low, high = bounds[cond.column]
            if cond.low == low and cond.high == high:
                continue
        if bounds and cond.kind == "date" and cond.column in bounds:
            if (cond.start, cond.end) == tuple(_as_date(x) for x in bounds[cond.column]):
                continue
        kept.append(cond)
    return kept


def passes(conditions) -> Column:
    """A non-null boolean: true when the row meets every condition (null fails)."""
    preds = [F.coalesce(c.predicate(), F.lit(False)) for c in conditions]
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def filter_all(df, conditions, bounds: dict | None = None):
    """Keep the rows meeting every active condition; no condition keeps all rows."""
    conds = active(conditions, bounds)
    if not conds:
        return df
    # Plain predicates: a null already fails a filter, and these reach the Parquet scan.
    return df.filter(reduce(lambda a, b: a & b, [c.predicate() for c in conds]))
