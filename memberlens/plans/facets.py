"""Filter choices for the segment screen ("facets").

Each facet is computed under every filter of its table *except those on its
own column*, so the choices cascade within a table but never across tables:

* list facets honour the other list, range and date conditions,
* numeric bounds honour the other list and range conditions (dates ignored),
* date bounds honour the other list conditions only.

The whole panel is one plan with at most two scans per table: every row gets
one "passes the other filters" flag per facet, list values are exploded into
``(column, value)`` pairs and de-duplicated, and all bounds come from a single
conditional ``min``/``max`` aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions import filters as flt


@dataclass(frozen=True)
class Catalogue:
    """The filterable columns of one table."""

    lists: tuple
    ranges: tuple
    dates: tuple


# The segment screen's filterable columns per table.
CATALOGUE = {
    "members": Catalogue(
        lists=("membership_rank", "membership_status", "gender", "prefecture", "city", "occupation",
               "income_range", "enrollment_channel", "dm_consent_flag", "app_usage_flag"),
        ranges=("age", "total_points"), dates=()),
    "pos_lines": Catalogue(
        lists=("channel_type", "partner_name", "store_name", "product_category", "product_name", "payment_method"),
        ranges=("total_amount", "quantity"), dates=("transaction_date",)),
    "point_ledger": Catalogue(
        lists=("event_type", "source_type", "source_detail"),
        ranges=("points", "balance_after"), dates=("event_date",)),
}


# Kinds of conditions that a facet's choices depend on, for list, numeric and date facets.
LIST_FILTERS, RANGE_FILTERS, DATE_FILTERS = ("list", "range", "date"), ("list", "range"), ("list",)


def _others(conditions, column: str, kinds) -> list:
    return [c for c in flt.active(conditions) if c.column != column and c.kind in kinds]


def list_flag(conditions, column: str) -> Column:
    return flt.passes(_others(conditions, column, LIST_FILTERS))


def range_flag(conditions, column: str) -> Column:
    return flt.passes(_others(conditions, column, RANGE_FILTERS))


def date_flag(conditions, column: str) -> Column:
    return flt.passes(_others(conditions, column, DATE_FILTERS))


def facet_values(df: DataFrame, column: str, conditions) -> DataFrame:
    """Distinct non-null values of ``column`` among rows passing the other conditions."""
    return (flt.filter_all(df, _others(conditions, column, LIST_FILTERS)).where(F.col(column).isNotNull())
            .select(F.col(column).alias("value")).distinct())


def facet_numeric_range(df: DataFrame, column: str, conditions) -> DataFrame:
    """Min and max of ``column`` under the other list and range conditions; 0 and 0 when none pass."""
    rows = flt.filter_all(df, _others(conditions, column, RANGE_FILTERS))
    return rows.agg(F.coalesce(F.min(column), F.lit(0)).cast("long").alias("min_value"),
                    F.coalesce(F.max(column), F.lit(0)).cast("long").alias("max_value"))


def facet_date_range(df: DataFrame, column: str, conditions) -> DataFrame:
    """Earliest and latest ``column`` under the other list conditions; nulls when none pass."""
    rows = flt.filter_all(df, _others(conditions, column, DATE_FILTERS))
    return rows.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def facet_panel(tables: dict, filters: dict, catalogue: dict = CATALOGUE) -> DataFrame:
    """Every facet of every table at once.

    ``tables`` and ``filters`` map table names to DataFrames and condition
    lists.  Output: ``table_name, column_name, kind, value, min_value,
    max_value``, all text (dates as YYYY-MM-DD).
    """
    parts = []
    for name, cat in catalogue.items():
        df = tables[name]
        conds = filters.get(name, ())
        if cat.lists:
            pairs = F.array(*[
                F.when(list_flag(conds, c) & F.col(c).isNotNull(),
                       F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
                for c in cat.lists])
            values = (df.select(F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("_p"))
                      .select("_p.column_name", "_p.value").distinct()
                      .select(F.lit(name).alias("table_name"), "column_name", F.lit("list").alias("kind"),
                              "value", F.lit(None).cast("string").alias("min_value"),
                              F.lit(None).cast("string").alias("max_value")))
            parts.append(values)
        bounds = []
        for c in cat.ranges:
            flag = range_flag(conds, c)
            bounds += [F.min(F.when(flag, F.col(c))).alias(f"{c}__min"), F.max(F.when(flag, F.col(c))).alias(f"{c}__max")]
        for c in cat.dates:
            flag = date_flag(conds, c)
            bounds += [F.min(F.when(flag, F.col(c))).alias(f"{c}__min"), F.max(F.when(flag, F.col(c))).alias(f"{c}__max")]
        if bounds:
            one = df.agg(*bounds)
            entries = []
            for c in cat.ranges:
                entries.append(F.struct(F.lit(c).alias("column_name"), F.lit("range").alias("kind"),
                                        F.coalesce(F.col(f"{c}__min").cast("long"), F.lit(0)).cast("string").alias("lo"),
                                        F.coalesce(F.col(f"{c}__max").cast("long"), F.lit(0)).cast("string").alias("hi")))
            for c in cat.dates:
                entries.append(F.struct(F.lit(c).alias("column_name"), F.lit("date").alias("kind"),
                                        F.date_format(F.col(f"{c}__min"), "yyyy-MM-dd").alias("lo"),
                                        F.date_format(F.col(f"{c}__max"), "yyyy-MM-dd").alias("hi")))
            parts.append(one.select(F.explode(F.array(*entries)).alias("_e")).select(
                F.lit(name).alias("table_name"), "_e.column_name", "_e.kind",
                F.lit(None).cast("string").alias("value"), F.col("_e.lo").alias("min_value"),
                F.col("_e.hi").alias("max_value")))
    return reduce(DataFrame.unionByName, parts)


FACET_VALUES_SQL = """SELECT DISTINCT partner_name AS value FROM pos_lines
WHERE coalesce(channel_type IN ('store') AND total_amount BETWEEN 100 AND 5000, false)
  AND partner_name IS NOT NULL"""

FACET_NUMERIC_RANGE_SQL = """SELECT CAST(coalesce(min(total_amount), 0) AS BIGINT) AS min_value,
       CAST(coalesce(max(total_amount), 0) AS BIGINT) AS max_value
FROM pos_lines WHERE coalesce(channel_type IN ('online') AND quantity BETWEEN 1 AND 1, false)"""

FACET_DATE_RANGE_SQL = """SELECT min(event_date) AS min_date, max(event_date) AS max_date
FROM point_ledger WHERE coalesce(event_type IN ('expire'), false)"""


def facet_panel_sql(filters: dict, catalogue: dict = CATALOGUE) -> str:
    """Reference SQL of :func:`facet_panel` (DuckDB dialect)."""
    parts = []
    for name, cat in catalogue.items():
        conds = flt.active(filters.get(name, ()))
        for c in cat.lists:
            where = flt.passes_sql(_others(conds, c, ("list", "range", "date")))
            parts.append(f"SELECT DISTINCT '{name}' AS table_name, '{c}' AS column_name, 'list' AS kind, "
                         f"CAST({c} AS VARCHAR) AS value, CAST(NULL AS VARCHAR) AS min_value, "
                         f"CAST(NULL AS VARCHAR) AS max_value FROM {name} WHERE {where} AND {c} IS NOT NULL")
        for c in cat.ranges:
            where = flt.passes_sql(_others(conds, c, ("list", "range")))
            parts.append(f"SELECT '{name}', '{c}', 'range', NULL, "
                         f"CAST(CAST(coalesce(min({c}), 0) AS BIGINT) AS VARCHAR), "
                         f"CAST(CAST(coalesce(max({c}), 0) AS BIGINT) AS VARCHAR) FROM {name} WHERE {where}")
        for c in cat.dates:
            where = flt.passes_sql(_others(conds, c, ("list",)))
            parts.append(f"SELECT '{name}', '{c}', 'date', NULL, strftime(min({c}), '%Y-%m-%d'), "
                         f"strftime(max({c}), '%Y-%m-%d') FROM {name} WHERE {where}")
    return "\nUNION ALL\n".join(parts)


def _default_panel_filters() -> dict:
    from memberlens.plans.segments import DEFAULT_FILTERS

    return {"members": DEFAULT_FILTERS.members, "pos_lines": DEFAULT_FILTERS.lines,
            "point_ledger": DEFAULT_FILTERS.ledger}


FACET_PANEL_SQL = facet_panel_sql(_default_panel_filters())
