"""The segment funnel straight from the filter screen's settings.

A screen hands over every control, also those that nobody touched.  A range that
still equals its bounds is such a control and must not filter: it would drop rows
without a value.  The bounds depend on the other settings, so they are subqueries of
the same plan and never reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions import filters as flt
from memberlens.plans import facets
from memberlens.plans.segments import KEY, STAGE_NAMES, SegmentFilters


@dataclass(frozen=True)
class AtBounds:
    """A range control left at both ends."""

    column: str

    kind = "untouched"

    def is_noop(self) -> bool:
        return True


DEFAULT_SETTINGS = SegmentFilters(
    members=(flt.in_list("membership_rank", "gold", "silver"), flt.in_list("gender"), AtBounds("age")),
    lines=(AtBounds("transaction_date"),),
    ledger=(flt.in_list("event_type", "redeem"), flt.date_between("event_date", "2025-01-01", None)),
)


def _at_bounds(table: DataFrame, setting, settings) -> Column:
    """Whether a range equals the bounds that its column has under the table's other settings."""
    if setting.kind == "range":
        bounds = facets.facet_numeric_range(table, setting.column, settings)
        return bounds.select(F.coalesce((F.col("min_value") == setting.low) & (F.col("max_value") == setting.high), F.lit(False))).scalar()
    bounds = facets.facet_date_range(table, setting.column, settings)
    return bounds.select(F.coalesce((F.col("min_date") == F.lit(setting.start)) & (F.col("max_date") == F.lit(setting.end)), F.lit(False))).scalar()


def _stage(table: DataFrame, settings) -> tuple[DataFrame, Column]:
    """The rows that pass a table's active settings, and how many are active."""
    entered = flt.active(settings)
    lists, ranges = [s for s in entered if s.kind == "list"], [s for s in entered if s.kind != "list"]
    rows, count = flt.filter_all(table, lists), F.lit(len(lists))
    for setting in ranges:
        untouched = _at_bounds(table, setting, settings)
        rows = rows.where(untouched | setting.predicate())
        count = count + F.when(untouched, 0).otherwise(1)
    return rows, count


def screen_funnel(members: DataFrame, lines: DataFrame, ledger: DataFrame, settings: SegmentFilters = DEFAULT_SETTINGS) -> DataFrame:
    """Members left and active filters after each stage: all, member, purchase, point.

    Inactive are empty lists, date ranges lacking an end and ranges equal to their
    bounds.  A stage without active filters stops nobody.
    """
    left, counts = members.select(KEY), [F.lit(0)]
    for number, (table, of_table) in enumerate(((members, settings.members), (lines, settings.lines), (ledger, settings.ledger)), 1):
        rows, active = _stage(table, of_table)
        counts.append(active)
        if flt.active(of_table):  # otherwise the table need not be read
            left = left.join(rows.select(KEY).distinct().withColumn(f"_{number}", F.lit(True)), KEY, "left")
            left = left.withColumn(f"_{number}", F.col(f"_{number}").isNotNull() | (active == 0))
        else:
            left = left.withColumn(f"_{number}", F.lit(True))
    passed = [reduce(lambda a, b: a & b, [F.col(f"_{n}") for n in range(1, stage + 1)], F.lit(True)) for stage in range(4)]
    row = left.agg(*[F.count_if(p).alias(f"left_{stage}") for stage, p in enumerate(passed)])
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("stage_name"), counts[stage].cast("int").alias("active_filters"),
                                F.col(f"left_{stage}").alias("members_left")) for stage, name in enumerate(STAGE_NAMES)])
    return row.select(F.explode(stages).alias("s")).select("s.*")


SCREEN_FUNNEL_SQL = """WITH f AS (
  SELECT membership_rank IN ('gold', 'silver') AS fm,
         customer_id IN (SELECT customer_id FROM point_ledger WHERE event_type = 'redeem') AS fg FROM members),
c AS (SELECT count(*) AS s0, count(*) FILTER (WHERE fm) AS s1, count(*) FILTER (WHERE fm AND fg) AS s3 FROM f)
SELECT 0 AS stage, 'all' AS stage_name, 0 AS active_filters, s0 AS members_left FROM c
UNION ALL SELECT 1, 'member', 1, s1 FROM c UNION ALL SELECT 2, 'purchase', 0, s1 FROM c UNION ALL SELECT 3, 'point', 1, s3 FROM c"""
