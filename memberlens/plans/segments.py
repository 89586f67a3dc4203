"""Member segments: per-table filter sets intersected by member, funnels and previews.

A segment is a one-column DataFrame of distinct ``customer_id`` values that
stays on the executors; intersections are semi joins and funnel counts come
from one aggregate over per-member flags.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, field

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions import filters as flt
from memberlens.operators.dedup import current_lines
from memberlens.plans.sql_common import current_lines_cte, latest_balance_cte
from memberlens.schemas import EXPORT_PROFILE, SHORT_PROFILE
from memberlens.operators.balance import latest_balance
from memberlens.operators.components import components
from memberlens.session import write_mode

REFERENCE_DATE = _dt.date(2026, 3, 15)
KEY = "customer_id"


@dataclass(frozen=True)
class SegmentFilters:
    """One filter set per table; an empty set does not restrict."""

    members: tuple = field(default_factory=tuple)
    lines: tuple = field(default_factory=tuple)
    ledger: tuple = field(default_factory=tuple)


# The segment screen's standard example: gold and silver members aged 30-59 who
# bought online in 2024-2025 and have redeemed points.
DEFAULT_FILTERS = SegmentFilters(
    members=(flt.in_list("membership_rank", "gold", "silver"), flt.between("age", 30, 59)),
    lines=(flt.in_list("channel_type", "online"), flt.date_between("transaction_date", "2024-01-01", "2025-12-31")),
    ledger=(flt.in_list("event_type", "redeem"),),
)


def segment_keys(df: DataFrame, conditions, bounds: dict | None = None) -> DataFrame:
    """Distinct members with at least one row meeting every condition on the same row."""
    return flt.filter_all(df, conditions, bounds).select(KEY).distinct()


SEGMENT_KEYS_SQL = """SELECT DISTINCT customer_id FROM pos_lines
WHERE channel_type IN ('online', 'store') AND total_amount BETWEEN 1000 AND 50000
  AND transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"""


def _member_stage_flags(members: DataFrame, lines: DataFrame, ledger: DataFrame,
                        filters: SegmentFilters) -> DataFrame:
    """Per member of ``members``: passes the member set, has a passing line, has a passing ledger row.

    An unfiltered table passes everyone.  Fact tables are reduced to distinct
    passing keys before the joins, so every join moves at most one row per
    member and side.
    """
    base = members.select(KEY, flt.passes(flt.active(filters.members)).alias("_m"))
    cols = ["_m"]
    for name, df, conds in (("_l", lines, filters.lines), ("_g", ledger, filters.ledger)):
        conds = flt.active(conds)
        if conds:
            keys = segment_keys(df, conds).withColumn(name, F.lit(True))
            base = base.join(keys, KEY, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
        else:
            base = base.withColumn(name, F.lit(True))
        cols.append(name)
    return base


def segment_intersect(members: DataFrame, lines: DataFrame, ledger: DataFrame,
                      filters: SegmentFilters = DEFAULT_FILTERS) -> DataFrame:
    """Members passing the member set and owning a passing row in each filtered fact table."""
    seg = members.select(KEY)
    if flt.active(filters.members):
        seg = flt.filter_all(members, filters.members).select(KEY)
    for df, conds in ((lines, filters.lines), (ledger, filters.ledger)):
        if flt.active(conds):
            seg = seg.join(segment_keys(df, conds), KEY, "left_semi")
    return seg.distinct()


SEGMENT_INTERSECT_SQL = """SELECT DISTINCT customer_id FROM members
WHERE membership_rank IN ('gold', 'silver') AND age BETWEEN 30 AND 59
  AND customer_id IN (SELECT customer_id FROM pos_lines WHERE channel_type IN ('online')
                      AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31')
  AND customer_id IN (SELECT customer_id FROM point_ledger WHERE event_type IN ('redeem'))"""

STAGE_NAMES = ("all", "member", "purchase", "point")


def stage_counts(members: DataFrame, lines: DataFrame, ledger: DataFrame,
                 filters: SegmentFilters = DEFAULT_FILTERS) -> DataFrame:
    """One row: members left after each stage (``s0``..``s3``)."""
    flags = _member_stage_flags(members, lines, ledger, filters)
    m, lf, g = F.col("_m"), F.col("_l"), F.col("_g")
    return flags.agg(F.count(F.lit(1)).alias("s0"), F.count_if(m).alias("s1"),
                     F.count_if(m & lf).alias("s2"), F.count_if(m & lf & g).alias("s3"))


def segment_funnel(members: DataFrame, lines: DataFrame, ledger: DataFrame,
                   filters: SegmentFilters = DEFAULT_FILTERS) -> DataFrame:
    """Funnel: members left, dropped and percent of the initial total after each stage."""
    counts = stage_counts(members, lines, ledger, filters)
    args = ", ".join(f"{i}, '{n}', s{i}, s{max(i - 1, 0)}" for i, n in enumerate(STAGE_NAMES))
    rows = counts.selectExpr("s0 AS _initial", f"stack(4, {args}) AS (stage, stage_name, members_left, _prev)")
    pct = F.when(F.col("_initial") == 0, F.lit(100.0)).otherwise(F.col("members_left") / F.col("_initial") * 100)
    return rows.select(F.col("stage").cast("int"), "stage_name", F.col("members_left").cast("long"),
                       (F.col("_prev") - F.col("members_left")).cast("long").alias("dropped"),
                       pct.cast("double").alias("percent_of_initial"))


_FUNNEL_FLAGS_SQL = """WITH flags AS (
  SELECT m.customer_id,
         coalesce(m.membership_rank IN ('gold', 'silver') AND m.age BETWEEN 30 AND 59, false) AS fm,
         m.customer_id IN (SELECT customer_id FROM pos_lines WHERE channel_type IN ('online')
                           AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31') AS fl,
         m.customer_id IN (SELECT customer_id FROM point_ledger WHERE event_type IN ('redeem')) AS fg
  FROM members m),
c AS (SELECT count(*) AS s0, count(*) FILTER (WHERE fm) AS s1, count(*) FILTER (WHERE fm AND fl) AS s2,
             count(*) FILTER (WHERE fm AND fl AND fg) AS s3 FROM flags)"""

SEGMENT_FUNNEL_SQL = _FUNNEL_FLAGS_SQL + """
SELECT CAST(stage AS INTEGER) AS stage, stage_name, members_left, dropped,
       CASE WHEN s0 = 0 THEN 100.0 ELSE members_left * 100.0 / s0 END AS percent_of_initial
FROM (SELECT 0 AS stage, 'all' AS stage_name, s0 AS members_left, 0 AS dropped, s0 FROM c
      UNION ALL SELECT 1, 'member', s1, s0 - s1, s0 FROM c
      UNION ALL SELECT 2, 'purchase', s2, s1 - s2, s0 FROM c
      UNION ALL SELECT 3, 'point', s3, s2 - s3, s0 FROM c)"""

WATERFALL_LABELS = ("all members", "member filters", "purchase filters", "point filters", "final")


def segment_waterfall(members: DataFrame, lines: DataFrame, ledger: DataFrame,
                      filters: SegmentFilters = DEFAULT_FILTERS) -> DataFrame:
    """Five steps: the total, the (negative) loss at each table's filters, the final count."""
    counts = stage_counts(members, lines, ledger, filters)
    l0, l1, l2, l3, l4 = WATERFALL_LABELS
    rows = counts.selectExpr(
        f"stack(5, 1, '{l0}', 'absolute', s0, 2, '{l1}', 'relative', s1 - s0, "
        f"3, '{l2}', 'relative', s2 - s1, 4, '{l3}', 'relative', s3 - s2, 5, '{l4}', 'total', s3) "
        "AS (step, label, measure, value)")
    return rows.select(F.col("step").cast("int"), "label", "measure", F.col("value").cast("long"))


SEGMENT_WATERFALL_SQL = _FUNNEL_FLAGS_SQL + """
SELECT CAST(step AS INTEGER) AS step, label, measure, CAST(value AS BIGINT) AS value
FROM (SELECT 1 AS step, 'all members' AS label, 'absolute' AS measure, s0 AS value FROM c
      UNION ALL SELECT 2, 'member filters', 'relative', s1 - s0 FROM c
      UNION ALL SELECT 3, 'purchase filters', 'relative', s2 - s1 FROM c
      UNION ALL SELECT 4, 'point filters', 'relative', s3 - s2 FROM c
      UNION ALL SELECT 5, 'final', 'total', s3 FROM c)"""


# ---------------------------------------------------------------- profiles

def segment_profile(members: DataFrame, segment: DataFrame) -> DataFrame:
    """Short profile of every member of a segment (no contact data)."""
    return members.join(segment.select(KEY), KEY, "left_semi").select(*SHORT_PROFILE)


_SEGMENT_CTE = "segment AS (" + SEGMENT_INTERSECT_SQL + ")"
_SHORT = ", ".join(f"m.{c}" for c in SHORT_PROFILE)

SEGMENT_PROFILE_SQL = f"""WITH {_SEGMENT_CTE}
SELECT {_SHORT} FROM members m WHERE m.customer_id IN (SELECT customer_id FROM segment)"""


def _points_position():
    return F.row_number().over(Window.orderBy(F.desc_nulls_last("total_points"), F.asc(KEY)))


def segment_preview(members: DataFrame, segment: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` smallest member IDs of a segment, with the short profile, ranked by points.

    The ID limit is applied first (a top-k per task), so only ``n`` rows reach
    the profile join and the final ranking.
    """
    first = segment.select(KEY).orderBy(KEY).limit(int(n))
    prof = members.join(first, KEY, "left_semi").select(*SHORT_PROFILE)
    return prof.select(_points_position().alias("position"), *SHORT_PROFILE)


SEGMENT_PREVIEW_SQL = f"""WITH {_SEGMENT_CTE},
first AS (SELECT customer_id FROM segment ORDER BY customer_id LIMIT 500)
SELECT CAST(row_number() OVER (ORDER BY m.total_points DESC NULLS LAST, m.customer_id) AS INTEGER) AS position,
       {_SHORT}
FROM members m WHERE m.customer_id IN (SELECT customer_id FROM first)"""


def segment_top_k(members: DataFrame, segment: DataFrame, column: str = "total_points",
                  k: int = 500) -> DataFrame:
    """The true top ``k`` segment members by ``column`` (descending, nulls last, ties by ID)."""
    prof = members.join(segment.select(KEY), KEY, "left_semi").select(*SHORT_PROFILE + (
        [column] if column not in SHORT_PROFILE else []))
    order = [F.desc_nulls_last(column), F.asc(KEY)]
    top = prof.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *SHORT_PROFILE)


SEGMENT_TOP_K_SQL = f"""WITH {_SEGMENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY m.total_points DESC NULLS LAST, m.customer_id) AS INTEGER) AS position,
       {_SHORT}
FROM members m WHERE m.customer_id IN (SELECT customer_id FROM segment)
ORDER BY m.total_points DESC NULLS LAST, m.customer_id LIMIT 500"""


# ---------------------------------------------------------------- named segments

def region_rank_members(members: DataFrame, prefecture=None, rank: str = "gold") -> DataFrame:
    """Members of ``rank`` living in ``prefecture``; by default the most common prefecture."""
    if prefecture is None:
        top = (members.filter(F.col("prefecture").isNotNull()).groupBy("prefecture").count()
               .orderBy(F.desc("count"), F.asc("prefecture")).limit(1).select("prefecture"))
        chosen = members.join(F.broadcast(top), "prefecture")
    else:
        chosen = members.filter(F.col("prefecture") == F.lit(prefecture))
    return chosen.filter(F.col("membership_rank") == F.lit(rank)).select(KEY)


REGION_RANK_MEMBERS_SQL = """WITH top AS (SELECT prefecture FROM members WHERE prefecture IS NOT NULL
                  GROUP BY 1 ORDER BY count(*) DESC, prefecture LIMIT 1)
SELECT customer_id FROM members WHERE membership_rank = 'gold' AND prefecture = (SELECT prefecture FROM top)"""


SPEND_COLUMNS = ["customer_id", "transaction_date", "total_amount"]


def recent_big_spenders(lines: DataFrame, as_of=REFERENCE_DATE, months: int = 3,
                        minimum: int = 100000, clean: bool = False) -> DataFrame:
    """Members whose spend over (as_of - months, as_of] is at least ``minimum``.

    ``clean`` says that ``lines`` has each line once already, as the clean line table
    does; then only these months are read and nothing is de-duplicated.
    """
    start = F.add_months(F.lit(as_of), -int(months))
    recent = (lines.select(*SPEND_COLUMNS) if clean else current_lines(lines, SPEND_COLUMNS)).filter((F.col("transaction_date") > start)
                                         & (F.col("transaction_date") <= F.lit(as_of)))
    return (recent.groupBy(KEY).agg(F.sum("total_amount").cast("long").alias("spend"))
            .filter(F.col("spend") >= minimum))


RECENT_BIG_SPENDERS_SQL = f"""WITH {current_lines_cte(SPEND_COLUMNS)}
SELECT customer_id, CAST(sum(total_amount) AS BIGINT) AS spend FROM current_lines
WHERE transaction_date > DATE '2025-12-15' AND transaction_date <= DATE '2026-03-15'
GROUP BY 1 HAVING sum(total_amount) >= 100000"""


def contactable_app_users(members: DataFrame) -> DataFrame:
    """Members who use the app and agreed to direct mail."""
    return members.filter((F.col("app_usage_flag") == 1) & (F.col("dm_consent_flag") == 1)).select(KEY)


CONTACTABLE_APP_USERS_SQL = "SELECT customer_id FROM members WHERE app_usage_flag = 1 AND dm_consent_flag = 1"


def demographic_category_buyers(members: DataFrame, lines: DataFrame, ages=(30, 39), gender: str = "female",
                                category: str = "cosmetics") -> DataFrame:
    """Members in an age band and gender with at least one line in ``category``."""
    # Distinct buyers first: a member with a huge share of the lines reaches the join as one row.
    buyers = lines.filter(F.col("product_category") == F.lit(category)).select(KEY).distinct()
    return (members.filter(F.col("age").between(ages[0], ages[1]) & (F.col("gender") == F.lit(gender)))
            .select(KEY).join(buyers, KEY, "left_semi"))


DEMOGRAPHIC_CATEGORY_BUYERS_SQL = """SELECT customer_id FROM members
WHERE age BETWEEN 30 AND 39 AND gender = 'female'
  AND customer_id IN (SELECT customer_id FROM pos_lines WHERE product_category = 'cosmetics')"""


def dormant_members(members: DataFrame, as_of=REFERENCE_DATE, months: int = 12) -> DataFrame:
    """Members whose last purchase is at least ``months`` calendar months before ``as_of``."""
    cutoff = F.add_months(F.lit(as_of), -int(months))
    return (members.filter(F.col("last_purchase_date") <= cutoff)
            .select(KEY, "last_purchase_date", "membership_status"))


DORMANT_MEMBERS_SQL = """SELECT customer_id, last_purchase_date, membership_status FROM members
WHERE last_purchase_date <= DATE '2025-03-15'"""


def high_balance_ledger_members(members: DataFrame, ledger: DataFrame, minimum: int = 5000,
                                as_of=REFERENCE_DATE) -> DataFrame:
    """Members whose closing posted balance is at least ``minimum``."""
    return (latest_balance(ledger, as_of).filter(F.col("balance") >= minimum)
            .select(KEY).join(members.select(KEY), KEY, "left_semi"))


def dm_campaign_audience(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Contactable app users among recent big spenders who have not withdrawn, with the export profile."""
    spenders = recent_big_spenders(lines)
    contact = contactable_app_users(members)
    profile = [c for c in EXPORT_PROFILE if c not in ("dm_consent_flag", "app_usage_flag")]
    eligible = members.filter(~F.col("membership_status").eqNullSafe("withdrawn")).select(*profile)
    return (eligible.join(contact, KEY, "left_semi").join(spenders, KEY)
            .select(KEY, "spend", *[c for c in profile if c != KEY]))


DM_CAMPAIGN_AUDIENCE_SQL = f"""WITH spenders AS ({RECENT_BIG_SPENDERS_SQL})
SELECT m.customer_id, s.spend, m.customer_name, m.gender, m.age, m.prefecture, m.city, m.membership_rank,
       m.membership_status, m.total_points, m.last_purchase_date, m.enrollment_date, m.occupation, m.income_range,
       m.enrollment_channel
FROM members m JOIN spenders s USING (customer_id)
WHERE m.app_usage_flag = 1 AND m.dm_consent_flag = 1 AND m.membership_status IS DISTINCT FROM 'withdrawn'"""

NAMED_SEGMENTS = ("region_rank_members", "recent_big_spenders", "contactable_app_users", "high_balance_members",
                  "demographic_category_buyers", "dormant_members")


def named_segments(members: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(segment, customer_id)`` for the six named segments with their defaults, members only."""
    parts = {
        "region_rank_members": region_rank_members(members),
        "recent_big_spenders": recent_big_spenders(lines).select(KEY),
        "contactable_app_users": contactable_app_users(members),
        "high_balance_members": high_balance_ledger_members(members, ledger),
        "demographic_category_buyers": demographic_category_buyers(members, lines),
        "dormant_members": dormant_members(members).select(KEY),
    }
    tagged = None
    for name in NAMED_SEGMENTS:
        part = parts[name].select(F.lit(name).alias("segment"), KEY)
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.join(members.select(KEY), KEY, "left_semi").distinct()


def segment_overlap(members: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Members in each named segment and in each ordered pair of them (a = b included).

    Every member becomes one row listing its segments, at most six, so the pairs
    are counted without joining the segments with each other.
    """
    spark = members.sparkSession
    listed = named_segments(members, lines, ledger).groupBy(KEY).agg(F.collect_set("segment").alias("segments"))
    both = (listed.select(F.explode("segments").alias("segment_a"), "segments")
            .select("segment_a", F.explode("segments").alias("segment_b"))
            .groupBy("segment_a", "segment_b").agg(F.count(F.lit(1)).alias("members_both")))
    grid = spark.createDataFrame([(x, y) for x in NAMED_SEGMENTS for y in NAMED_SEGMENTS],
                                 "segment_a string, segment_b string")
    counted = (grid.join(both, ["segment_a", "segment_b"], "left")
               .select("segment_a", "segment_b", F.coalesce("members_both", F.lit(0)).cast("long").alias("members_both")))
    alone = F.max(F.when(F.col("segment_a") == F.col("segment_b"), F.col("members_both")))
    # 36 rows: the window over a segment's six pairs finds its own size.
    return counted.select("segment_a", "segment_b", alone.over(Window.partitionBy("segment_a")).alias("members_a"), "members_both")


def household_groups(members: DataFrame) -> DataFrame:
    """``customer_id, household_id, household_size``: members linked by e-mail address or phone number.

    Addresses are compared ignoring case and surrounding spaces, phone numbers by
    their digits.  Each shared value links its members to the smallest of them, so a
    value that many share costs one link a member; chains are followed to their end.
    """
    value = F.explode(F.array(F.concat(F.lit("e"), F.lower(F.trim("email"))),
                              F.concat(F.lit("p"), F.regexp_replace("phone_number", "[^0-9]", ""))))
    contacts = members.select(KEY, value.alias("value")).filter(F.length("value") > 1)
    least = contacts.groupBy("value").agg(F.min(KEY).alias("b"))
    links = contacts.join(least, "value").select(F.col(KEY).alias("a"), "b")
    grouped = (members.select(KEY).join(components(links).toDF(KEY, "household_id"), KEY, "left")
               .select(KEY, F.coalesce("household_id", KEY).alias("household_id")))
    sizes = grouped.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return grouped.join(sizes, "household_id").select(KEY, "household_id", "household_size")


HOUSEHOLD_GROUPS_SQL = """WITH RECURSIVE
v AS (SELECT customer_id, 'e' || lower(trim(email)) AS value FROM members
      UNION ALL SELECT customer_id, 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM members),
l AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM v x JOIN v y USING (value) WHERE length(value) > 1),
r AS (SELECT customer_id AS a, customer_id AS b FROM members UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
h AS (SELECT a AS customer_id, min(b) AS household_id FROM r GROUP BY 1)
SELECT customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size FROM h"""


# ---------------------------------------------------------------- supplied SQL

def single_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run ``sql`` as it is written, but only as one read-only query; anything else raises ``ValueError``.

    The text is parsed as a subquery, where Spark's grammar has no place for a
    second statement, nor for one that writes or changes anything.
    """
    try:
        return spark.sql(f"SELECT * FROM (\n{re.sub(r';\s*$', '', sql)}\n)")
    except ParseException as problem:
        raise ValueError("only a single query is accepted") from problem


def sql_segment(spark: SparkSession, sql: str) -> DataFrame:
    """Run a supplied query and return its ``customer_id`` column (any case) as a distinct segment.

    The caller registers the tables as views.  A result without such a column
    gives an empty segment.
    """
    result = single_query(spark, sql)
    match = [c for c in result.columns if c.lower() == KEY]
    if not match:
        return spark.createDataFrame([], f"{KEY} string")
    col = F.col(f"`{match[0]}`").cast("string")
    return result.select(col.alias(KEY)).filter(F.col(KEY).isNotNull()).distinct()


DEFAULT_SEGMENT_SQL = ("SELECT customer_id, SUM(total_amount) AS spend FROM pos_lines "
                       "WHERE transaction_date > DATE '2025-12-15' GROUP BY customer_id "
                       "HAVING SUM(total_amount) >= 20000")

SQL_SEGMENT_SQL = f"SELECT DISTINCT customer_id FROM ({DEFAULT_SEGMENT_SQL}) WHERE customer_id IS NOT NULL"


def export_ids(segment: DataFrame, path: str) -> str:
    """Write the segment's IDs one per line, without a header."""
    segment.select(F.col(KEY).cast("string")).write.mode(write_mode(path)).text(path)
    return path


SEGMENT_OVERLAP_SQL = f"""WITH s AS (
  SELECT 'region_rank_members' AS segment, customer_id FROM ({REGION_RANK_MEMBERS_SQL})
  UNION SELECT 'recent_big_spenders', customer_id FROM ({RECENT_BIG_SPENDERS_SQL})
  UNION SELECT 'contactable_app_users', customer_id FROM ({CONTACTABLE_APP_USERS_SQL})
  UNION SELECT 'high_balance_members', c.customer_id FROM (WITH {latest_balance_cte('2026-03-15')} SELECT * FROM closing) c
        WHERE c.balance >= 5000
  UNION SELECT 'demographic_category_buyers', customer_id FROM ({DEMOGRAPHIC_CATEGORY_BUYERS_SQL})
  UNION SELECT 'dormant_members', customer_id FROM ({DORMANT_MEMBERS_SQL})),
sm AS (SELECT DISTINCT * FROM s WHERE customer_id IN (SELECT customer_id FROM members)),
names(n) AS (VALUES ('region_rank_members'), ('recent_big_spenders'), ('contactable_app_users'),
                    ('high_balance_members'), ('demographic_category_buyers'), ('dormant_members')),
grid AS (SELECT a.n AS segment_a, b.n AS segment_b FROM names a JOIN names b ON true),
sizes AS (SELECT segment, count(*) AS n FROM sm GROUP BY 1),
both_ AS (SELECT x.segment AS segment_a, y.segment AS segment_b, count(*) AS n
          FROM sm x JOIN sm y USING (customer_id) GROUP BY 1, 2)
SELECT g.segment_a, g.segment_b, coalesce(sizes.n, 0) AS members_a, coalesce(both_.n, 0) AS members_both
FROM grid g LEFT JOIN sizes ON sizes.segment = g.segment_a
LEFT JOIN both_ ON both_.segment_a = g.segment_a AND both_.segment_b = g.segment_b"""
