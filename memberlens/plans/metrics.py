"""Sales and point metrics over receipt lines, the posted ledger and members.

Every metric counts a receipt line once (its earliest load) and a ledger
``point_id`` once.  Facts are aggregated at their own grain before any join to
members, so a member's lines are never repeated and a hot member (a shared
guest card) collapses to one row before it is shuffled to the join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.balance import latest_balance
from memberlens.operators.dedup import current_lines, distinct_ledger
from memberlens.operators.sequence import running_total, with_sequence
from memberlens.plans.sql_common import CURRENT_LINES_CTE, DISTINCT_LEDGER_CTE, current_lines_cte, latest_balance_cte
from memberlens.schemas import EVENT_REPORT_ORDER


# Line columns each job reads (and settles same-load copies by).
MONTHLY_SALES_COLUMNS = ["transaction_date", "total_amount"]
SALES_BY_RANK_COLUMNS = ["customer_id", "total_amount"]
CHANNEL_SHARE_COLUMNS = ["channel_type"]
TOP_PARTNERS_COLUMNS = ["partner_name"]
PARTNER_MONTHLY_SALES_COLUMNS = ["partner_name", "transaction_date", "total_amount", "points_earned", "customer_id"]
RECEIPT_TOTALS_COLUMNS = ["receipt_id", "customer_id", "transaction_date", "total_amount", "points_earned", "points_used"]
MEMBER_PURCHASE_SUMMARY_COLUMNS = ["customer_id", "receipt_id", "total_amount", "points_earned", "points_used", "transaction_date"]
RANK_CHANNEL_SALES_COLUMNS = ["customer_id", "channel_type", "total_amount", "points_earned"]
LINE_POINTS_AUDIT_COLUMNS = ["partner_name", "total_amount", "points_earned"]
REDEMPTION_FIRST_LINE_COLUMNS = ["receipt_id", "points_used"]
TRANSACTIONS_WITH_MEMBER_COLUMNS = ["customer_id", "transaction_date", "total_amount"]
LEDGER_WITH_TRANSACTION_COLUMNS = ["receipt_id", "partner_name", "product_category", "total_amount"]
EARN_POSTING_RECONCILIATION_COLUMNS = ["customer_id", "transaction_date", "points_earned"]

REFERENCE_DATE = _dt.date(2026, 3, 15)
POSTING_CUTOFF = _dt.date(2025, 12, 31)


def _month(col: str):
    return F.trunc(F.col(col), "MM")


def _share_of_total(counts: DataFrame, count_col: str) -> DataFrame:
    """Add ``percent`` = count / total x 100 over a small, already aggregated table."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("percent", (F.col(count_col) / total * 100).cast("double"))


# ---------------------------------------------------------------- stored metrics

def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales per calendar month (first day of the month); months without lines are absent."""
    return (current_lines(lines, MONTHLY_SALES_COLUMNS).groupBy(_month("transaction_date").alias("month"))
            .agg(F.sum("total_amount").cast("long").alias("sales")))


MONTHLY_SALES_SQL = f"""WITH {current_lines_cte(MONTHLY_SALES_COLUMNS)}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(sum(total_amount) AS BIGINT) AS sales
FROM current_lines GROUP BY 1"""


def sales_by_rank(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Members and sales per rank, non-buyers included; lines of unknown members left out."""
    per_member = current_lines(lines, SALES_BY_RANK_COLUMNS).groupBy("customer_id").agg(F.sum("total_amount").alias("_sales"),
                                                                 F.count(F.lit(1)).alias("_lines"))
    joined = members.select("customer_id", "membership_rank").join(per_member, "customer_id", "left")
    return (joined.groupBy("membership_rank")
            .agg(F.count_distinct("customer_id").alias("members"),
                 F.sum("_sales").cast("long").alias("sales")))


SALES_BY_RANK_SQL = f"""WITH {current_lines_cte(SALES_BY_RANK_COLUMNS)},
per_member AS (SELECT customer_id, sum(total_amount) AS sales FROM current_lines GROUP BY 1)
SELECT m.membership_rank, count(DISTINCT m.customer_id) AS members, CAST(sum(p.sales) AS BIGINT) AS sales
FROM members m LEFT JOIN per_member p USING (customer_id)
GROUP BY 1"""


# ---------------------------------------------------------------- line metrics

def channel_share(lines: DataFrame) -> DataFrame:
    """Lines and percent of all lines per channel (null is its own group)."""
    counts = current_lines(lines, CHANNEL_SHARE_COLUMNS).groupBy("channel_type").agg(F.count(F.lit(1)).alias("lines"))
    return _share_of_total(counts, "lines")


CHANNEL_SHARE_SQL = f"""WITH {current_lines_cte(CHANNEL_SHARE_COLUMNS)}
SELECT channel_type, count(*) AS lines, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM current_lines GROUP BY 1"""


def top_partners(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` partners with most lines and their percent of all lines (null partners count in the total)."""
    counts = _share_of_total(
        current_lines(lines, TOP_PARTNERS_COLUMNS).groupBy("partner_name").agg(F.count(F.lit(1)).alias("lines")), "lines")
    top = (counts.filter(F.col("partner_name").isNotNull())
           .orderBy(F.desc("lines"), F.asc("partner_name")).limit(int(k)))
    pos = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("partner_name")))
    return top.select(pos.alias("position"), "partner_name", "lines", "percent")


TOP_PARTNERS_SQL = f"""WITH {current_lines_cte(TOP_PARTNERS_COLUMNS)},
counts AS (SELECT partner_name, count(*) AS lines, count(*) * 100.0 / sum(count(*)) OVER () AS percent
           FROM current_lines GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, partner_name) AS INTEGER) AS position,
       partner_name, lines, percent
FROM counts WHERE partner_name IS NOT NULL
ORDER BY lines DESC, partner_name LIMIT 10"""


def distinct_counts(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exact distinct buyers and receipts of the stored lines and distinct ledger members.

    Each count is a ``distinct`` (combined on the map side) followed by a
    count; the three one-row results are folded into one row, so no row is
    repeated per distinct aggregate.
    """
    parts = [(lines, "customer_id", "buyers"), (lines, "receipt_id", "receipts"),
             (ledger, "customer_id", "ledger_members")]
    names = [n for _, _, n in parts]
    rows = [df.select(col).filter(F.col(col).isNotNull()).distinct()
            .agg(F.count(F.lit(1)).alias(name))
            .select(*[F.col(name) if n == name else F.lit(None).cast("long").alias(n) for n in names])
            for df, col, name in parts]
    both = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return both.agg(*[F.max(n).cast("long").alias(n) for n in names])


DISTINCT_COUNTS_SQL = """SELECT (SELECT count(DISTINCT customer_id) FROM pos_lines) AS buyers,
       (SELECT count(DISTINCT receipt_id) FROM pos_lines) AS receipts,
       (SELECT count(DISTINCT customer_id) FROM point_ledger) AS ledger_members"""


def partner_monthly_sales(lines: DataFrame) -> DataFrame:
    """Lines, sales, points earned and buyers per partner and month."""
    return (current_lines(lines, PARTNER_MONTHLY_SALES_COLUMNS)
            .groupBy("partner_name", _month("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast("long").alias("sales"),
                 F.sum("points_earned").cast("long").alias("points_earned"),
                 F.count_distinct("customer_id").alias("buyers")))


PARTNER_MONTHLY_SALES_SQL = f"""WITH {current_lines_cte(PARTNER_MONTHLY_SALES_COLUMNS)}
SELECT partner_name, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(total_amount) AS BIGINT) AS sales, CAST(sum(points_earned) AS BIGINT) AS points_earned,
       count(DISTINCT customer_id) AS buyers
FROM current_lines GROUP BY 1, 2"""


def receipt_totals(lines: DataFrame) -> DataFrame:
    """One row per receipt: member, date, line count, amount and points."""
    return (current_lines(lines, RECEIPT_TOTALS_COLUMNS).groupBy("receipt_id")
            .agg(F.min("customer_id").alias("customer_id"), F.min("transaction_date").alias("receipt_date"),
                 F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast("long").alias("total_amount"),
                 F.sum("points_earned").cast("long").alias("points_earned"),
                 F.coalesce(F.sum("points_used"), F.lit(0)).cast("long").alias("points_used")))


RECEIPT_TOTALS_SQL = f"""WITH {current_lines_cte(RECEIPT_TOTALS_COLUMNS)}
SELECT receipt_id, min(customer_id) AS customer_id, min(transaction_date) AS receipt_date, count(*) AS lines,
       CAST(sum(total_amount) AS BIGINT) AS total_amount, CAST(sum(points_earned) AS BIGINT) AS points_earned,
       CAST(coalesce(sum(points_used), 0) AS BIGINT) AS points_used
FROM current_lines GROUP BY 1"""


def member_purchase_summary(lines: DataFrame) -> DataFrame:
    """Per buying member (known or not): receipts, lines, sales, points, first and last purchase."""
    return (current_lines(lines, MEMBER_PURCHASE_SUMMARY_COLUMNS).groupBy("customer_id")
            .agg(F.count_distinct("receipt_id").alias("receipts"), F.count(F.lit(1)).alias("lines"),
                 F.sum("total_amount").cast("long").alias("sales"),
                 F.sum("points_earned").cast("long").alias("points_earned"),
                 F.sum("points_used").cast("long").alias("points_used"),
                 F.min("transaction_date").alias("first_purchase"),
                 F.max("transaction_date").alias("last_purchase")))


MEMBER_PURCHASE_SUMMARY_SQL = f"""WITH {current_lines_cte(MEMBER_PURCHASE_SUMMARY_COLUMNS)}
SELECT customer_id, count(DISTINCT receipt_id) AS receipts, count(*) AS lines,
       CAST(sum(total_amount) AS BIGINT) AS sales, CAST(sum(points_earned) AS BIGINT) AS points_earned,
       CAST(sum(points_used) AS BIGINT) AS points_used,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM current_lines GROUP BY 1"""


def rank_channel_sales(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Buyers, lines, sales and points per (rank, channel) for lines of known members.

    Lines are first rolled up per (member, channel), so the join to members
    moves one row per member and channel.
    """
    per = (current_lines(lines, RANK_CHANNEL_SALES_COLUMNS)
           .groupBy("customer_id", "channel_type")
           .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_sales"),
                F.sum("points_earned").alias("_points")))
    joined = per.join(members.select("customer_id", "membership_rank"), "customer_id")
    return (joined.groupBy("membership_rank", "channel_type")
            .agg(F.count_distinct("customer_id").alias("buyers"), F.sum("_lines").cast("long").alias("lines"),
                 F.sum("_sales").cast("long").alias("sales"), F.sum("_points").cast("long").alias("points_earned")))


RANK_CHANNEL_SALES_SQL = f"""WITH {current_lines_cte(RANK_CHANNEL_SALES_COLUMNS)}
SELECT m.membership_rank, l.channel_type, count(DISTINCT l.customer_id) AS buyers, count(*) AS lines,
       CAST(sum(l.total_amount) AS BIGINT) AS sales, CAST(sum(l.points_earned) AS BIGINT) AS points_earned
FROM current_lines l JOIN members m USING (customer_id)
GROUP BY 1, 2"""


def late_arrival_report(lines: DataFrame, days: int = 7) -> DataFrame:
    """Stored rows loaded more than ``days`` after their sale, per load day."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("transaction_date"))
    return (lines.select(F.to_date("loaded_at").alias("load_day"), "transaction_date", delay.alias("_delay"))
            .filter(F.col("_delay") > days)
            .groupBy("load_day")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("transaction_date").alias("oldest_sale"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


LATE_ARRIVAL_REPORT_SQL = """SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS late_rows,
       min(transaction_date) AS oldest_sale,
       CAST(max(CAST(loaded_at AS DATE) - transaction_date) AS INTEGER) AS max_delay_days
FROM pos_lines WHERE CAST(loaded_at AS DATE) - transaction_date > 7
GROUP BY 1"""


def line_points(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``expected_points`` and ``pricing`` to lines from their partner's rate.

    A priced line without an amount has price times quantity (one if that is missing).
    Priced lines earn ``floor(amount x rate)`` but at least 1 (a free item earns
    1), metered bills ``floor(amount x rate)`` with no minimum, and task lines keep
    the points given directly.  ``partners`` is the fixed partner table (one row
    per partner), so it is broadcast; lines of unknown partners get nulls.
    """
    rates = F.broadcast(partners.select("partner_name", "pricing", "basis_points"))
    amount = F.col("total_amount")
    if {"unit_price", "quantity"} <= set(lines.columns):
        priced = F.when(F.col("pricing") == "priced", F.col("unit_price") * F.coalesce("quantity", F.lit(1)))
        amount = F.coalesce(amount, priced)
    product = amount * F.col("basis_points").cast("long")
    floored = ((product - F.pmod(product, F.lit(10000))) / 10000).cast("long")
    expected = (F.when(F.col("pricing") == "priced", F.greatest(F.lit(1).cast("long"), floored))
                .when(F.col("pricing") == "metered", floored)
                .when(F.col("pricing") == "task", F.col("points_earned")))
    return lines.join(rates, "partner_name", "left").withColumn("expected_points", expected)


def line_points_audit(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Priced and metered lines whose recorded points differ from the partner's rate.

    ``partners`` is the fixed partner table (one row per partner), so it is
    broadcast.  The expected points use exact integer floor division.
    """
    cur = (current_lines(lines, LINE_POINTS_AUDIT_COLUMNS)
           .filter(F.col("total_amount").isNotNull() & F.col("partner_name").isNotNull()))
    joined = line_points(cur, partners).filter(F.col("pricing").isin("priced", "metered"))
    return (joined
            .filter(F.col("points_earned").isNull() | (F.col("points_earned") != F.col("expected_points")))
            .select("transaction_id", "partner_name", "pricing", "total_amount", "points_earned",
                    "expected_points"))


LINE_POINTS_AUDIT_SQL = f"""WITH {current_lines_cte(LINE_POINTS_AUDIT_COLUMNS)},
priced AS (
  SELECT l.transaction_id, l.partner_name, p.pricing, l.total_amount, l.points_earned,
         CAST(floor(CAST(l.total_amount AS HUGEINT) * p.basis_points / 10000.0) AS BIGINT) AS base
  FROM current_lines l JOIN partners p ON l.partner_name = p.partner_name
  WHERE p.pricing IN ('priced', 'metered') AND l.total_amount IS NOT NULL)
SELECT transaction_id, partner_name, pricing, total_amount, points_earned,
       CASE WHEN pricing = 'priced' THEN greatest(1, base) ELSE base END AS expected_points
FROM priced
WHERE points_earned IS NULL OR points_earned <> (CASE WHEN pricing = 'priced' THEN greatest(1, base) ELSE base END)"""


def redemption_first_line(lines: DataFrame) -> DataFrame:
    """Each receipt's redeemed points placed on its first line (smallest transaction_id), 0 elsewhere."""
    cur = current_lines(lines, REDEMPTION_FIRST_LINE_COLUMNS).select("transaction_id", "receipt_id", "points_used")
    per_receipt = cur.groupBy("receipt_id").agg(
        F.min("transaction_id").alias("_first"), F.coalesce(F.sum("points_used"), F.lit(0)).alias("_redeemed"))
    return (cur.join(per_receipt, "receipt_id")
            .select("transaction_id", "receipt_id",
                    F.when(F.col("transaction_id") == F.col("_first"), F.col("_redeemed"))
                    .otherwise(F.lit(0)).cast("long").alias("points_used_placed")))


REDEMPTION_FIRST_LINE_SQL = f"""WITH {current_lines_cte(REDEMPTION_FIRST_LINE_COLUMNS)}
SELECT transaction_id, receipt_id,
       CAST(CASE WHEN transaction_id = min(transaction_id) OVER (PARTITION BY receipt_id)
                 THEN coalesce(sum(points_used) OVER (PARTITION BY receipt_id), 0) ELSE 0 END AS BIGINT)
         AS points_used_placed
FROM current_lines"""


# ---------------------------------------------------------------- enriched rows

def transactions_with_member(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Each current line with its member's attributes (nulls for unknown members)."""
    attrs = members.select("customer_id", "gender", "age", "prefecture", "membership_rank", "membership_status")
    return (current_lines(lines, TRANSACTIONS_WITH_MEMBER_COLUMNS)
            .select("transaction_id", "customer_id", "transaction_date", "total_amount")
            .join(attrs, "customer_id", "left")
            .select("transaction_id", "customer_id", "transaction_date", "total_amount", "gender", "age",
                    "prefecture", "membership_rank", "membership_status"))


TRANSACTIONS_WITH_MEMBER_SQL = f"""WITH {current_lines_cte(TRANSACTIONS_WITH_MEMBER_COLUMNS)}
SELECT l.transaction_id, l.customer_id, l.transaction_date, l.total_amount, m.gender, m.age, m.prefecture,
       m.membership_rank, m.membership_status
FROM current_lines l LEFT JOIN members m USING (customer_id)"""


def ledger_with_member(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Each distinct ledger event with its member's rank, status and prefecture."""
    attrs = members.select("customer_id", "membership_rank", "membership_status", "prefecture")
    return (distinct_ledger(ledger, "customer_id", "event_date", "event_type", "points")
            .join(attrs, "customer_id", "left")
            .select("point_id", "customer_id", "event_date", "event_type", "points", "membership_rank",
                    "membership_status", "prefecture"))


LEDGER_WITH_MEMBER_SQL = f"""WITH {DISTINCT_LEDGER_CTE}
SELECT l.point_id, l.customer_id, l.event_date, l.event_type, l.points, m.membership_rank, m.membership_status,
       m.prefecture
FROM ledger l LEFT JOIN members m USING (customer_id)"""


def ledger_with_transaction(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct ledger event with its originating line; events without one stay.

    Events with a null ``transaction_id`` (bonuses, expiries) skip the join
    entirely instead of piling up on the single partition a null key hashes to.
    """
    ev = distinct_ledger(ledger, "transaction_id", "event_type", "points")
    line_cols = ["receipt_id", "partner_name", "product_category", "total_amount"]
    cur = current_lines(lines, LEDGER_WITH_TRANSACTION_COLUMNS).select("transaction_id", *line_cols)
    with_key = ev.filter(F.col("transaction_id").isNotNull()).join(cur, "transaction_id", "left")
    without = ev.filter(F.col("transaction_id").isNull()).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in
               zip(line_cols, ["string", "string", "string", "bigint"])])
    cols = ["point_id", "transaction_id", "event_type", "points"] + line_cols
    return with_key.select(*cols).unionByName(without.select(*cols))


LEDGER_WITH_TRANSACTION_SQL = f"""WITH {current_lines_cte(LEDGER_WITH_TRANSACTION_COLUMNS)}, {DISTINCT_LEDGER_CTE}
SELECT l.point_id, l.transaction_id, l.event_type, l.points, c.receipt_id, c.partner_name, c.product_category,
       c.total_amount
FROM ledger l LEFT JOIN current_lines c ON l.transaction_id = c.transaction_id"""


# ---------------------------------------------------------------- ledger metrics

def event_type_share(ledger: DataFrame) -> DataFrame:
    """Events and percent per type in the fixed report order; absent types show 0."""
    led = distinct_ledger(ledger, "event_type")
    aggs = [F.count(F.lit(1)).alias("_all")] + [
        F.count_if(F.col("event_type") == t).alias(f"_n{i}") for i, t in enumerate(EVENT_REPORT_ORDER)]
    one = led.agg(*aggs)
    stack_args = ", ".join(f"{i + 1}, '{t}', _n{i}" for i, t in enumerate(EVENT_REPORT_ORDER))
    rows = one.selectExpr("_all", f"stack({len(EVENT_REPORT_ORDER)}, {stack_args}) AS (position, event_type, events)")
    pct = F.when(F.col("_all") == 0, F.lit(0.0)).otherwise(F.col("events") / F.col("_all") * 100)
    return rows.select(F.col("position").cast("int"), "event_type", F.col("events").cast("long"),
                       pct.cast("double").alias("percent"))


EVENT_TYPE_SHARE_SQL = f"""WITH {DISTINCT_LEDGER_CTE},
types(position, event_type) AS (VALUES (1, 'earn'), (2, 'bonus'), (3, 'redeem'), (4, 'expire'), (5, 'adjust')),
total AS (SELECT count(*) AS n FROM ledger)
SELECT CAST(t.position AS INTEGER) AS position, t.event_type, count(l.event_type) AS events,
       CASE WHEN (SELECT n FROM total) = 0 THEN 0.0
            ELSE count(l.event_type) * 100.0 / (SELECT n FROM total) END AS percent
FROM types t LEFT JOIN ledger l ON l.event_type = t.event_type
GROUP BY t.position, t.event_type"""


def monthly_point_flow(ledger: DataFrame) -> DataFrame:
    """Events, points and members per (month, event type) of the posted ledger."""
    return (distinct_ledger(ledger, "event_date", "event_type", "points", "customer_id")
            .groupBy(_month("event_date").alias("month"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("points").cast("long").alias("points"),
                 F.count_distinct("customer_id").alias("members")))


MONTHLY_POINT_FLOW_SQL = f"""WITH {DISTINCT_LEDGER_CTE}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, event_type, count(*) AS events,
       CAST(sum(points) AS BIGINT) AS points, count(DISTINCT customer_id) AS members
FROM ledger GROUP BY 1, 2"""


def expiring_points_by_month(ledger: DataFrame, from_date=_dt.date(2025, 6, 1)) -> DataFrame:
    """Earn and bonus grants per month of their expiration date, from ``from_date`` on."""
    return (distinct_ledger(ledger, "event_type", "expiration_date", "points")
            .filter(F.col("event_type").isin("earn", "bonus")
                    & (F.col("expiration_date") >= F.lit(from_date)))
            .groupBy(_month("expiration_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("points").cast("long").alias("points")))


EXPIRING_POINTS_BY_MONTH_SQL = f"""WITH {DISTINCT_LEDGER_CTE}
SELECT CAST(date_trunc('month', expiration_date) AS DATE) AS month, count(*) AS events,
       CAST(sum(points) AS BIGINT) AS points
FROM ledger WHERE event_type IN ('earn', 'bonus') AND expiration_date >= DATE '2025-06-01'
GROUP BY 1"""


def latest_balances(ledger: DataFrame, as_of=REFERENCE_DATE) -> DataFrame:
    """Each member's posted balance as of a date (``latest_balance`` over the distinct ledger)."""
    return latest_balance(ledger, as_of)


LATEST_BALANCE_SQL = f"WITH {latest_balance_cte('2026-03-15')} SELECT * FROM closing"


def points_liability_by_rank(ledger: DataFrame, members: DataFrame, as_of=POSTING_CUTOFF) -> DataFrame:
    """Members holding points and outstanding points per rank, from balances as of a date."""
    bal = latest_balance(ledger, as_of)
    joined = bal.join(members.select("customer_id", "membership_rank"), "customer_id", "left")
    return (joined.groupBy("membership_rank")
            .agg(F.count_if(F.col("balance") > 0).alias("members_with_balance"),
                 F.sum("balance").cast("long").alias("outstanding_points")))


POINTS_LIABILITY_BY_RANK_SQL = f"""WITH {latest_balance_cte('2025-12-31')}
SELECT m.membership_rank, count(*) FILTER (WHERE c.balance > 0) AS members_with_balance,
       CAST(sum(c.balance) AS BIGINT) AS outstanding_points
FROM closing c LEFT JOIN members m USING (customer_id)
GROUP BY 1"""


def value_at_rank(values: DataFrame, col: str, rank0: int) -> DataFrame:
    """The value at 0-based position ``rank0`` of ``col`` sorted ascending (no row when out of range).

    Exact and distributed: values are counted per distinct value, the distinct
    values get gapless sequence numbers, their counts are accumulated block by
    block, and the value whose run of positions covers the rank is kept.
    """
    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(with_sequence(hist, [F.col(col)], "_seq"), "_seq", "_c")
    return cum.filter((F.lit(rank0) >= F.col("_lo")) & (F.lit(rank0) < F.col("_hi"))).select(col)


def closing_balance_stats(ledger: DataFrame, as_of=REFERENCE_DATE) -> DataFrame:
    """Count, mean, upper median (position floor(n/2) ascending) and maximum of closing balances."""
    bal = latest_balance(ledger, as_of).select("balance")
    n = bal.count()
    stats = bal.agg(F.count(F.lit(1)).alias("members"), F.avg("balance").alias("mean_balance"),
                    F.max("balance").alias("max_balance"), F.lit(None).cast("long").alias("median_balance"))
    median = value_at_rank(bal, "balance", n // 2).select(
        F.lit(None).cast("long").alias("members"), F.lit(None).cast("double").alias("mean_balance"),
        F.lit(None).cast("long").alias("max_balance"), F.col("balance").alias("median_balance"))
    both = stats.unionByName(median)
    return both.agg(F.max("members").cast("long").alias("members"),
                    F.max("mean_balance").cast("double").alias("mean_balance"),
                    F.max("median_balance").cast("long").alias("median_balance"),
                    F.max("max_balance").cast("long").alias("max_balance"))


CLOSING_BALANCE_STATS_SQL = f"""WITH {latest_balance_cte('2026-03-15')},
ranked AS (SELECT balance, row_number() OVER (ORDER BY balance) - 1 AS pos, count(*) OVER () AS n FROM closing)
SELECT (SELECT count(*) FROM closing) AS members, (SELECT avg(balance) FROM closing) AS mean_balance,
       (SELECT balance FROM ranked WHERE pos = n // 2) AS median_balance,
       (SELECT max(balance) FROM closing) AS max_balance"""


def approx_balance_quantiles(ledger: DataFrame, as_of=REFERENCE_DATE,
                             quantiles=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of closing balances (rank error at most n / ``accuracy``)."""
    bal = latest_balance(ledger, as_of)
    q = F.percentile_approx("balance", list(quantiles), accuracy)
    arr = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), q.alias("balance"))
    return (bal.agg(arr.alias("_z")).select(F.explode("_z").alias("_r"))
            .select(F.col("_r.quantile").cast("double").alias("quantile"),
                    F.col("_r.balance").cast("long").alias("balance")))


def approx_monthly_buyers(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month of the stored rows."""
    return (lines.groupBy(_month("transaction_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")))


def approx_partner_buyers(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per partner of the stored rows."""
    return (lines.groupBy("partner_name")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")))


# ---------------------------------------------------------------- member views

def population_count(members: DataFrame) -> DataFrame:
    """Exact number of distinct members."""
    return members.agg(F.count_distinct("customer_id").alias("members"))


POPULATION_COUNT_SQL = "SELECT count(DISTINCT customer_id) AS members FROM members"


def high_balance_members(members: DataFrame, ledger: DataFrame, minimum: int = 5000,
                         as_of=REFERENCE_DATE) -> DataFrame:
    """Members at or above ``minimum`` points, by the member master and by the posted ledger."""
    master = (members.filter(F.col("total_points") >= minimum)
              .select(F.lit("master").alias("source"), "customer_id", F.col("total_points").alias("balance")))
    ledger_side = (latest_balance(ledger, as_of).join(members.select("customer_id"), "customer_id", "left_semi")
                   .filter(F.col("balance") >= minimum)
                   .select(F.lit("ledger").alias("source"), "customer_id", "balance"))
    return master.unionByName(ledger_side).select("source", "customer_id", F.col("balance").cast("long"))


HIGH_BALANCE_MEMBERS_SQL = f"""WITH {latest_balance_cte('2026-03-15')}
SELECT 'master' AS source, customer_id, total_points AS balance FROM members WHERE total_points >= 5000
UNION ALL
SELECT 'ledger', c.customer_id, c.balance FROM closing c
WHERE c.balance >= 5000 AND c.customer_id IN (SELECT customer_id FROM members)"""


def member_360_profile(members: DataFrame, lines: DataFrame, ledger: DataFrame,
                       as_of=REFERENCE_DATE) -> DataFrame:
    """One row per member: profile, purchase summary and closing ledger balance."""
    summary = member_purchase_summary(lines).select(
        "customer_id", "receipts", "sales", "last_purchase", F.lit(True).alias("_buyer"))
    bal = latest_balance(ledger, as_of).select("customer_id", F.col("balance").alias("ledger_balance"))
    joined = (members.select("customer_id", "membership_rank", "membership_status", "total_points")
              .join(summary, "customer_id", "left").join(bal, "customer_id", "left"))
    buyer = F.col("_buyer").isNotNull()
    return joined.select(
        "customer_id", "membership_rank", "membership_status", "total_points",
        F.when(buyer, F.col("receipts")).otherwise(F.lit(0)).cast("long").alias("receipts"),
        F.when(buyer, F.col("sales")).otherwise(F.lit(0)).cast("long").alias("sales"),
        "last_purchase", F.col("ledger_balance").cast("long"))


MEMBER_360_PROFILE_SQL = f"""WITH {current_lines_cte(MEMBER_PURCHASE_SUMMARY_COLUMNS)}, {latest_balance_cte('2026-03-15')},
summary AS (SELECT customer_id, count(DISTINCT receipt_id) AS receipts, CAST(sum(total_amount) AS BIGINT) AS sales,
                   max(transaction_date) AS last_purchase, true AS buyer
            FROM current_lines GROUP BY 1)
SELECT m.customer_id, m.membership_rank, m.membership_status, m.total_points,
       CASE WHEN s.buyer THEN s.receipts ELSE 0 END AS receipts,
       CASE WHEN s.buyer THEN s.sales ELSE 0 END AS sales,
       s.last_purchase, c.balance AS ledger_balance
FROM members m LEFT JOIN summary s USING (customer_id) LEFT JOIN closing c USING (customer_id)"""


def earn_posting_reconciliation(lines: DataFrame, ledger: DataFrame, cutoff=POSTING_CUTOFF) -> DataFrame:
    """Members whose line points and posted earn points (both up to ``cutoff``) differ."""
    line_side = (current_lines(lines, EARN_POSTING_RECONCILIATION_COLUMNS)
                 .filter(F.col("transaction_date") <= F.lit(cutoff))
                 .groupBy("customer_id")
                 .agg(F.coalesce(F.sum(F.when(F.col("points_earned") > 0, F.col("points_earned"))), F.lit(0))
                      .alias("line_points")))
    ledger_side = (distinct_ledger(ledger, "customer_id", "event_type", "event_date", "points")
                   .filter((F.col("event_type") == "earn") & (F.col("event_date") <= F.lit(cutoff)))
                   .groupBy("customer_id").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("ledger_points")))
    joined = line_side.join(ledger_side, "customer_id", "full")
    lp = F.coalesce(F.col("line_points"), F.lit(0)).cast("long")
    gp = F.coalesce(F.col("ledger_points"), F.lit(0)).cast("long")
    return joined.select("customer_id", lp.alias("line_points"), gp.alias("ledger_points")).filter(
        F.col("line_points") != F.col("ledger_points"))


EARN_POSTING_RECONCILIATION_SQL = f"""WITH {current_lines_cte(EARN_POSTING_RECONCILIATION_COLUMNS)}, {DISTINCT_LEDGER_CTE},
l AS (SELECT customer_id, coalesce(sum(points_earned) FILTER (WHERE points_earned > 0), 0) AS line_points
      FROM current_lines WHERE transaction_date <= DATE '2025-12-31' GROUP BY 1),
g AS (SELECT customer_id, coalesce(sum(points), 0) AS ledger_points
      FROM ledger WHERE event_type = 'earn' AND event_date <= DATE '2025-12-31' GROUP BY 1)
SELECT coalesce(l.customer_id, g.customer_id) AS customer_id,
       CAST(coalesce(l.line_points, 0) AS BIGINT) AS line_points,
       CAST(coalesce(g.ledger_points, 0) AS BIGINT) AS ledger_points
FROM l FULL JOIN g ON l.customer_id = g.customer_id
WHERE coalesce(l.line_points, 0) <> coalesce(g.ledger_points, 0)"""


# ---------------------------------------------------------------- table checks

def line_dedup_current(lines: DataFrame) -> DataFrame:
    """One current row per line (all stored columns); applying it twice changes nothing."""
    return current_lines(lines)


LINE_DEDUP_CURRENT_SQL = f"WITH {CURRENT_LINES_CTE} SELECT * FROM current_lines"

TABLE_ROW_COUNTS_SQL = """SELECT 'members' AS table_name, count(*) AS row_count FROM members
UNION ALL SELECT 'pos_lines', count(*) FROM pos_lines
UNION ALL SELECT 'point_ledger', count(*) FROM point_ledger"""

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(k AS VARCHAR) AS key_value, count(*) AS row_count,
       count(DISTINCT r) AS distinct_rows
FROM (SELECT {k} AS k, x AS r FROM {t} x) GROUP BY k HAVING k IS NULL OR count(*) > 1"""
    for t, k in (("members", "customer_id"), ("pos_lines", "transaction_id"), ("point_ledger", "point_id")))

ORPHAN_RELATIONS = (
    ("line_member", "pos_lines", "customer_id", "members", "customer_id"),
    ("ledger_member", "point_ledger", "customer_id", "members", "customer_id"),
    ("ledger_line", "point_ledger", "transaction_id", "pos_lines", "transaction_id"),
)

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rel}' AS relation, {ck} AS key_value, count(*) AS child_rows FROM {child}
WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY {ck}"""
    for rel, child, ck, parent, pk in ORPHAN_RELATIONS)


def partner_point_cost(ledger: DataFrame, partners: DataFrame, yen_per_point: int = 1) -> DataFrame:
    """Points granted per partner and month, and their cost in yen, for partner billing.

    A grant is a posted event with points above 0 whose ``source_detail`` names a
    partner (surrounding spaces aside); redemptions and reversals lower nothing.
    """
    names = partners.select(F.trim("partner_name").alias("partner_name")).where("partner_name is not null").distinct()
    grants = (distinct_ledger(ledger, "points", "source_detail", "event_date").filter(F.col("points") > 0)
              .groupBy(F.trim("source_detail").alias("partner_name"), _month("event_date").alias("month"))
              .agg(F.sum("points").cast("long").alias("points_granted")))
    return grants.join(names, "partner_name").select(
        "partner_name", "month", "points_granted", (F.col("points_granted") * yen_per_point).alias("cost_yen"))


PARTNER_POINT_COST_SQL = f"""WITH {DISTINCT_LEDGER_CTE}
SELECT trim(p.partner_name) AS partner_name, CAST(date_trunc('month', event_date) AS DATE) AS month,
       CAST(sum(points) AS BIGINT) AS points_granted, CAST(sum(points) AS BIGINT) AS cost_yen
FROM ledger l JOIN (SELECT DISTINCT trim(partner_name) AS partner_name FROM partners) p
  ON trim(l.source_detail) = p.partner_name
WHERE points > 0 GROUP BY 1, 2"""
