"""One entry point per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the stored tables as ``<name>.parquet``.  Each job reads the
tables it needs, applies the documented default parameters and returns the
lazy result; callers that want other parameters use the plan functions in
:mod:`memberlens.plans` directly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions import filters as flt
from memberlens.operators import quality, sampling
from memberlens.plans import (audiences, baskets, campaigns, cleanlines, cleanmerge, cohorts, disclosure, erasure, facets, history, lapses, ledger, lookalikes,
                              matching, metrics, overlap, posting, propensity, reconciliation, rfm, screen, segments, semantic, stage_load, statements)
from memberlens.schemas import PRIMARY_KEYS, TABLE_FIELDS
from memberlens.sources import idlists, staging
from memberlens.session import checkpoint_dir, output_dir, write_mode
from memberlens.sources.exports import export_csv
from memberlens.sources.tables import Tables, replace_table



def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- metrics

def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar month."""
    return metrics.monthly_sales(_t(spark, folder).pos_lines)


def sales_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Members and sales per membership rank, non-buyers included."""
    t = _t(spark, folder)
    return metrics.sales_by_rank(t.members, t.pos_lines)


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and percent of all lines per channel."""
    return metrics.channel_share(_t(spark, folder).pos_lines)


def top_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The ten partners with most lines."""
    return metrics.top_partners(_t(spark, folder).pos_lines, 10)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct buyers, receipts and ledger members."""
    t = _t(spark, folder)
    return metrics.distinct_counts(t.pos_lines, t.point_ledger)


def partner_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, points earned and buyers per partner and month."""
    return metrics.partner_monthly_sales(_t(spark, folder).pos_lines)


def receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per receipt with its line count, amount and points."""
    return metrics.receipt_totals(_t(spark, folder).pos_lines)


def member_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buying member: receipts, lines, sales, points, first and last purchase."""
    return metrics.member_purchase_summary(_t(spark, folder).pos_lines)


def rank_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, lines and sales by membership rank and channel."""
    t = _t(spark, folder)
    return metrics.rank_channel_sales(t.members, t.pos_lines)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded more than a week after their sale, per load day."""
    return metrics.late_arrival_report(_t(spark, folder).pos_lines, 7)


def line_points_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose recorded points differ from their partner's rate."""
    t = _t(spark, folder)
    return metrics.line_points_audit(t.pos_lines, t.partners)


def redemption_first_line(spark: SparkSession, folder: str) -> DataFrame:
    """Each receipt's redeemed points placed on its first line."""
    return metrics.redemption_first_line(_t(spark, folder).pos_lines)


def transactions_with_member(spark: SparkSession, folder: str) -> DataFrame:
    """Each receipt line with its member's attributes."""
    t = _t(spark, folder)
    return metrics.transactions_with_member(t.pos_lines, t.members)


def ledger_with_member(spark: SparkSession, folder: str) -> DataFrame:
    """Each posted point event with its member's attributes."""
    t = _t(spark, folder)
    return metrics.ledger_with_member(t.point_ledger, t.members)


def ledger_with_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each posted point event with its originating receipt line."""
    t = _t(spark, folder)
    return metrics.ledger_with_transaction(t.point_ledger, t.pos_lines)


def event_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Events and percent per point event type in the fixed order."""
    return metrics.event_type_share(_t(spark, folder).point_ledger)


def monthly_point_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Points moved per month and event type."""
    return metrics.monthly_point_flow(_t(spark, folder).point_ledger)


def expiring_points_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Granted points per month of their expiration date, from 2025-06-01."""
    return metrics.expiring_points_by_month(_t(spark, folder).point_ledger)


def latest_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's posted balance as of the reference date."""
    return metrics.latest_balances(_t(spark, folder).point_ledger)


def points_liability_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding posted points per rank as of the posting cut-off."""
    t = _t(spark, folder)
    return metrics.points_liability_by_rank(t.point_ledger, t.members)


def closing_balance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, upper median and maximum closing balance."""
    return metrics.closing_balance_stats(_t(spark, folder).point_ledger)


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of closing balances."""
    return metrics.approx_balance_quantiles(_t(spark, folder).point_ledger)


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per month."""
    return metrics.approx_monthly_buyers(_t(spark, folder).pos_lines)


def approx_partner_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per partner."""
    return metrics.approx_partner_buyers(_t(spark, folder).pos_lines)


def population_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct members."""
    return metrics.population_count(_t(spark, folder).members)


def high_balance_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members with at least 5,000 points by master and by ledger."""
    t = _t(spark, folder)
    return metrics.high_balance_members(t.members, t.point_ledger)


def member_360_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, purchase summary and closing balance per member."""
    t = _t(spark, folder)
    return metrics.member_360_profile(t.members, t.pos_lines, t.point_ledger)


def earn_posting_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose line points and posted earn points differ."""
    t = _t(spark, folder)
    return metrics.earn_posting_reconciliation(t.pos_lines, t.point_ledger)


# ---------------------------------------------------------------- segments

def _segment_tables(spark, folder):
    t = _t(spark, folder)
    return t.members, t.pos_lines, t.point_ledger


def segment_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Members with an online or store line of 1,000-50,000 yen in 2025."""
    conds = (flt.in_list("channel_type", "online", "store"), flt.between("total_amount", 1000, 50000),
             flt.date_between("transaction_date", "2025-01-01", "2025-12-31"))
    return segments.segment_keys(_t(spark, folder).pos_lines, conds)


def segment_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Members passing the standard segment filters on all three tables."""
    return segments.segment_intersect(*_segment_tables(spark, folder))


def segment_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Waterfall of the standard segment."""
    return segments.segment_waterfall(*_segment_tables(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Short profile of the standard segment."""
    m, l, g = _segment_tables(spark, folder)
    return segments.segment_profile(m, segments.segment_intersect(m, l, g))


def segment_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 smallest IDs of the standard segment, ranked by points."""
    m, l, g = _segment_tables(spark, folder)
    return segments.segment_preview(m, segments.segment_intersect(m, l, g), 500)


def segment_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The top 500 members of the standard segment by points."""
    m, l, g = _segment_tables(spark, folder)
    return segments.segment_top_k(m, segments.segment_intersect(m, l, g), "total_points", 500)


def segment_funnel_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole segment job: funnel counts, exported IDs, preview and waterfall of the standard segment.

    Writes ``ids`` (one ID per line), ``preview`` (CSV with a byte-order mark)
    and ``waterfall`` under ``out_dir`` and returns the funnel.
    """
    m, l, g = _segment_tables(spark, folder)
    out = out_dir or output_dir(spark, "segment")
    seg = segments.segment_intersect(m, l, g)
    segments.export_ids(seg, f"{out}/ids")
    export_csv(segments.segment_preview(m, seg, 500), f"{out}/preview")
    segments.segment_waterfall(m, l, g).write.mode(write_mode(out)).parquet(f"{out}/waterfall")
    return segments.segment_funnel(m, l, g)


def segment_screen_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Members left and active filters per stage, from the filter screen's settings as they stand."""
    return screen.screen_funnel(*_segment_tables(spark, folder))


def region_rank_members(spark: SparkSession, folder: str) -> DataFrame:
    """Gold members of the most common prefecture."""
    return segments.region_rank_members(_t(spark, folder).members)


def recent_big_spenders(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Members who spent 100,000 yen or more in the three months before the reference date.

    With the ``table_path`` of a merged clean line table, only its latest months are read.
    """
    if table_path:
        since = segments.REFERENCE_DATE - _dt.timedelta(days=93)
        return segments.recent_big_spenders(cleanmerge.clean_lines(spark, table_path, since), clean=True)
    return segments.recent_big_spenders(_t(spark, folder).pos_lines)


def contactable_app_users(spark: SparkSession, folder: str) -> DataFrame:
    """Members who use the app and agreed to direct mail."""
    return segments.contactable_app_users(_t(spark, folder).members)


def demographic_category_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Women in their thirties who bought cosmetics."""
    t = _t(spark, folder)
    return segments.demographic_category_buyers(t.members, t.pos_lines)


def dormant_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose last purchase was a year or more before the reference date."""
    return segments.dormant_members(_t(spark, folder).members)


def dm_campaign_audience(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Direct-mail audience, also written as CSV with a byte-order mark."""
    t = _t(spark, folder)
    audience = segments.dm_campaign_audience(t.members, t.pos_lines)
    export_csv(audience, out_dir or output_dir(spark, "dm-audience"))
    return audience


def segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise overlap of the six named segments."""
    return segments.segment_overlap(*_segment_tables(spark, folder))


def sql_segment_export(spark: SparkSession, folder: str, sql: str = segments.DEFAULT_SEGMENT_SQL,
                       out_dir: str | None = None) -> DataFrame:
    """Run a supplied query over the three tables and export its customer IDs."""
    _t(spark, folder).register_views()
    seg = segments.sql_segment(spark, sql)
    segments.export_ids(seg, out_dir or output_dir(spark, "sql-segment"))
    return seg


# ---------------------------------------------------------------- facets

def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Partner choices for store lines of 100-5,000 yen."""
    conds = (flt.in_list("channel_type", "store"), flt.in_list("partner_name", "Corner Mart"),
             flt.between("total_amount", 100, 5000))
    return facets.facet_values(_t(spark, folder).pos_lines, "partner_name", conds)


def facet_numeric_range(spark: SparkSession, folder: str) -> DataFrame:
    """Amount bounds of online single-item lines."""
    conds = (flt.in_list("channel_type", "online"), flt.between("total_amount", 0, 100),
             flt.between("quantity", 1, 1), flt.date_between("transaction_date", "2025-01-01", "2025-01-31"))
    return facets.facet_numeric_range(_t(spark, folder).pos_lines, "total_amount", conds)


def facet_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Date bounds of expiry events."""
    conds = (flt.in_list("event_type", "expire"), flt.between("points", -100, 0),
             flt.date_between("event_date", "2025-01-01", "2025-12-31"))
    return facets.facet_date_range(_t(spark, folder).point_ledger, "event_date", conds)


def facet_panel_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All facets of the segment screen under the standard segment filters."""
    m, l, g = _segment_tables(spark, folder)
    f = segments.DEFAULT_FILTERS
    return facets.facet_panel({"members": m, "pos_lines": l, "point_ledger": g},
                              {"members": f.members, "pos_lines": f.lines, "point_ledger": f.ledger})


# ---------------------------------------------------------------- point ledger

def point_ledger_build(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Whole ledger job: earn and redeem events from the lines, posted, dated and numbered.

    The ledger is written as Parquet (to ``out_path`` or a fresh output
    folder) and returned as read back from there.
    """
    path = out_path or output_dir(spark, "point-ledger")
    ledger.point_ledger_from_lines(_t(spark, folder).pos_lines).write.mode(write_mode(path)).parquet(path)
    return spark.read.parquet(path)


def point_ledger_full_rebuild(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the whole ledger: lines, reversals, bonuses and inactivity expiry."""
    t = _t(spark, folder)
    path = out_path or output_dir(spark, "point-ledger-full")
    ledger.full_ledger(t.pos_lines, t.line_returns, t.members, t.campaigns).write.mode(write_mode(path)).parquet(path)
    return spark.read.parquet(path)


def ledger_posting_run(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Post new lines and returns since the last cut-off onto the ledger; writes and returns the rows after the cut-off."""
    t = _t(spark, folder)
    path = out_path or output_dir(spark, "posting-run")
    posting.post_after(t.point_ledger, t.pos_lines, t.line_returns, metrics.POSTING_CUTOFF).write.parquet(path)
    return spark.read.parquet(path)


def withdrawn_member_erasure(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the tables without the personal data of withdrawn members and report what was erased."""
    t = _t(spark, folder)
    path = out_path or output_dir(spark, "erased")
    erasure.write_erased({name: t.get(name) for name in erasure.ERASED_TABLES}, path)
    return erasure.erasure_report(spark, path)


def ledger_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Posted ledger rows whose balance differs from the recomputed floored balance."""
    return ledger.ledger_balance_audit(_t(spark, folder).point_ledger)


def member_activity_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's activity window for point events."""
    return ledger.activity_window(_t(spark, folder).members).select("customer_id", "window_start", "window_end")


def eligible_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members who can take part in point events."""
    return ledger.eligible_members(_t(spark, folder).members).select("customer_id", "membership_status")


def enrollment_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Welcome bonus events."""
    return ledger.enrollment_bonus(_t(spark, folder).members)


def birthday_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Birthday bonus events."""
    return ledger.birthday_bonus(_t(spark, folder).members)


def campaign_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign bonus events."""
    t = _t(spark, folder)
    return ledger.campaign_bonus(t.members, t.campaigns)


def return_adjustment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Point reversals for returned, cancelled or corrected lines."""
    t = _t(spark, folder)
    return ledger.return_adjustments(t.line_returns, t.pos_lines)


def inactivity_expiry_events(spark: SparkSession, folder: str) -> DataFrame:
    """Inactivity expiry events from the balances of the line ledger."""
    t = _t(spark, folder)
    return ledger.inactivity_expiry(t.members, ledger.line_events(t.pos_lines))


# ---------------------------------------------------------------- staged files

def stage_file_routing(spark: SparkSession, folder: str) -> DataFrame:
    """The table each staged path loads into."""
    return staging.file_routing(_t(spark, folder).landing_lines)


def members_stage_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed member rows of the staged member files; the table is replaced and rejects quarantined."""
    return _stage_load(spark, folder, "members", out_dir)


def transactions_stage_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed receipt lines of the staged line files; the table is replaced and rejects quarantined."""
    return _stage_load(spark, folder, "pos_lines", out_dir)


def point_history_stage_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed ledger rows of the staged point-history files; the table is replaced and rejects quarantined."""
    return _stage_load(spark, folder, "point_ledger", out_dir)


def _stage_load(spark, folder, table, out_dir):
    landing = _t(spark, folder).landing_lines
    out = out_dir or output_dir(spark, f"stage-{table}")
    # Parse once; the table and the quarantine are both cut from the same result.
    checkpoint_dir(spark)
    parsed = staging.parse_lines(staging.staged_table_lines(landing, table), table).checkpoint(eager=True)
    parsed.filter(parsed.reason.isNotNull()).select("file_path", "line_no", "reason", "line") \
        .write.mode("append").parquet(f"{out}/quarantine")
    return replace_table(parsed.filter(parsed.reason.isNull()), f"{out}/{table}", TABLE_FIELDS[table])


def stage_load_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected staged data line with its first reason; the quarantine keeps the raw line."""
    rejects = staging.rejected_lines(_t(spark, folder).landing_lines)
    out = out_dir or output_dir(spark, "quarantine")
    rejects.write.mode(write_mode(out)).parquet(out)
    return spark.read.parquet(out).select("file_path", "line_no", "table_name", "reason")


def loyalty_stage_setup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole setup job: route, load typed with quarantine, replace the three tables, count rows."""
    out = out_dir or output_dir(spark, "setup")
    return stage_load.setup_tables(spark, _t(spark, folder).landing_lines, out)


def stage_load_restart(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Incremental, restartable load of every staging not loaded yet; returns the load log."""
    state = state_dir or output_dir(spark, "stage-state")
    stage_load.process_stagings(spark, _t(spark, folder).landing_lines, state)
    return stage_load.load_log(spark, state)


# ---------------------------------------------------------------- uploaded ID lists

def id_list_read(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded ID lists with the chosen ID column and raw IDs."""
    return idlists.read_id_lists(_t(spark, folder).landing_lines)


def clean_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned uploaded IDs."""
    return idlists.clean_ids(idlists.read_id_lists(_t(spark, folder).landing_lines))


def id_list_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 raw IDs of each upload."""
    return idlists.preview_ids(idlists.read_id_lists(_t(spark, folder).landing_lines), 100)


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded, distinct and matched IDs and the match rate per upload."""
    t = _t(spark, folder)
    ids = idlists.read_id_lists(t.landing_lines)
    uploads = idlists.id_columns(idlists.upload_lines(t.landing_lines))
    return matching.match_rate(idlists.clean_ids(ids), t.members, uploads)


def id_list_match_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole list-match job: matched members' export profile per upload, written as CSV, plus match rates."""
    t = _t(spark, folder)
    out = out_dir or output_dir(spark, "list-match")
    ids = idlists.read_id_lists(t.landing_lines)
    cleaned = idlists.clean_ids(ids)
    matches = matching.match_members(cleaned, t.members)
    matching.export_matches(matches, f"{out}/profiles")
    uploads = idlists.id_columns(idlists.upload_lines(t.landing_lines))
    matching.match_rate(cleaned, t.members, uploads).write.mode(write_mode(out)).parquet(f"{out}/match_rate")
    return matches


def lookalike_audience(spark: SparkSession, folder: str, k: int = 1000) -> DataFrame:
    """The members most like those on each uploaded list but not on it."""
    t = _t(spark, folder)
    return lookalikes.lookalikes(idlists.clean_ids(idlists.read_id_lists(t.landing_lines)), t.members, k)


# ---------------------------------------------------------------- samples, models, metric queries

SAMPLE_SEED = 20260315

# Draw weight per rank (labels exact), scaled by ten so dormant members' 0.4 factor stays whole.
RANK_WEIGHTS = {"platinum": 80, "gold": 50, "silver": 30}
OTHER_RANK_WEIGHT = 10


def sample_members_exact(spark: SparkSession, folder: str, n: int = 1000, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, members) distinct members, reproducible by seed."""
    return sampling.sample_exact(_t(spark, folder).members, "customer_id", n, seed)


def sample_members_weighted(spark: SparkSession, folder: str, n: int = 100000,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """n draws with replacement, weighted by rank and status (withdrawn never drawn)."""
    m = _t(spark, folder).members
    rank = F.col("membership_rank")
    base = F.lit(OTHER_RANK_WEIGHT)
    for label, w in reversed(list(RANK_WEIGHTS.items())):
        base = F.when(rank == F.lit(label), F.lit(w)).otherwise(base)
    status = F.col("membership_status")
    weight = (F.when(status.eqNullSafe("withdrawn"), F.lit(0))
              .when(status.eqNullSafe("dormant"), base * 4 / 10).otherwise(base))
    weighted = m.select("customer_id", weight.cast("long").alias("weight"))
    return sampling.sample_weighted(weighted, "customer_id", "weight", n, seed, scale=1)


def dormancy_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Dormancy score of every active or dormant member."""
    t = _t(spark, folder)
    return propensity.dormancy_scores(t.members, t.pos_lines)


def semantic_metric_query(spark: SparkSession, folder: str) -> DataFrame:
    """Member count, member points, sales, lines and ledger points per rank and status."""
    t = _t(spark, folder)
    tables = semantic.prepared_tables(t.members, t.pos_lines, t.point_ledger)
    return semantic.metric_query(tables, semantic.DEFAULT_DIMENSIONS, semantic.DEFAULT_MEASURES)


# ---------------------------------------------------------------- table checks

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the three main tables."""
    t = _t(spark, folder)
    return quality.table_row_counts({"members": t.members, "pos_lines": t.pos_lines,
                                     "point_ledger": t.point_ledger})


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated primary keys of the three main tables."""
    t = _t(spark, folder)
    parts = [quality.duplicate_keys(t.get(name), key, name) for name, key in PRIMARY_KEYS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References without a parent row."""
    t = _t(spark, folder)
    parts = [quality.orphan_keys(t.get(child), ck, t.get(parent), pk, rel)
             for rel, child, ck, parent, pk in metrics.ORPHAN_RELATIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def line_dedup_current(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """One current row per line, upserted into the clean line table by ``transaction_id``."""
    path = table_path or output_dir(spark, "clean-lines")
    return cleanlines.upsert_current_lines(spark, _t(spark, folder).pos_lines, path)


def clean_line_merge(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge the loads that the clean line table lacks and return what each load brought."""
    path = table_path or output_dir(spark, "merged-lines")
    return cleanmerge.merge_loads(_t(spark, folder).pos_lines, path).drop("merge")


# ---------------------------------------------------------------- activity over time

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of each enrolment-month cohort by months since enrolment."""
    t = _t(spark, folder)
    return cohorts.cohort_retention(t.members, t.pos_lines)


def monthly_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new and returning buyers per month."""
    return cohorts.monthly_active_buyers(_t(spark, folder).pos_lines)


def member_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores of buying members."""
    t = _t(spark, folder)
    return rfm.rfm_scores(t.members, t.pos_lines)


def partner_point_cost(spark: SparkSession, folder: str, yen_per_point: int = 1) -> DataFrame:
    """Points granted per partner and month, valued in yen."""
    t = _t(spark, folder)
    return metrics.partner_point_cost(t.point_ledger, t.partners, yen_per_point)


def rank_migration(spark: SparkSession, folder: str, from_load: str = "2025-04-01", to_load: str = "2026-03-15") -> DataFrame:
    """Members whose rank changed between two loads of the member master."""
    return cohorts.rank_migration(_t(spark, folder).get("members_history"), _dt.date.fromisoformat(from_load),
                                  _dt.date.fromisoformat(to_load))


def household_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Household of every member: those sharing an e-mail address or phone number, directly or through others."""
    return segments.household_groups(_t(spark, folder).members)


def member_master_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and status periods of every member, from the loads of the member master."""
    return history.master_periods(_t(spark, folder).members_history)


def sales_by_rank_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, lines and sales by the rank that members held when they bought."""
    t = _t(spark, folder)
    return history.sales_by_rank_at_purchase(t.pos_lines, t.members_history)


# ---------------------------------------------------------------- points, campaigns and products

def expiring_points_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Points that will really lapse from June 2025 on, per member and month and in total."""
    return lapses.expiring_points_fifo(_t(spark, folder).point_ledger)


def campaign_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of the members that each campaign paid, 30 days before and after the payment."""
    t = _t(spark, folder)
    return campaigns.campaign_uplift(t.campaigns, t.members, t.pos_lines)


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together, with confidence and lift."""
    return baskets.basket_affinity(_t(spark, folder).pos_lines)


# ---------------------------------------------------------------- stored summaries

def filter_value_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Members that each filter choice reaches, in total and within the standard segment."""
    t, path = _t(spark, folder), output_dir(spark, "audiences")
    audiences.store_audiences({name: t.get(name) for name in facets.CATALOGUE}, path)
    return audiences.audience_sizes(spark, path, segment_intersect(spark, folder))


def month_buyer_overlap(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Buyers that months have together and in common; with ``table_path``, only new loads are read."""
    path = table_path or output_dir(spark, "month-buyers")
    overlap.add_loads(_t(spark, folder).pos_lines, path)
    return overlap.month_overlap(spark, path)


# ---------------------------------------------------------------- statements and reconciliation

def member_point_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly point statement of every member."""
    t = _t(spark, folder)
    return statements.member_point_statement(t.point_ledger, t.members)


def monthly_rank_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and buyers beside points granted and taken, per month and rank."""
    t = _t(spark, folder)
    return statements.monthly_rank_scorecard(t.members, t.pos_lines, t.point_ledger)


def pricing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Deviations of recorded amounts and points from price, quantity and rate, per partner."""
    t = _t(spark, folder)
    return reconciliation.pricing_reconciliation(t.pos_lines, t.partners)


def line_posting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose points are missing, doubled or different in the posted ledger."""
    t = _t(spark, folder)
    return reconciliation.line_posting_gaps(t.pos_lines, t.point_ledger)


def partner_audience_report(spark: SparkSession, folder: str) -> DataFrame:
    """Who buys at each partner, in groups of at least ten buyers."""
    t = _t(spark, folder)
    return disclosure.partner_audience(t.pos_lines, t.members)
