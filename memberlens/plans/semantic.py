"""A declared model of facts, dimensions and relationships, queried with structured arguments.

The model names, per table, the dimensions one may group by and the facts one
may aggregate, plus the many-to-one relationships between tables.  A metric
query aggregates each fact table at its own grain -- joining in only the
dimension tables reachable along many-to-one relationships -- and then joins
the per-fact results on the requested dimensions.  A request that would fan
out (a dimension of a table the fact cannot reach many-to-one) is rejected, so
a member fact is never repeated per line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines, distinct_ledger
from memberlens.plans.sql_common import DISTINCT_LEDGER_CTE, current_lines_cte


@dataclass(frozen=True)
class TableSpec:
    key: str
    dimensions: tuple
    facts: tuple


@dataclass(frozen=True)
class Relationship:
    """``child.column`` refers many-to-one to ``parent``'s key."""

    child: str
    column: str
    parent: str


@dataclass(frozen=True)
class SemanticModel:
    tables: dict
    relationships: tuple

    def parents(self, table: str) -> list:
        return [r for r in self.relationships if r.child == table]


# The loyalty model: members, receipt lines and ledger events.  The ledger
# reaches members directly (its own customer_id), never through its line.
LOYALTY_MODEL = SemanticModel(
    tables={
        "members": TableSpec("customer_id", (
            "customer_id", "customer_name", "gender", "age", "prefecture", "city", "membership_rank", "occupation", "income_range",
            "enrollment_channel", "membership_status", "enrollment_date", "last_purchase_date", "birth_date"),
            ("total_points", "dm_consent_flag", "app_usage_flag", "age")),
        "pos_lines": TableSpec("transaction_id", (
            "transaction_id", "receipt_id", "customer_id", "transaction_date", "transaction_time", "channel_type", "partner_name",
            "store_id", "store_name", "product_category", "product_name", "payment_method"),
            ("quantity", "unit_price", "total_amount", "points_earned", "points_used")),
        "point_ledger": TableSpec("point_id", (
            "point_id", "customer_id", "transaction_id", "event_date", "event_type", "source_type", "source_detail", "expiration_date", "note"),
            ("points", "balance_after")),
    },
    relationships=(
        Relationship("pos_lines", "customer_id", "members"),
        Relationship("point_ledger", "customer_id", "members"),
        Relationship("point_ledger", "transaction_id", "pos_lines"),
    ),
)

AGGREGATES = {
    "sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg,
    "count": F.count, "count_distinct": F.count_distinct,
}


def _split(ref: str) -> tuple:
    table, column = ref.split(".", 1)
    return table, column


def _reachable(model: SemanticModel, start: str) -> dict:
    """Tables reachable many-to-one from ``start``: {table: path of relationships}.

    The first path found (breadth first, declaration order) is used, so the
    ledger reaches members through its own ``customer_id``.
    """
    paths = {start: []}
    frontier = [start]
    while frontier:
        nxt = []
        for t in frontier:
            for rel in model.parents(t):
                if rel.parent not in paths:
                    paths[rel.parent] = paths[t] + [rel]
                    nxt.append(rel.parent)
        frontier = nxt
    return paths


class Prepared:
    """A table with a preparation applied to just the columns a query reads."""

    def __init__(self, df: DataFrame, prepare):
        self.df = df
        self.prepare = prepare

    @property
    def columns(self):
        return self.df.columns

    def select_for(self, columns) -> DataFrame:
        return self.prepare(self.df, list(columns))


def prepared_tables(members: DataFrame, lines: DataFrame, ledger: DataFrame) -> dict:
    """The model's tables with each line and ledger event counted once.

    Lines are de-duplicated with only the columns a query reads, so a metric
    over two line columns never shuffles the other seventeen.
    """
    return {"members": members,
            "pos_lines": Prepared(lines, lambda df, cols: current_lines(df, cols)),
            "point_ledger": Prepared(ledger, lambda df, cols: distinct_ledger(df, *cols))}


def metric_query(tables: dict, dimensions, measures, filters=(), model: SemanticModel = LOYALTY_MODEL) -> DataFrame:
    """Aggregate declared facts by declared dimensions.

    ``dimensions``: ``"table.column"`` references; ``"table.column@month"`` groups a
    date column by its month (the result column keeps the column's name).  ``measures``: tuples
    ``(name, "table.column", aggregate)`` with an aggregate from
    :data:`AGGREGATES`.  ``filters``: ``("table.column", predicate)`` pairs,
    where ``predicate`` maps the column to a boolean Column; a filtered
    parent table restricts its facts (inner join), and a filter on a table that one
    of the facts cannot use is an error.  Returns one row per
    combination of dimension values present in any fact table, with one
    column per measure.

    When every aggregate of a fact table decomposes (sum, min, max, count,
    avg), the facts are first rolled up per join key, so a member with a huge
    share of the lines reaches the join as one row.
    """
    dims = [_split(d.removesuffix("@month")) for d in dimensions]
    months = {_split(d.removesuffix("@month")) for d in dimensions if d.endswith("@month")}
    for t, c in dims:
        if t not in model.tables or c not in model.tables[t].dimensions:
            raise ValueError(f"{t}.{c} is not a declared dimension")
    by_fact: dict = {}
    for name, ref, agg in measures:
        t, c = _split(ref)
        if agg not in AGGREGATES:
            raise ValueError(f"unknown aggregate {agg}")
        if c not in model.tables[t].facts and agg not in ("count", "count_distinct"):
            raise ValueError(f"{ref} is not a declared fact")
        by_fact.setdefault(t, []).append((name, c, agg))
    filt: dict = {}
    filt_cols: dict = {}
    for ref, pred in filters:
        t, c = _split(ref)
        filt.setdefault(t, []).append(pred(F.col(c)))
        filt_cols.setdefault(t, []).append(c)
    for t in filt:
        for fact in by_fact:
            if t != fact and t not in {r.parent for r in model.parents(fact)}:
                raise ValueError(f"a filter on {t} cannot apply to the facts of {fact}")
    dim_names = [f"{t}__{c}" for t, c in dims]
    results = [_fact_result(tables, model, fact, wanted, dims, filt, filt_cols, months) for fact, wanted in by_fact.items()]
    if not dim_names:
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r, allowMissingColumns=True)
        return out.agg(*[F.max(n).alias(n) for n, _, _ in measures])
    out = results[0]
    for r in results[1:]:
        r = r.select(*[F.col(d).alias(f"_r_{d}") for d in dim_names], *[c for c in r.columns if c not in dim_names])
        cond = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"_r_{d}")) for d in dim_names])
        joined = out.join(r, cond, "full")
        out = joined.select(*[F.coalesce(F.col(d), F.col(f"_r_{d}")).alias(d) for d in dim_names],
                            *[c for c in joined.columns if c not in dim_names and not c.startswith("_r_")])
    names = [c for _, c in dims]
    return out.select(*[F.col(f"{t}__{c}").alias(c if names.count(c) == 1 else f"{t}_{c}") for t, c in dims],
                      *[n for n, _, _ in measures])


DECOMPOSABLE = {"sum", "min", "max", "count", "avg"}


def _prefixed(tables: dict, table: str, filt: dict, columns=None, months=()) -> DataFrame:
    src = tables[table]
    if isinstance(src, Prepared):
        df = src.select_for(columns if columns is not None else src.columns)
    else:
        df = src if columns is None else src.select(*[c for c in src.columns if c in set(columns)])
    for pred in filt.get(table, []):
        df = df.filter(pred)
    return df.select(*[(month_of(F.col(c)) if (table, c) in months else F.col(c)).alias(f"{table}__{c}") for c in df.columns])


def _needed(model, table: str, wanted, dims, rels, filt_cols) -> list:
    """Columns of ``table`` a fact query reads: measures, dimensions, join keys, filtered columns."""
    cols = [c for _, c, _ in wanted] if wanted else []
    cols += [c for t, c in dims if t == table]
    cols += [r.column for r in rels if r.child == table]
    cols += [model.tables[table].key] if any(r.parent == table for r in rels) else []
    cols += filt_cols.get(table, [])
    return list(dict.fromkeys(cols))


def _fact_result(tables, model, fact, wanted, dims, filt, filt_cols, months) -> DataFrame:
    paths = _reachable(model, fact)
    for t, c in dims:
        if t not in paths:
            raise ValueError(f"{t}.{c} cannot be reached many-to-one from {fact}; the result would fan out")
    rels = []
    for t, _ in dims:
        for rel in paths[t]:
            if rel not in rels:
                rels.append(rel)
    rels += [Relationship(fact, r.column, r.parent) for r in model.parents(fact)
             if r.parent in filt and all(x.parent != r.parent for x in rels)]
    df = _prefixed(tables, fact, filt, _needed(model, fact, wanted, dims, rels, filt_cols), months)
    local_dims = [f"{t}__{c}" for t, c in dims if t == fact]
    keys = [f"{r.child}__{r.column}" for r in rels if r.child == fact]
    pre = all(agg in DECOMPOSABLE for _, _, agg in wanted) and rels
    if pre:
        parts = []
        for name, c, agg in wanted:
            col = F.col(f"{fact}__{c}")
            if agg == "avg":
                parts += [F.sum(col).alias(f"_{name}_s"), F.count(col).alias(f"_{name}_n")]
            else:
                parts.append(AGGREGATES[agg](col).alias(f"_{name}"))
        df = df.groupBy(*dict.fromkeys(local_dims + keys)).agg(*parts)
    for rel in rels:
        parent = _prefixed(tables, rel.parent, filt, _needed(model, rel.parent, [], dims, rels, filt_cols), months)
        pkey = f"{rel.parent}__{model.tables[rel.parent].key}"
        df = df.join(parent, df[f"{rel.child}__{rel.column}"] == parent[pkey],
                     "inner" if rel.parent in filt else "left")
    dim_names = [f"{t}__{c}" for t, c in dims]
    if pre:
        final = []
        for name, _, agg in wanted:
            if agg == "avg":
                final.append((F.sum(f"_{name}_s") / F.sum(f"_{name}_n")).alias(name))
            elif agg == "count":
                final.append(F.sum(f"_{name}").alias(name))
            else:
                final.append(AGGREGATES[agg](F.col(f"_{name}")).alias(name))
    else:
        final = [AGGREGATES[agg](F.col(f"{fact}__{c}")).alias(name) for name, c, agg in wanted]
    return df.groupBy(*dim_names).agg(*final) if dim_names else df.agg(*final)


def month_of(col: Column) -> Column:
    return F.trunc(col, "MM")


# Standard report: per rank and status, member points held, sales and lines of
# the members' current lines, and points moved in the posted ledger.
DEFAULT_DIMENSIONS = ("members.membership_rank", "members.membership_status")
DEFAULT_MEASURES = (
    ("members", "members.customer_id", "count"),
    ("member_points", "members.total_points", "sum"),
    ("sales", "pos_lines.total_amount", "sum"),
    ("lines", "pos_lines.transaction_id", "count"),
    ("ledger_points", "point_ledger.points", "sum"),
)

SEMANTIC_METRIC_QUERY_SQL = f"""WITH {current_lines_cte(["customer_id", "total_amount"])}, {DISTINCT_LEDGER_CTE},
m AS (SELECT membership_rank, membership_status, count(customer_id) AS members,
             sum(total_points) AS member_points FROM members GROUP BY 1, 2),
l AS (SELECT m.membership_rank, m.membership_status, sum(c.total_amount) AS sales, count(c.transaction_id) AS lines
      FROM current_lines c LEFT JOIN members m ON c.customer_id = m.customer_id GROUP BY 1, 2),
g AS (SELECT m.membership_rank, m.membership_status, sum(x.points) AS ledger_points
      FROM ledger x LEFT JOIN members m ON x.customer_id = m.customer_id GROUP BY 1, 2),
k AS (SELECT membership_rank, membership_status FROM m UNION SELECT membership_rank, membership_status FROM l
      UNION SELECT membership_rank, membership_status FROM g)
SELECT k.membership_rank, k.membership_status, m.members, CAST(m.member_points AS BIGINT) AS member_points,
       CAST(l.sales AS BIGINT) AS sales, l.lines, CAST(g.ledger_points AS BIGINT) AS ledger_points
FROM k LEFT JOIN m ON k.membership_rank IS NOT DISTINCT FROM m.membership_rank
                  AND k.membership_status IS NOT DISTINCT FROM m.membership_status
       LEFT JOIN l ON k.membership_rank IS NOT DISTINCT FROM l.membership_rank
                  AND k.membership_status IS NOT DISTINCT FROM l.membership_status
       LEFT JOIN g ON k.membership_rank IS NOT DISTINCT FROM g.membership_rank
                  AND k.membership_status IS NOT DISTINCT FROM g.membership_status"""
