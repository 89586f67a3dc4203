"""Shared fragments of the reference SQL used to test the jobs (DuckDB dialect)."""

LINE_VALUES = (
    "receipt_id", "customer_id", "transaction_date", "transaction_time", "channel_type", "partner_name",
    "store_id", "store_name", "product_category", "product_name", "quantity", "unit_price", "total_amount",
    "points_earned", "points_used", "payment_method")


def current_lines_cte(columns=None) -> str:
    """Receipt lines with re-sent and repeated copies removed: the earliest load wins, column by column."""
    values = ", ".join(f"min({c}) AS {c}" for c in LINE_VALUES if columns is None or c in columns)
    return f"""current_lines AS (
  SELECT transaction_id{", " + values if values else ""}, source_file, loaded_at
  FROM (SELECT * FROM pos_lines
        QUALIFY rank() OVER (PARTITION BY transaction_id
                             ORDER BY loaded_at NULLS LAST, source_file NULLS LAST) = 1)
  GROUP BY transaction_id, loaded_at, source_file
)"""


CURRENT_LINES_CTE = current_lines_cte()

# The posted ledger with repeated point_id rows counted once.
DISTINCT_LEDGER_CTE = """ledger AS (SELECT DISTINCT * FROM point_ledger)"""


def latest_balance_cte(as_of: str, name: str = "closing") -> str:
    """Each member's last posted balance on or before ``as_of``."""
    return f"""{name} AS (
  SELECT customer_id, event_date AS last_event_date, balance_after AS balance
  FROM (SELECT DISTINCT * FROM point_ledger) l
  WHERE balance_after IS NOT NULL AND event_date <= DATE '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_date DESC, point_id DESC) = 1
)"""
