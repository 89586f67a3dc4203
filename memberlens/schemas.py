"""Schemas of the loyalty tables and the rules of their typed loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One column of a stored table.

    ``kind`` is the load type: string, int, bigint, date, time (an HH:MM:SS
    string) or timestamp.  ``max_len`` is the declared character length of a
    string column; ``required`` columns (keys included) may not be null.
    """

    name: str
    kind: str
    max_len: int | None = None
    required: bool = False


SPARK_TYPES = {
    "string": T.StringType(),
    "time": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

MEMBER_FIELDS = (
    Field("customer_id", "string", 20, True),
    Field("customer_name", "string", 100, True),
    Field("gender", "string", 10),
    Field("age", "int"),
    Field("birth_date", "date"),
    Field("prefecture", "string", 20),
    Field("city", "string", 50),
    Field("enrollment_date", "date"),
    Field("total_points", "bigint"),
    Field("membership_rank", "string", 20),
    Field("occupation", "string", 30),
    Field("income_range", "string", 30),
    Field("email", "string", 100),
    Field("phone_number", "string", 20),
    Field("enrollment_channel", "string", 20),
    Field("last_purchase_date", "date"),
    Field("membership_status", "string", 20),
    Field("dm_consent_flag", "int"),
    Field("app_usage_flag", "int"),
)

LINE_FIELDS = (
    Field("transaction_id", "string", 20, True),
    Field("receipt_id", "string", 20, True),
    Field("customer_id", "string", 20, True),
    Field("transaction_date", "date", None, True),
    Field("transaction_time", "time"),
    Field("channel_type", "string", 20),
    Field("partner_name", "string", 50),
    Field("store_id", "string", 20),
    Field("store_name", "string", 100),
    Field("product_category", "string", 50),
    Field("product_name", "string", 100),
    Field("quantity", "int"),
    Field("unit_price", "bigint"),
    Field("total_amount", "bigint"),
    Field("points_earned", "bigint"),
    Field("points_used", "bigint"),
    Field("payment_method", "string", 30),
)

# Columns the loader adds to every stored receipt line.
LINE_LOAD_FIELDS = (
    Field("source_file", "string"),
    Field("loaded_at", "timestamp"),
)

LEDGER_FIELDS = (
    Field("point_id", "string", 20, True),
    Field("customer_id", "string", 20, True),
    Field("event_date", "date", None, True),
    Field("event_type", "string", 20),
    Field("points", "bigint"),
    Field("balance_after", "bigint"),
    Field("source_type", "string", 30),
    Field("source_detail", "string", 50),
    Field("transaction_id", "string", 20),
    Field("expiration_date", "date"),
    Field("note", "string", 200),
)

TABLE_FIELDS = {
    "members": MEMBER_FIELDS,
    "pos_lines": LINE_FIELDS,
    "point_ledger": LEDGER_FIELDS,
}

PRIMARY_KEYS = {
    "members": "customer_id",
    "pos_lines": "transaction_id",
    "point_ledger": "point_id",
}


def struct_type(fields) -> T.StructType:
    return T.StructType([T.StructField(f.name, SPARK_TYPES[f.kind], not f.required) for f in fields])


def column_names(fields) -> list[str]:
    return [f.name for f in fields]


MEMBER_COLUMNS = column_names(MEMBER_FIELDS)
LINE_COLUMNS = column_names(LINE_FIELDS) + column_names(LINE_LOAD_FIELDS)
LEDGER_COLUMNS = column_names(LEDGER_FIELDS)

# The short member profile shown next to a segment (no contact data).
SHORT_PROFILE = [
    "customer_id", "customer_name", "gender", "age", "prefecture", "membership_rank",
    "total_points", "last_purchase_date", "membership_status",
]

# The member profile written to exported lists; email, phone and birth date are never exported.
EXPORT_PROFILE = [
    "customer_id", "customer_name", "gender", "age", "prefecture", "city", "membership_rank",
    "membership_status", "total_points", "last_purchase_date", "enrollment_date", "occupation",
    "income_range", "enrollment_channel", "dm_consent_flag", "app_usage_flag",
]

# Point event types with their order inside one day: grants post before debits,
# expiry always last.
EVENT_PRIORITY = {"earn": 0, "bonus": 1, "adjust": 2, "redeem": 3, "expire": 4}

# Order in which event-type summaries are reported.
EVENT_REPORT_ORDER = ("earn", "bonus", "redeem", "expire", "adjust")
