"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as _dt

from memberlens.schemas import LEDGER_FIELDS, LINE_FIELDS, LINE_LOAD_FIELDS, MEMBER_FIELDS, struct_type

D = _dt.date.fromisoformat


def members_df(spark, rows):
    """Members from dicts; unspecified columns are null."""
    names = [f.name for f in MEMBER_FIELDS]
    schema = struct_type(MEMBER_FIELDS)
    schema = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def lines_df(spark, rows):
    """Stored receipt lines from dicts; loaded_at and source_file get defaults."""
    fields = LINE_FIELDS + LINE_LOAD_FIELDS
    names = [f.name for f in fields]
    schema = struct_type(fields)
    schema = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("transaction_id", f"T{i:05d}")
        r.setdefault("receipt_id", f"R{i:05d}")
        r.setdefault("loaded_at", _dt.datetime(2024, 1, 1) + _dt.timedelta(days=i))
        r.setdefault("source_file", "load.csv")
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, schema)


def ledger_df(spark, rows):
    names = [f.name for f in LEDGER_FIELDS]
    schema = struct_type(LEDGER_FIELDS)
    schema = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
