"""Erasing the personal data of members who withdrew, in every table that names them.

Their IDs are replaced by substitutes, the same in all tables, so that sales,
points and numbers of customers stay right.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MASTER_TABLES = ("members", "members_history")
ERASED_TABLES = (*MASTER_TABLES, "pos_lines", "point_ledger")
ERASED_NAME = "erased"
PERSONAL_COLUMNS = ("birth_date", "city", "email", "phone_number")


def substitutes(members: DataFrame) -> DataFrame:
    """customer_id and substitute of every withdrawn member.

    A substitute is a keyed digest of the ID under a random key that only this
    process and its tasks know and nobody stores.  So all tables, and tasks that run
    again, get the same one, while nobody can compute it later.  The digest is taken in Python
    because the key would otherwise show in query plans and event logs.
    """
    key = secrets.token_bytes(32)

    @F.pandas_udf("string")
    def substitute(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: "erased-" + hmac.new(key, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    withdrawn = members.where(F.col("membership_status") == "withdrawn").select("customer_id").distinct()
    return withdrawn.select("customer_id", substitute("customer_id").alias("substitute"))


def erase(table: DataFrame, replaced: DataFrame) -> DataFrame:
    """``table`` with substituted IDs and, where it has such columns, without names and contact data of erased members."""
    is_erased = F.col("substitute").isNotNull()
    columns = {"customer_id": F.coalesce("substitute", "customer_id")}
    if "customer_name" in table.columns:
        columns["customer_name"] = F.when(is_erased, ERASED_NAME).otherwise(F.col("customer_name"))
    columns |= {c: F.when(~is_erased, F.col(c)) for c in PERSONAL_COLUMNS if c in table.columns}
    return table.join(replaced, "customer_id", "left").select(*[columns.get(c, F.col(c)).alias(c) for c in table.columns])


def write_erased(tables: dict[str, DataFrame], path: str) -> None:
    """Write every table, erased, as ``<name>.parquet`` in the new folder ``path``; ``tables`` must hold members."""
    replaced = substitutes(tables["members"])
    for name, table in tables.items():
        erase(table, replaced).write.parquet(os.path.join(path, f"{name}.parquet"))


def erasure_report(spark: SparkSession, path: str, names=ERASED_TABLES) -> DataFrame:
    """Rows, rows of erased members and distinct customers of each written table.

    Rows are counted per customer first, so a card with very many lines is one row of the join.
    """
    stored = {name: spark.read.parquet(os.path.join(path, f"{name}.parquet")) for name in names}
    gone = (stored["members"].where(F.col("membership_status") == "withdrawn")
            .select("customer_id", F.lit(True).alias("gone")).distinct())
    counts = None
    for name, table in stored.items():
        one = table.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        counts = one if counts is None else counts.unionByName(one)
    return (counts.join(gone, "customer_id", "left").groupBy("table_name")
            .agg(F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("gone"), F.col("n"))), F.lit(0)).alias("erased_rows"),
                 F.count("customer_id").alias("customers")))


WITHDRAWN_MEMBER_ERASURE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM members WHERE membership_status = 'withdrawn')) AS erased_rows,
       count(DISTINCT customer_id) AS customers
FROM {name}""" for name in ERASED_TABLES)
