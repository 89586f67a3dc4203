"""List matching: find the members named in uploaded ID lists and export their profile.

One join per run whatever the list size; a repeated ID matches once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.schemas import EXPORT_PROFILE
from memberlens.sources.exports import export_csv
from memberlens.sources.idlists import CLEAN_IDS_SQL, ID_LIST_READ_SQL


def match_members(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """One row per (upload, member) whose ID appears in the upload, with the export profile."""
    ids = cleaned.select("file_path", "customer_id").distinct()
    return ids.join(members.select(*EXPORT_PROFILE), "customer_id").select("file_path", *EXPORT_PROFILE)


def match_rate(cleaned: DataFrame, members: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload: IDs uploaded (repeats counted), distinct IDs, members matched and the matched percent.

    ``uploads`` lists every upload with an ID column (``file_path``), so an
    upload without usable IDs still gets a row with a rate of 0.
    """
    stats = cleaned.groupBy("file_path").agg(F.count(F.lit(1)).alias("uploaded"),
                                             F.count_distinct("customer_id").alias("distinct_ids"))
    matched = (cleaned.select("file_path", "customer_id").distinct()
               .join(members.select("customer_id"), "customer_id", "left_semi")
               .groupBy("file_path").agg(F.count(F.lit(1)).alias("matched")))
    out = (uploads.select("file_path").distinct().join(stats, "file_path", "left").join(matched, "file_path", "left")
           .select("file_path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ("uploaded", "distinct_ids", "matched")]))
    rate = F.when(F.col("uploaded") == 0, F.lit(0.0)).otherwise(F.col("matched") / F.col("uploaded") * 100)
    return out.withColumn("match_rate", rate.cast("double"))


def export_matches(matches: DataFrame, path: str) -> str:
    """Write one CSV folder per upload (UTF-8 with a byte-order mark, header, quoting where needed)."""
    return export_csv(matches, path, partition_by="file_path")


MATCH_RATE_SQL = f"""WITH ids AS ({CLEAN_IDS_SQL}),
uploads AS (SELECT DISTINCT file_path FROM ({ID_LIST_READ_SQL})),
s AS (SELECT file_path, count(*) AS uploaded, count(DISTINCT customer_id) AS distinct_ids,
             count(DISTINCT CASE WHEN customer_id IN (SELECT customer_id FROM members) THEN customer_id END) AS matched
      FROM ids GROUP BY 1)
SELECT u.file_path, coalesce(s.uploaded, 0) AS uploaded, coalesce(s.distinct_ids, 0) AS distinct_ids,
       coalesce(s.matched, 0) AS matched,
       CASE WHEN coalesce(s.uploaded, 0) = 0 THEN 0.0 ELSE s.matched * 100.0 / s.uploaded END AS match_rate
FROM uploads u LEFT JOIN s USING (file_path)"""

ID_LIST_MATCH_EXPORT_SQL = f"""SELECT DISTINCT i.file_path, {", ".join("m." + c for c in EXPORT_PROFILE)}
FROM ({CLEAN_IDS_SQL}) i JOIN members m ON m.customer_id = i.customer_id"""
