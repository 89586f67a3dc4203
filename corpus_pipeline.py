"""From raw documents to training tokens: filter, de-duplicate, decontaminate and tokenise a corpus.

``STAGES`` names the steps in their order.  Each takes (spark, docs, folder),
where ``docs`` is what the step before it kept and ``folder`` holds the labels and
the benchmark, and returns a DataFrame.  ``run`` stores each step's result as
Parquet and reads it again for the next one, so a lost executor never costs more
than the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import jobs, neardup, quality, templates, toxicity
from memberlens.llm.keys import document_key
from memberlens.session import output_dir
from memberlens.sources.tables import read_table

# Texts that are likelier bad than good go.
KEPT_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose expected severity is below the rejection grade."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.grade(docs, model).where(F.col("severity") < toxicity.REJECTED_FROM).select(*docs.columns)


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good text."""
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, model).where(F.col("quality_score") >= KEPT_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return neardup.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    leaks = templates.contaminated(docs, read_table(spark, folder, "benchmark")).select(F.col("key").alias("leak_key"))
    return docs.join(leaks, document_key() == F.col("leak_key"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token IDs of every document that is left, and a digest of the text they decode to."""
    return jobs.tokenize(docs).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_bad),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's stored result."""
    target = output_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}-{name}")
        docs = spark.read.parquet(f"{target}/{number}-{name}")
    return docs
