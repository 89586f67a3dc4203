"""Corpus jobs with their usual parameters: ``job(spark, folder) -> DataFrame``.

``folder`` holds documents, labels, pages, benchmark and conversations as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import bpe, interactions, langid, licenses, neardup, partenum, quality, templates, toxicity, warc
from memberlens.llm.keys import document_key
from memberlens.session import output_dir
from memberlens.sources.tables import read_table

# A text is good if it is good with this probability.
GOOD_FROM = 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"


def _fold(folds: int):
    """A document's fold, from a checksum of its ID."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted.

    One fold in four of the labels takes no part in the fit, so that the scores can be checked on it.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit(documents, labels.where(_fold(4) != 2))
    return quality.score(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, repeated payloads as revisits, and return the index of what the archives hold."""
    archives = warc.archive(read_table(spark, folder, "pages"), output_dir(spark, "archives"))
    page = "nullif(split({}, ':')[2], 'none')"
    return warc.read(spark, archives, with_payload=False).select(
        F.expr(page.format("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(page.format("refers_to")).cast("long").alias("refers_to"), "target_uri", "error")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score; one fold in five takes no part in the fit."""
    documents = read_table(spark, folder, "documents")
    model = langid.fit(documents.where(_fold(5) != 0))
    return langid.identify(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document's whole text and of the notices in its lines."""
    return licenses.scan(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token IDs and of the text decoded from them."""
    return token_digests(tokenize(read_table(spark, folder, "documents")))


def tokenize(documents: DataFrame) -> DataFrame:
    """doc_id, token_ids and decoded, by the rank file in the folder that TOKENIZER_DIR names."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.round_trip(documents.select("doc_id", "text"), ranks).drop("text")


def token_digests(tokenized: DataFrame) -> DataFrame:
    return tokenized.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document's language, and whether it is rejected."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.grade(documents, toxicity.fit(documents, labels)).select(
        "doc_id", "severity", (F.col("severity") >= toxicity.REJECTED_FROM).alias("rejected"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds a benchmark item, the best match (which, how much, whether word for word), and all items."""
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = templates.contaminated(documents, benchmark)
    return (documents.select("doc_id", document_key().alias("key")).join(found, "key", "left")
            .select("doc_id", F.col("item_id").isNotNull().alias("contaminated"), "item_id", "matched_windows",
                    "item_windows", "exact", "item_ids"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its smallest doc_id."""
    return neardup.classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word runs: set size and smallest linked doc_id of every document."""
    return partenum.join_similar(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in each of their 120 orders, by language."""
    masks = interactions.count_masks(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return interactions.audit(masks, "ABCDE")
