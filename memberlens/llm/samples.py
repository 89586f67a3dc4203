"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   salt: str = "sample") -> list[tuple[str, object]]:
    """At most ``per_class`` (text, label) pairs of each label value, chosen by a hash of the document ID.

    ``documents`` has doc_id and text, ``labels`` doc_id and the column
    ``label``; both may be the same frame.  Rows without text, ID or label are
    not used.  The sample is the same for any partitioning.  Only the chosen
    rows reach the driver: the label values are counted first, then a hash
    threshold per value picks slightly more rows than asked for.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    place = (F.xxhash64("doc_id", F.lit(salt)) / F.lit(2.0 ** 64) + 0.5)
    share = F.lit(0.0)
    for value, n in counts.items():
        wanted = min(1.0, (per_class + 4 * per_class ** 0.5) / n)
        share = F.when(F.col("label") == F.lit(value), F.lit(wanted)).otherwise(share)
    chosen = known.select("doc_id", "label", place.alias("place")).where(F.col("place") <= share)
    texts = documents.select("doc_id", "text").where("text is not null")
    # The chosen rows are bounded by per_class and the number of label values.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("place", "doc_id", "label", "text").collect()
    taken: dict = {}
    for row in sorted(rows, key=lambda r: (r["place"], r["doc_id"], r["text"])):
        of_class = taken.setdefault(row["label"], [])
        if len(of_class) < per_class:
            of_class.append((row["text"], row["label"]))
    return [pair for value in sorted(taken) for pair in taken[value]]
