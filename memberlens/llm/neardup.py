"""Near-duplicate texts by ProbMinHash.

Texts are compared by their sets of runs of five words ("shingles").  In a
ProbMinHash signature every shingle arrives at random times, the sooner the more it
weighs, and each component keeps the shingle that arrives first; two texts agree in
a component with their probability Jaccard similarity.  A shingle weighs as much as
it has characters: runs of long words say more about a text than runs of short ones.
How often a text repeats a shingle does not matter.  Shingles stop arriving once they
are later than all components, so long texts cost little more than short ones.
Texts that agree in all components of a band become candidates, and a candidate pair
is linked if the exact Jaccard similarity of its shingle sets is high enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm import linking
from memberlens.llm.keys import document_key
from memberlens.llm.text import RADIX, mix, shingles, slices, words
from memberlens.llm.workers import share
from memberlens.session import output_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 24 bands of 6 components a pair of similarity 0.8 shares a band with probability 0.999.
BANDS, ROWS = 24, 6
COMPONENTS = BANDS * ROWS


def probminhash(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Signatures (texts x COMPONENTS) of weighted elements; all arrays have one entry per element of a text."""
    first = np.full(texts * COMPONENTS, np.inf)
    winner = np.zeros(texts * COMPONENTS, np.uint64)
    latest = np.full(texts, np.inf)
    time, active, state = np.zeros(len(owner)), np.arange(len(owner)), element.copy()
    while len(active):
        state[active] += RADIX
        draw = mix(state[active])
        uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        time[active] -= np.log(uniform) / weight[active]
        soon = time[active] < latest[owner[active]]
        active, draw = active[soon], draw[soon]
        slot = owner[active] * COMPONENTS + (mix(draw) % np.uint64(COMPONENTS)).astype(np.int64)
        better = time[active] < first[slot]
        at, by = slot[better], active[better]
        late_to_early = np.argsort(-time[by], kind="stable")  # where slots repeat, the last assignment stays
        first[at[late_to_early]] = time[by[late_to_early]]
        winner[at[late_to_early]] = element[by[late_to_early]]
        changed = np.unique(owner[by])
        latest[changed] = first.reshape(texts, COMPONENTS)[changed].max(axis=1)
    return winner.reshape(texts, COMPONENTS)


def _digests(hashes: np.ndarray, bounds: np.ndarray, texts: list[str]) -> np.ndarray:
    """64 bits for each text's sequence of words, or for the text itself if it has none."""
    found = []
    for text, start, end in zip(texts, bounds, bounds[1:], strict=False):
        content = hashes[start:end].tobytes() if end > start else text.encode("utf-8", "surrogatepass")
        found.append(hashlib.blake2b(content, digest_size=8).digest())
    return np.frombuffer(b"".join(found), np.int64)


def sketch(texts: list[str]) -> pd.DataFrame:
    """For each text its digest, the keys of its bands, and its distinct shingles as 32-bit hashes."""
    found = words(texts)
    values, owner, first = shingles(found.hashes, found.bounds, SHINGLE_WORDS)
    # One sort groups by text and shingle: 20 bits say which text of the batch, 44 which shingle.
    packed, at = np.unique((owner.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)), return_index=True)
    length = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    last = np.minimum(first[at] + SHINGLE_WORDS, found.bounds[1:][owner[at]])
    weight = (length[last] - length[first[at]]).astype(np.float64)
    owner, element = (packed >> np.uint64(44)).astype(np.int64), packed & np.uint64((1 << 44) - 1)
    winners = probminhash(owner, element, weight, len(texts)).reshape(len(texts), BANDS, ROWS)
    keys = np.zeros((len(texts), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * RADIX + winners[:, :, row])
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    short = (element >> np.uint64(12)).astype(np.uint32).view(np.int32)
    empty = np.empty(0, np.int64)
    return pd.DataFrame({
        "digest": _digests(found.hashes, found.bounds, texts),
        "bands": [k if a < b else empty for k, a, b in zip(keys.view(np.int64), edges, edges[1:], strict=False)],
        "elements": [short[a:b] for a, b in zip(edges, edges[1:], strict=False)]})


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, key, digest, bands and elements of every document; null text counts as empty.

    Of equal texts in one task only the first has bands, so that a text repeated very often does not crowd them.
    """

    @F.pandas_udf("digest long, bands array<long>, elements array<int>")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for _, run in slices(batch):  # handed on at once, so that a worker holds one slice's result
                yield linking.once(sketch(run), seen)

    share(documents, None)
    return documents.select("doc_id", document_key().alias("key"), of_text("text").alias("s")).select("doc_id", "key", "s.*")


def classes(documents: DataFrame) -> DataFrame:
    """Class of near-duplicates of every document: doc_id, key, class_id (smallest doc_id of the class).

    Documents with the same words are one class; texts linked by a similarity of
    SIMILARITY or more, directly or through others, are too.  Texts of fewer than five
    words have one shingle of all their words.  Texts without words are
    compared as they are, so all empty and null texts form one class.
    """
    stored = linking.store_in(output_dir(documents.sparkSession, "near-duplicates"))
    all_texts = stored(sketches(documents), "sketches")
    members = linking.shared_bands(all_texts, stored)
    sets = linking.involved(all_texts.select("digest", "elements"), members, stored)
    of_text = linking.classes(members, sets, SIMILARITY, stored)
    smallest = (all_texts.groupBy("digest").agg(F.min("doc_id").alias("least"))
                .join(of_text.withColumnRenamed("node", "digest"), "digest", "left")
                .withColumn("component", F.coalesce("component", "digest")))
    named = smallest.join(smallest.groupBy("component").agg(F.min("least").alias("class_id")), "component").select("digest", "class_id", "component")
    return all_texts.select("doc_id", "key", "digest").join(named, "digest").select("doc_id", "key", "class_id", "component")


def keep_one(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each class of near-duplicates, the one with the smallest doc_id."""
    kept = (classes(documents).groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("first"))
            .select(F.col("first.key").alias("near_duplicate_key")))
    keyed = documents.withColumn("near_duplicate_key", document_key())
    return (keyed.join(kept, "near_duplicate_key", "left_semi")
            .dropDuplicates(["near_duplicate_key"])  # rows stored twice share their key
            .drop("near_duplicate_key"))
