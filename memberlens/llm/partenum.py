"""Exact similarity join of texts by their sets of word runs, with PartEnum signatures.

Sets of similar size that are similar enough differ in few elements.  The domain of
all elements is dealt out to groups of three parts, with so many groups that in at
least one of them two such sets differ by one element at most, thus in one part at
most: the two other parts are equal.  For every group and each two of its parts a
signature stands for the elements a set has there, so that similar sets are certain
to share a signature.  Candidates are then compared exactly.

Sizes are divided into bands, each with its own number of groups.  A set has the
signatures of its band, and of the next one if sets there can be similar to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm import linking
from memberlens.llm.text import CODE_POINTS, LETTER, OTHER, RADIX, Words, mix, shingles, slices, words
from memberlens.llm.workers import share
from memberlens.session import output_dir

SHINGLE_WORDS = 3
# Sets are linked if their intersection has at least PERCENT of the elements of their union.
PERCENT = 90
PARTS = 3
# Signatures of parts without elements are drawn anew with other parts, this many times.
REDRAWS = 4


@lru_cache(maxsize=1)
def size_bands() -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each band, and the groups that its sets are divided into; 0 where only equal sets are similar."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(starts[-1] * 4 // 3 + 1)
    largest = np.array(starts[1:], np.int64) - 1
    differences = 2 * largest * (100 - PERCENT) // (100 + PERCENT)
    return np.array(starts, np.int64), np.append((differences + 1 + 1) // 2 * (differences > 0), 0)


def signatures(element: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """The signatures of each set; set ``i`` has the distinct elements ``edges[i]:edges[i + 1]``."""
    starts, groups = size_bands()
    size = np.diff(edges)
    band = np.searchsorted(starts, size, side="right") - 1
    also_next = np.flatnonzero((size > 0) & (100 * size >= PERCENT * starts[band + 1]))
    owner, band = np.concatenate([np.flatnonzero(size), also_next]), np.concatenate([band[size > 0], band[also_next] + 1])
    owner, band = owner[groups[band] > 0], band[groups[band] > 0]
    values, of = _enumerate(element, edges, owner, groups[band], mix(band.astype(np.uint64)), REDRAWS)
    order = np.argsort(of, kind="stable")
    return np.split(values[order].view(np.int64), np.searchsorted(of[order], np.arange(1, len(size))))


def _enumerate(element: np.ndarray, edges: np.ndarray, owner: np.ndarray, groups: np.ndarray, salt: np.ndarray,
               redraws: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets ``owner``, and the set of each.

    Two sets without elements in the same two parts agree there, as do very many
    others.  Both then draw parts anew, in a way that hangs on where they agree, so
    that they share a more telling signature.
    """
    size = np.diff(edges)[owner]
    first_cell = PARTS * (np.cumsum(groups) - groups)
    at = np.arange(size.sum()) + np.repeat(edges[owner] - (np.cumsum(size) - size), size)
    drawn = mix(element[at] * RADIX + np.repeat(salt, size))
    low = drawn & np.uint64((1 << 32) - 1)
    group = ((drawn >> np.uint64(32)) * np.repeat(groups, size).astype(np.uint64)) >> np.uint64(32)
    cell = np.repeat(first_cell, size) + PARTS * group.astype(np.int64) + (low % np.uint64(PARTS)).astype(np.int64)
    sums = np.zeros(PARTS * groups.sum(), np.uint64)
    np.add.at(sums, cell, mix(drawn))
    count = np.bincount(cell, minlength=len(sums)).reshape(-1, PARTS)
    sums = sums.reshape(-1, PARTS)

    job = np.repeat(np.arange(len(owner)), groups)
    number = np.arange(len(job)) - first_cell[job] // PARTS
    own = mix(salt[job] + RADIX * number.astype(np.uint64))
    values = np.stack([mix(own + np.uint64(left_out) + mix(sums[:, left_out - 2]) + RADIX * sums[:, left_out - 1])
                       for left_out in range(PARTS)], axis=1)
    empty = np.stack([count[:, left_out - 2] + count[:, left_out - 1] == 0 for left_out in range(PARTS)], axis=1)
    jobs = np.repeat(job, PARTS)
    values, empty = values.ravel(), empty.ravel()
    if not redraws or not empty.any():
        return values, owner[jobs]
    again = jobs[empty]
    more, of = _enumerate(element, edges, owner[again], groups[again], values[empty], redraws - 1)
    return np.concatenate([values[~empty], more]), np.concatenate([owner[jobs[~empty]], of])


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Words are runs without ASCII white space, and only A-Z have a lower-case form."""
    kinds, lower = np.full(CODE_POINTS, LETTER, np.uint8), np.arange(CODE_POINTS, dtype=np.uint32)
    kinds[[0x20, *range(0x09, 0x0E)]] = OTHER
    lower[ord("A"):ord("Z") + 1] += 32
    return kinds, lower


def _sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text, where each text's begin, and a digest of each set (0 for an empty one)."""
    found: Words = words(texts, _tables())
    values, owner, _ = shingles(found.hashes, found.bounds, SHINGLE_WORDS)
    # One sort groups by text and run: 20 bits say which text of the batch, 44 which run.
    packed = np.unique((owner.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)))
    element = packed & np.uint64((1 << 44) - 1)
    edges = np.searchsorted((packed >> np.uint64(44)).astype(np.int64), np.arange(len(texts) + 1))
    digests = [hashlib.blake2b(element[a:b].tobytes(), digest_size=8).digest() if b > a else bytes(8)
               for a, b in zip(edges, edges[1:], strict=False)]
    return element, edges, np.frombuffer(b"".join(digests), np.int64)


def _signed(documents: DataFrame) -> DataFrame:
    """doc_id, digest, size and bands (signatures) of every document's set; bands only for the first of equal sets in a task."""

    @F.pandas_udf("digest long, size long, bands array<long>")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for _, run in slices(batch):
                element, edges, digests = _sets(run)
                signed = pd.DataFrame({"digest": digests, "size": np.diff(edges), "bands": signatures(element, edges)})
                yield linking.once(signed, seen)

    share(documents, None)
    return documents.select("doc_id", of_text("text").alias("s")).select("doc_id", "s.*")


def _elements(documents: DataFrame) -> DataFrame:
    """digest and elements (as 32-bit hashes) of every document's set."""

    @F.pandas_udf("digest long, elements array<int>")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, run in slices(batch):
                element, edges, digests = _sets(run)
                short = (element >> np.uint64(12)).astype(np.uint32).view(np.int32)
                yield pd.DataFrame({"digest": digests, "elements": [short[a:b] for a, b in zip(edges, edges[1:], strict=False)]})

    share(documents, None)
    return documents.select(of_text("text").alias("s")).select("s.*")


def join_similar(documents: DataFrame) -> DataFrame:
    """doc_id, size (of its set) and component_id (smallest doc_id linked with it, directly or through others) of every document.

    A text's set has its distinct runs of three words; a shorter text has one run of
    all its words.  Words are compared without regard to the case of A-Z.  A text
    without words, null included, is linked with nothing, not even with its like.
    Rows without doc_id take part too; a component of such rows only has no ID.

    Signatures are stored, the much larger sets are not: those of texts that share a
    signature are made again from the texts.
    """
    stored = linking.store_in(output_dir(documents.sparkSession, "similar-texts"))
    signed = stored(_signed(documents), "signatures")
    members = linking.shared_bands(signed, stored)
    sets = linking.involved(_elements(documents), members, stored)
    linked = linking.classes(members, sets, PERCENT / 100, stored).withColumnRenamed("node", "digest")
    smallest = (signed.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("least")).join(linked, "digest", "left")
                .withColumn("component", F.coalesce("component", "digest")))
    named = smallest.join(smallest.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("digest", "component_id")
    alone = F.when(F.col("size") == 0, F.col("doc_id"))
    return signed.join(named, "digest", "left").select("doc_id", "size", F.coalesce(alone, "component_id").alias("component_id"))
