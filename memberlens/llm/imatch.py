"""I-Match document fingerprints over random parts of a lexicon.

A text is reduced to its terms of middling rarity: words found in almost every
document say nothing about it, words found in hardly any are often typing
errors.  What remains is sorted and hashed -- once for each of many random parts
of the lexicon, so that an edit changes only those hashes whose part holds an
edited term.  Everything is built from DataFrame functions and, once the lexicon
is known, each fingerprint needs its own row only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.columns import let
from memberlens.llm.keys import bit_set, in_bit_set

# The lexicon is halved twice over and over: into quarters, each quarter into quarters, and from
# there on one quarter of each part.  GRAINS says which share of the lexicon a part holds, and how
# many such parts there are.  Large parts tell short texts apart, small ones long texts after heavy edits.
GRAINS = {1: 1, 4: 4, 16: 16, 64: 16, 256: 16, 1024: 16}
NO_TERMS = "-"


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words (runs of letters, marks and digits); null counts as empty."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.array_distinct(F.filter(found, lambda w: w != "")), lambda w: F.xxhash64(w))


def lexicon(documents: DataFrame, least_share: float = 0.0005, most_share: float = 0.1) -> list[int]:
    """The terms whose inverse document frequency lies within a band, as the words of a bit set.

    The band is stated as shares of all documents (idf from ``log(1 / most_share)``
    to ``log(1 / least_share)``) and counted over all of them; a term must be in two
    documents at least.  Only the bit set, whose size is fixed, reaches the driver.
    A few terms outside the band share a bit with one inside it and are kept too,
    alike in every document.
    """
    total = documents.count()
    counts = documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    band = counts.where(F.col("n").between(max(2, total * least_share), max(2, total * most_share)))
    return bit_set(band, "term")


def fingerprint(text: Column, lexicon_bits: list[int], least_terms: int = 10) -> Column:
    """Fingerprint of a text: one short hash for each part of the lexicon, ``-`` for parts without a term of the text.

    A text with fewer than ``least_terms`` lexicon terms keeps all its terms.  Equal
    texts have equal fingerprints; a text without words has only ``-``.
    """
    held = in_bit_set(lexicon_bits)

    def kept(found: Column) -> Column:
        inside = F.filter(found, held)
        return F.array_sort(F.when(F.size(inside) >= least_terms, inside).otherwise(found))

    def quarter(chosen: Column, level: int, number: int) -> Column:
        # Terms are hashes already: each level reads two bits of its own.
        shift = 34 + 2 * level
        return F.filter(chosen, lambda t: t.bitwiseAND(F.lit(3 << shift)) == F.lit(number << shift))

    def hashes(chosen: Column, level: int = 0) -> Column:
        digest = F.right(F.lpad(F.hex(F.xxhash64(chosen)), 16, "0"), F.lit(5))
        own = F.when(F.size(chosen) > 0, digest).otherwise(F.lit(NO_TERMS))
        numbers = range(4) if level < 2 else range(1) if level < len(GRAINS) - 1 else ()
        parts = [let(quarter(chosen, level, n), lambda part: hashes(part, level + 1)) for n in numbers]
        return F.concat_ws(" ", own, *parts)

    return let(kept(terms(text)), lambda chosen: hashes(chosen))


def _places() -> list[list[int]]:
    """For each grain, where in a fingerprint its hashes are."""
    places: list[list[int]] = [[] for _ in GRAINS]

    def visit(level: int, at: int) -> int:
        places[level].append(at)
        at += 1
        for _ in range(4 if level < 2 else 1 if level < len(GRAINS) - 1 else 0):
            at = visit(level + 1, at)
        return at

    visit(0, 1)
    return places


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of equal hashes among parts that hold a term of either text.

    Grains at which nearly every part holds terms are left out, as there one edit
    changes each part; the finest grain always counts.  Equal fingerprints give 1.
    """
    def of_grain(pairs: Column, places: list[int]) -> Column:
        """Parts of one grain that hold terms, and equal ones among them; none if the grain is too coarse."""
        own = F.filter(F.transform(F.array(*map(F.lit, places)), lambda i: F.element_at(pairs, i)),
                       lambda p: (p["l"] != NO_TERMS) | (p["r"] != NO_TERMS))
        most = len(places) if places is finest else int(len(places) * 0.9)
        return let(own, lambda o: F.struct(
            F.when(F.size(o) <= most, F.size(o)).otherwise(0).alias("used"),
            F.when(F.size(o) <= most, F.size(F.filter(o, lambda p: p["l"] == p["r"]))).otherwise(0).alias("equal")))

    grains = _places()
    finest = grains[-1]
    pairs = F.arrays_zip(F.split(left, " ").alias("l"), F.split(right, " ").alias("r"))
    counted = let(pairs, lambda p: F.array(*[of_grain(p, places) for places in grains]))
    share = let(counted, lambda c: F.aggregate(c, F.lit(0), lambda n, g: n + g["equal"])
                 / F.greatest(F.aggregate(c, F.lit(0), lambda n, g: n + g["used"]), F.lit(1)))
    return F.when(left == right, 1.0).otherwise(share)
