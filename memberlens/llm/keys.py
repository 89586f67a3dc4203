"""Document keys, and bit sets of hashes that any task can hold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A bit set has this many 64-bit words, however many hashes it takes in.
WORDS = 1 << 14


def document_key() -> Column:
    """Tells documents apart by ID and text, also where IDs are missing or repeated."""
    return F.xxhash64("doc_id", "text")


def _word(value: Column) -> Column:
    return F.shiftrightunsigned(value, 6).bitwiseAND(F.lit(WORDS - 1)).cast("int")


def _bit(value: Column) -> Column:
    return value.bitwiseAND(F.lit(63)).cast("int")


def bit_set(hashes: DataFrame, column: str) -> list[int]:
    """The words of a bit set that holds the 64-bit hashes of a column; at most ``WORDS`` rows reach the driver."""
    of_word = hashes.groupBy(_word(F.col(column)).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits"))
    words = [0] * WORDS
    for row in of_word.where("word is not null").collect():
        words[row["word"]] = row["bits"]
    return words


def in_bit_set(words: list[int]) -> Callable[[Column], Column]:
    """A test whether a hash is in the set: true for every hash put in, and for the few that share a bit with one."""
    held = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    return lambda value: F.getbit(F.element_at(held, _word(value) + 1), _bit(value)) == 1
