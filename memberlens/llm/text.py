"""Words and shingles of many texts at once, as NumPy arrays.

A word is a run of letters, marks and digits of any script, compared in lower
case.  All texts of a batch are laid end to end as code points, so that each
step is one array operation however short the texts are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

CODE_POINTS = 0x110000
OTHER, LETTER, DIGIT = 0, 1, 2
# Odd multipliers of the polynomial word hash and of the final mixing.
RADIX = np.uint64(0x9E3779B97F4A7C15)
RADIX_INVERSE = np.uint64(pow(int(RADIX), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its kind (OTHER, LETTER or DIGIT) and its lower-case form."""
    of_class = {"L": LETTER, "M": LETTER, "N": DIGIT}
    every = range(CODE_POINTS)
    kinds = np.fromiter((of_class.get(unicodedata.category(chr(c))[0], OTHER) for c in every), np.uint8, CODE_POINTS)
    lower = np.fromiter((ord(x) if len(x := chr(c).lower()) == 1 else c for c in every), np.uint32, CODE_POINTS)
    return kinds, lower


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * RADIX
    return values ^ (values >> np.uint64(32))


def slices(texts: Sequence[str | None], most: int = 400_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts (null as empty) of about ``most`` characters, each with its first position.

    A longer text forms a run of its own, so memory follows the longest text.
    """
    first, size, run = 0, 0, []
    for at, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > most:
            yield first, run
            first, size, run = at, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts with a line feed between them, and where each text starts (one entry more)."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return points, np.concatenate([[0], np.cumsum(lengths)])


@dataclass
class Words:
    """The words of a batch of texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, RADIX), np.full(size, RADIX_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def words(texts: list[str], tables: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Find and hash the words of ``texts``; ``tables`` can say anew what a word is, as in ``character_tables``.

    A line feed, which stands between texts, must be of kind OTHER.
    """
    kinds, lower = tables or character_tables()
    points, begins = code_points(texts)
    inside = kinds[points] != OTHER
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # every text ends outside a word
    starts, ends = edges[::2], edges[1::2]
    # Table sizes are powers of two, so few are ever built.
    up, down = _powers(1 << max(16, int(len(points)).bit_length()))
    sums = np.cumsum((lower[points].astype(np.uint64) + np.uint64(1)) * up[: len(points)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * down[starts])
    return Words(points, starts, ends, hashes, np.searchsorted(starts, begins))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words: values, owning text and first word of each.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = bounds[:-1][owner] + offset
    last = bounds[1:][owner]
    values = np.zeros(len(owner), np.uint64)
    for step in range(size):
        at = first + step
        there = at < last
        values = values * RADIX + np.where(there, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
    return mix(values), owner, first
