"""Byte-level byte-pair encoding with an Aho-Corasick automaton.

The classic encoder merges neighbouring tokens again and again.  Here the
automaton lists all tokens found in a piece of text, and the encoder takes the
longest one at each place that can stand next to the token before it, stepping
back where no token fits.  Two tokens can be neighbours if merging their joined
bytes gives just these two; that answer is remembered, so a piece takes time in
proportion to its length.  The result equals that of the merges.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from memberlens.llm.workers import share

# Pieces that are encoded on their own: English contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank before a visible character, and any other blank.
BLANK_BEFORE_VISIBLE = re.compile(r" (?=\S)")
LOOSE_BLANK = re.compile(r" (?:\s|\Z)")
REMEMBERED_PARTS = 400_000
ROWS_AT_ONCE = 500
REMEMBERED_PAIRS = 400_000
NEVER = 1 << 60


class Encoder:
    """Encodes and decodes text by the ranks of a vocabulary (bytes -> rank, the lower merges first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        entries: dict[bytes, tuple] = {}
        for token in sorted(ranks, key=len):
            # Rank, length, and the entry of the longest token that this one begins with.
            shorter = next((entries[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in entries), None)
            entries[token] = (ranks[token], len(token), shorter)
            # Latin-1 maps each byte to the character of the same number.
            self.automaton.add_word(token.decode("latin-1"), entries[token])
        self.automaton.make_automaton()
        self.edges = lru_cache(maxsize=None)(self._edge)  # two for each token at most
        self.neighbours = lru_cache(maxsize=REMEMBERED_PAIRS)(self._neighbours)
        self.remembered: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode by the definition: join the neighbouring pair of lowest rank, leftmost first, while there is one."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge gives ``token``: what the merges leave if its own rank is barred."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                raise ValueError(f"no merges lead to the token {token!r}")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end (0 first, 1 last) of a token while it is being built, and the rank that ends each state."""
        part, until, states = self.bytes_of[token], NEVER, []
        while True:
            states.append((part, until))
            if len(part) == 1:
                return states[::-1]
            until = self.ranks[part]
            part = self._halves(part)[side]

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two again.

        It does unless, at some time, the pair that meets at the border would
        merge before either of them is used up by its own token.  Of equal ranks
        the leftmost pair merges first.
        """
        ends, begins = self.edges(left, 1), self.edges(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_until and across <= b_until and across != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token IDs of one piece."""
        if (whole := self.ranks.get(piece)) is not None:
            return (whole,)
        longest: list = [None] * len(piece)
        for last, token in self.automaton.iter(piece.decode("latin-1")):
            longest[last - token[1] + 1] = token  # of those with the same start, the longest ends last
        # The merges give each beginning of a piece one encoding only, so a place
        # from which no token leads on is useless however it was reached.
        taken: list = []
        at, before, useless, neighbours = 0, None, set(), self.neighbours
        option = longest[0]
        while True:
            while option is not None and (at + option[1] in useless or before is not None and not neighbours(before, option[0])):
                option = option[2]
            if option is not None:
                taken.append(option)
                before = option[0]
                at += option[1]
                if at == len(piece):
                    return tuple([token[0] for token in taken])
                option = longest[at]
            elif taken:
                useless.add(at)
                option = taken.pop()
                at -= option[1]
                before = taken[-1][0] if taken else None
            else:
                raise ValueError("the vocabulary lacks a byte of this text")

    def encode(self, text: str) -> np.ndarray:
        """Token IDs of a whole text, each match of the split pattern encoded separately.

        The pattern never joins a blank before a visible character to what comes
        before it, so a text falls apart there, and each part is looked up first.
        """
        parts = text.split(" ") if not LOOSE_BLANK.search(text) else BLANK_BEFORE_VISIBLE.split(text)
        ids, remembered, before = [], self.remembered, ""
        for part in parts:
            part = before + part
            before = " "
            found = remembered.get(part)
            if found is None:
                found = b"".join([array("i", self.encode_piece(p.encode("utf-8"))).tobytes() for p in self.pieces(part)])
                if len(part) <= 64:
                    if len(remembered) >= REMEMBERED_PARTS:
                        remembered.clear()
                    remembered[part] = found
            ids.append(found)
        return np.frombuffer(b"".join(ids), np.int32)


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def read_ranks(path: str) -> bytes:
    """The contents of a rank file, to be handed to :func:`encode` and :func:`decode`."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> Encoder:
    """One encoder per worker process and vocabulary, so that what it remembers serves later tasks too."""
    return Encoder(parse_ranks(data))


@lru_cache(maxsize=2)
def _tokens(data: bytes) -> list[bytes]:
    ranks = parse_ranks(data)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _with_columns(frame: DataFrame, rank_file: bytes, source: str, added: StructType,
                  work: Callable[[bytes, list], list[pa.Array]]) -> DataFrame:
    """``frame`` with the columns ``added``, which ``work`` makes from those of ``source``, a few hundred rows at a time."""
    shared = share(frame, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = work(shared.value, part.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *added.names])

    return frame.mapInArrow(run, StructType([*frame.schema.fields, *added.fields]))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))


def _encode(ranks: bytes, texts: list[str | None]) -> list[np.ndarray]:
    encoder = _encoder(ranks)
    return [encoder.encode(text or "") for text in texts]


def _decode(ranks: bytes, rows: Iterable[Iterable[int] | None]) -> pa.Array:
    token = _tokens(ranks).__getitem__
    return pa.array([b"".join(map(token, ids)) if ids is not None else b"" for ids in rows], pa.binary())


def encode(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``documents`` with a column token_ids (array of int) for the whole text; null counts as empty."""
    return _with_columns(documents, rank_file, "text", StructType().add("token_ids", ArrayType(IntegerType())),
                         lambda ranks, texts: [_lists(_encode(ranks, texts))])


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with a column decoded (binary): the bytes that its token_ids stand for; null IDs give no bytes."""
    return _with_columns(encoded, rank_file, "token_ids", StructType().add("decoded", BinaryType()),
                         lambda ranks, rows: [_decode(ranks, rows)])


def round_trip(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``documents`` with token_ids and, decoded from these in the same pass, decoded."""
    def both(ranks: bytes, texts: list[str | None]) -> list[pa.Array]:
        ids = _encode(ranks, texts)
        return [_lists(ids), _decode(ranks, (row.tolist() for row in ids))]

    return _with_columns(documents, rank_file, "text",
                         StructType().add("token_ids", ArrayType(IntegerType())).add("decoded", BinaryType()), both)
