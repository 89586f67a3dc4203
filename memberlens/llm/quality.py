"""Text quality from how well good and bad dictionaries compress a text.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text is compressed with both; the difference of the two
sizes, relative to their sum, tells which kind of text it resembles.  A logistic
curve fitted on labelled texts that took no part in the dictionaries turns the
difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.samples import labelled_texts
from memberlens.llm.workers import share

# Texts are compressed in blocks of this many bytes, so that a long text is judged
# by the dictionaries all along and not by its own beginning.
BLOCK_BYTES = 256
DICTIONARY_BYTES = 32 * 1024
MOST_BLOCKS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the logistic curve (weights of the difference, of shortness, and a constant)."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float]


def _blocks(data: bytes) -> Iterator[bytes]:
    for at in range(0, len(data), BLOCK_BYTES):
        yield data[at:at + BLOCK_BYTES]


def _dictionary(texts: list[str]) -> bytes:
    blocks = [b for t in texts for b in _blocks(t.encode("utf-8", "surrogatepass")) if len(b) >= 8]
    step = max(1, -(-len(blocks) // MOST_BLOCKS))
    blocks = blocks[::step]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on: the texts themselves serve as the dictionary.
        return b"".join(blocks)[-DICTIONARY_BYTES:]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**options)
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=loaded, **options)


def features(text: str | None, good: bytes, bad: bytes) -> tuple[float, float]:
    """The relative size difference (positive: nearer the good texts) and a measure of shortness."""
    as_good, as_bad = _compressor(good), _compressor(bad)
    small = large = 0
    for block in _blocks((text or "").encode("utf-8", "surrogatepass")):
        small += len(as_good.compress(block))
        large += len(as_bad.compress(block))
    both = small + large
    return (large - small) / both if both else 0.0, 64.0 / (64.0 + both)


def _logistic(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight ridge, by Newton steps."""
    x = np.column_stack([inputs, np.ones(len(inputs))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3] * inputs.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - targets) + ridge @ weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curvature, slope)
        weights -= np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` good and as many bad texts (label column ``quality``: 1 good, 0 bad).

    Every other text builds the dictionaries, the rest fit the curve.  Without
    texts of both kinds the curve is flat and every text scores 0.5.
    """
    sample = labelled_texts(documents, labels.where(F.col("quality").isin(0, 1)), "quality", per_class, "quality")
    good = [text for text, label in sample if label == 1]
    bad = [text for text, label in sample if label == 0]
    if len(good) < 2 or len(bad) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0))
    dictionaries = _dictionary(good[::2]), _dictionary(bad[::2])
    inputs = np.array([features(text, *dictionaries) for text in good[1::2] + bad[1::2]])
    targets = np.r_[np.ones(len(good[1::2])), np.zeros(len(bad[1::2]))]
    return QualityModel(*dictionaries, tuple(float(w) for w in _logistic(inputs, targets)))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a column quality_score: the probability that the text is good.

    Whole texts are scored; null counts as empty, and an empty text gets the
    curve's value for no difference at full shortness.
    """
    shared = share(documents, model)

    @F.pandas_udf("double")
    def quality_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for texts in batches:
            found = np.array([features(t, m.good, m.bad) for t in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(found @ m.curve[:2] + m.curve[2], -30, 30))))

    return documents.withColumn("quality_score", quality_score("text"))
