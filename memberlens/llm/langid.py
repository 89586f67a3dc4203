"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted character n-grams
(one to three characters), trained with the follow-the-regularised-leader rule
and elastic-net penalties; a temperature fitted on texts kept out of training
makes the winning probability an honest one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.samples import labelled_texts
from memberlens.llm.text import CODE_POINTS, LETTER, character_tables, code_points, mix, slices
from memberlens.llm.workers import share

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
# Learning rate, its damping, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
# Relative frequencies are small; this factor brings them to the scale of the penalties.
SCALE = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages, weights (n-gram bucket x language, the IDF folded in), constants and temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    constants: np.ndarray
    temperature: float


def _grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per order, the bucket of the n-gram starting at each character, and where each text starts.

    Everything but letters and marks counts as one blank, so figures and
    punctuation say nothing about the language; an n-gram across the end of a
    text meets the blank that follows every text.
    """
    kinds, lower = character_tables()
    points, starts = code_points(texts)
    letters = np.where(kinds[points] == LETTER, lower[points], np.uint32(32)).astype(np.uint64)
    after = np.concatenate([letters, np.full(max(ORDERS), 32, np.uint64)])
    grams, value = [], np.zeros(len(points), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        value = value * np.uint64(CODE_POINTS) + after[order - 1:order - 1 + len(points)]
        if order in ORDERS:
            grams.append((mix(value + np.uint64(order)) >> np.uint64(48)).astype(np.int64))
    return grams, starts


def _has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def _vectors(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and relative frequencies of each text's n-grams."""
    found = []
    for text in texts:
        grams, _ = _grams([text])
        buckets, counts = np.unique(np.concatenate(grams), return_counts=True)
        found.append((buckets, counts * (SCALE / (len(text) + 1))))
    return found


def train(texts: list[str], languages: list[str], passes: int = 4) -> LanguageModel:
    """Train on labelled texts; every fifth text only sets the temperature."""
    names = tuple(sorted(set(languages)))
    targets = np.array([names.index(x) for x in languages], np.int64)
    vectors = _vectors(texts)
    kept_out = np.arange(len(texts)) % 5 == 4
    seen = np.zeros(BUCKETS)
    for (buckets, _), out in zip(vectors, kept_out, strict=True):
        if not out:
            seen[buckets] += 1
    rarity = np.log((1 + (~kept_out).sum()) / (1 + seen)) + 1
    leader, squares = np.zeros((BUCKETS + 1, len(names))), np.zeros((BUCKETS + 1, len(names)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = leader[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2), 0.0)

    order = np.flatnonzero(~kept_out)
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(order):
            at = np.append(vectors[i][0], BUCKETS)  # the last row is the constant
            x = np.append(vectors[i][1] * rarity[vectors[i][0]], 1.0)
            w = weights(at)
            p = _softmax(x @ w)
            p[targets[i]] -= 1
            slope = x[:, None] * p
            rate = (np.sqrt(squares[at] + slope ** 2) - np.sqrt(squares[at])) / ALPHA
            leader[at] += slope - rate * w
            squares[at] += slope ** 2
    final = weights(slice(None))
    folded = final[:-1] * rarity[:, None] * SCALE
    raw = np.array([(x / SCALE) @ folded[b] + final[-1] for (b, x), out in zip(vectors, kept_out, strict=True) if out])
    return LanguageModel(names, folded.astype(np.float32), final[-1], _temperature(raw, targets[kept_out]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _temperature(raw: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the raw scores under which the kept-out labels are likeliest."""
    if not len(raw):
        return 1.0
    tried = np.exp(np.linspace(math.log(0.1), math.log(10), 81))
    loss = [-np.log(_softmax(raw / t)[np.arange(len(raw)), targets] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit(documents: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Train on at most ``per_language`` texts of each value of ``lang`` (doc_id, text, lang)."""
    sample = [x for x in labelled_texts(documents, documents, "lang", per_language, "language") if _has_letter(x[0])]
    if not sample:
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0)
    return train([text for text, _ in sample], [lang for _, lang in sample])


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and its probability per text; ``und`` with 0 for null and for texts without a letter."""
    names, sure = [], []
    for _, run in slices(texts):
        grams, starts = _grams(run)
        sums = sum(np.column_stack([np.add.reduceat(of_language[g], starts[:-1], dtype=np.float64)
                                    for of_language in model.weights.T]) for g in grams)
        p = _softmax((sums / np.diff(starts)[:, None] + model.constants) / model.temperature)
        best = p.argmax(axis=1)
        for text, k, row in zip(run, best, p, strict=True):
            known = _has_letter(text)
            names.append(model.languages[k] if known else UNDETERMINED)
            sure.append(row[k] if known else 0.0)
    return names, np.array(sure)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with a column language: struct of lang and score, judged on the whole text."""
    shared = share(documents, model)

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, sure = predict(list(texts), shared.value)
            yield pd.DataFrame({"lang": names, "score": sure})

    return documents.withColumn("language", language("text"))
