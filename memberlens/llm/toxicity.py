"""Severity of toxic language by cumulative-link ordinal regression.

Texts are graded 0 (clean), 1, 2, ... by severity.  One set of word weights gives
each text a strength; ordered thresholds cut the scale of strengths into the
grades.  The thresholds share the weights, so what tells grade 2 from 3 also
helps to tell 0 from 1.  The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.samples import labelled_texts
from memberlens.llm.text import slices, words
from memberlens.llm.workers import share

# Texts of this expected grade or more are rejected.
REJECTED_FROM = 0.5
# Words in fewer texts of the sample, or in a smaller or larger share of them, are no features.
LEAST_TEXTS, LEAST_SHARE, MOST_SHARE = 3, 0.005, 0.3


@dataclass(frozen=True)
class SeverityModel:
    """Hashes of the words that count (sorted), their weights, and the thresholds between the grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _present(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct (text, word hash) pair of a list of texts."""
    owners, hashes = [], []
    for first, run in slices(texts):
        found = words(run)
        pairs = np.unique(np.rec.fromarrays([found.owner + first, found.hashes]))
        owners.append(pairs.f0)
        hashes.append(pairs.f1)
    return np.concatenate(owners or [np.empty(0, np.int64)]), np.concatenate(hashes or [np.empty(0, np.uint64)])


def grades(texts: list[str], toxic: list[int], lift: float = 20.0, recurrent: float = 0.05) -> np.ndarray:
    """Severity grades for texts that are only labelled toxic (1) or not (0).

    Words found in a share ``recurrent`` of the toxic texts, and there ``lift`` times as often, mark the strong ones:
    a toxic text has grade 1 without such words, 2 with one or two different ones and 3 with more.
    """
    toxic = np.asarray(toxic)
    owner, hashes = _present(texts)
    vocabulary, feature = np.unique(hashes, return_inverse=True)
    in_toxic = np.bincount(feature, weights=toxic[owner], minlength=len(vocabulary))
    in_clean = np.bincount(feature, minlength=len(vocabulary)) - in_toxic
    share_toxic = in_toxic / max(1, toxic.sum())
    share_clean = (in_clean + 0.5) / max(1, (1 - toxic).sum())
    marked = (in_toxic >= LEAST_TEXTS) & (share_toxic >= recurrent) & (share_toxic >= lift * share_clean)
    strong = np.bincount(owner, weights=marked[feature], minlength=len(texts))
    return toxic * (1 + (strong >= 1) + (strong >= 3))


def train(texts: list[str], graded: np.ndarray, penalty: float = 0.2, steps: int = 200) -> SeverityModel:
    """Fit weights and thresholds to graded texts.

    A first fit with a penalty on absolute weights, which falls with the root of
    the number of texts, finds the words that matter; a second one with a tenth of
    it gives these words their full weight.  Without a graded text no text is severe.
    """
    graded = np.asarray(graded, np.int64)
    if not graded.max(initial=0):
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(1, 30.0))
    owner, hashes = _present(texts)
    vocabulary, counts = np.unique(hashes, return_counts=True)
    least = max(LEAST_TEXTS, LEAST_SHARE * len(texts))
    vocabulary = vocabulary[(counts >= least) & (counts <= max(least, MOST_SHARE * len(texts)))]
    weights, cuts = np.zeros(len(vocabulary)), None
    for scale in (1.0, 0.1):
        if len(vocabulary):
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            weights, cuts = _ordinal(owner[known], at[known], len(vocabulary), graded, scale * penalty / len(texts) ** 0.5, steps)
            vocabulary, weights = vocabulary[weights != 0], weights[weights != 0]
    if cuts is None:
        _, cuts = _ordinal(owner[:0], owner[:0], 1, graded, penalty, steps)
    return SeverityModel(vocabulary, weights, cuts)


def _ordinal(owner: np.ndarray, feature: np.ndarray, size: int, graded: np.ndarray, penalty: float,
             steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by accelerated proximal gradient steps.

    ``owner`` and ``feature`` list which text has which of ``size`` words.
    """
    n, top = len(graded), int(graded.max())

    def strength(w: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=w[feature], minlength=n)

    # The largest eigenvalue of the words' products bounds the step length.
    v = np.ones(size)
    for _ in range(15):
        v = np.bincount(feature, weights=strength(v)[owner], minlength=size)
        v /= np.linalg.norm(v) + 1e-12
    rate = 2.0 / (np.square(strength(v)).sum() / n + 1e-3)

    shares = np.array([(graded > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    gaps = 0.05 * np.arange(top)  # thresholds stay in order and apart
    cuts = np.maximum.accumulate(np.log((1 - shares) / shares) - gaps) + gaps
    w = ahead = np.zeros(size)
    momentum = 1.0
    for _ in range(steps):
        s = strength(ahead)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        below = 1 / (1 + np.exp(np.clip(s - edges[graded], -40, 40)))      # P(grade < own)
        up_to = 1 / (1 + np.exp(np.clip(s - edges[graded + 1], -40, 40)))  # P(grade <= own)
        slope = 1 - below - up_to
        new = ahead - rate * np.bincount(feature, weights=slope[owner], minlength=size) / n
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        own = np.maximum(up_to - below, 1e-9)
        pull = np.array([((graded == k) * up_to * (1 - up_to) / own - (graded == k + 1) * below * (1 - below) / own).mean()
                         for k in range(top)])
        cuts = np.maximum.accumulate(cuts + np.clip(2 * pull, -0.2, 0.2) - gaps) + gaps
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        w, momentum = new, following
    return w, cuts


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> SeverityModel:
    """Fit on at most ``per_class`` toxic and as many clean texts (label column ``toxic``)."""
    sample = labelled_texts(documents, labels.where(F.col("toxic").isin(0, 1)), "toxic", per_class, "toxic")
    texts, toxic = [t for t, _ in sample], [x for _, x in sample]
    return train(texts, grades(texts, toxic) if sample else np.empty(0))


def severity(texts: list[str | None], model: SeverityModel) -> np.ndarray:
    """Expected grade of each text; each word counts once, however often it occurs."""
    found = []
    for _, run in slices(texts):
        strength = np.zeros(len(run))
        if len(model.words):
            own = words(run)
            at = np.minimum(np.searchsorted(model.words, own.hashes), len(model.words) - 1)
            hit = model.words[at] == own.hashes
            pairs = np.unique(own.owner[hit] * len(model.words) + at[hit])
            np.add.at(strength, pairs // len(model.words), model.weights[pairs % len(model.words)])
        found.append((1 / (1 + np.exp(np.clip(model.thresholds - strength[:, None], -40, 40)))).sum(axis=1))
    return np.concatenate(found) if found else np.empty(0)


def grade(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` with a column severity: the expected grade of the whole text (null counts as empty)."""
    shared = share(documents, model)

    @F.pandas_udf("double")
    def expected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(severity(list(texts), shared.value))

    return documents.withColumn("severity", expected("text"))
