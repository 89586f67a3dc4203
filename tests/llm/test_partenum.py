"""The exact similarity join against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from memberlens.llm import partenum


def word_runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def all_pairs(rows):
    """Size of the set and smallest linked ID of every row."""
    sets, label = [word_runs(t) for _, t in rows], [i for i, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True)}


def prose(rng, size):
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(size))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], ["new"], [words[at], f"more{rng.randrange(99)}"]])
    return " ".join(words)


def test_components_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "one", "One", "one two", "one two three", "É a", "é a", "a　b c", "x" * 100_000, "A\x0bB\nC d"]
    for size in (9, 11, 12, 30, 60, 150, 400, 2000):
        for _ in range(6):
            base = prose(rng, size)
            texts += [base, base.upper()] + [edited(rng, base, rng.randrange(1, 2 + size // 40)) for _ in range(4)]
    hot = prose(rng, 200)
    texts += [edited(rng, hot, 2) for _ in range(50)] + [hot] * 20 + ["same line of text " * n for n in (1, 2, 50)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component int").repartition(6)
    found = {r["doc_id"]: (r["size"], r["component_id"]) for r in partenum.join_similar(documents).collect()}
    assert found == all_pairs(rows)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(1)
    for size in [*range(9, 60), 100, 333, 1000, 5000]:
        for _ in range(5):
            own = rng.choice(1 << 44, size * 2, replace=False).astype(np.uint64)
            for smaller in range(size, 0, -1):  # as many differences as the similarity allows
                if 100 * smaller < 90 * size:
                    break
            parts = [own[:size], own[:smaller + 1], np.concatenate([own[:size - (size // 19)], own[size:size + size // 19]])]
            for other in parts:
                common = len(np.intersect1d(parts[0], other))
                if 100 * common >= 90 * (size + len(other) - common) and common < size + len(other) - common:
                    pair = partenum.signatures(np.concatenate([parts[0], other]), np.array([0, size, size + len(other)]))
                    assert np.intersect1d(*pair).size


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert partenum.join_similar(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (None, None), (4, None), (3, "")]
    found = sorted(map(str, partenum.join_similar(spark.createDataFrame(rows, schema)).collect()))
    assert found == sorted([f"Row(doc_id={i}, size=1, component_id=5)" for i in (None, None, 5, 5)]
                           + [f"Row(doc_id={i}, size=0, component_id={i})" for i in (None, 4, 3)])
