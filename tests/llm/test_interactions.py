"""The filter audit against every filter applied in every order, one document at a time."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from memberlens.llm import interactions


def fails(name, text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}[name]


def plain_audit(rows, labels):
    """kept, removed, redundant, unique_fails, good_lost, toxic_lost and shapley by (part, order, step)."""
    documents = []
    for doc_id, text, part in rows:
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in rows)
        good, toxic = labels.get(doc_id, (0, 0))
        documents.append((part or "", {f for f in "ABCDE" if fails(f, text or "", copy)}, good, toxic))
    found = {}
    for part in {d[0] for d in documents}:
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [d for d in documents if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                failing = [d for d in documents if d[0] == part and name in d[1]]
                left = [d for d in left if name not in d[1]]
                shares[name] += len(gone)
                found[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in failing),
                                                     sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (of_part, order, step), counts in found.items():
            if of_part == part:
                counts.append(shares[order[step - 1]])
    return found


@pytest.fixture
def rng():
    return random.Random(4)


def test_audit_equals_filters_applied_one_by_one(spark, rng):
    def text():
        words = [rng.choice(["WORD", "word"]) + str(rng.randrange(rng.choice([20, 2000]))) for _ in range(rng.choice([5, 250]))]
        return rng.choice(["", "50% ", "　", "É "]) + rng.choice([" ", "\t\n", "\x0b"]).join(words).replace("WORD", rng.choice(["WORD", "w"]))

    texts = [text() for _ in range(60)] + [None, "", " ", "x" * 100_000]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(200)]
    rows += rows[:5] + [(None, texts[0], "en"), (None, texts[0], "en"), (3, texts[1], "fr")]  # repeated rows and IDs, and none
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 200, 2)}
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, mask string").repartition(6)
    stored = [(i, *v) for i, v in labels.items()] + [(1, None, None), (None, 1, 1), (0, *labels[0])]
    found = interactions.audit(interactions.count_masks(documents, spark.createDataFrame(stored, "doc_id long, quality int, toxic int")), "ABCDE")
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in found.collect()} == plain_audit(rows, labels)
    assert found.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def test_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions.audit(interactions.count_masks(documents, labels), "ABCDE").count() == 0


def test_runs_cover_every_order_once():
    for mask in range(1, 32):
        ranks = [rank for of, _, low, high in interactions.removal_runs(5) if of == mask for rank in range(low, high)]
        assert sorted(ranks) == list(range(120))
