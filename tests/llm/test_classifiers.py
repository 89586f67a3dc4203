"""Quality, language and toxicity: held-out accuracy on texts made up for the test, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlens.llm import langid, quality, toxicity

WORDS = {"en": "the house and river with small green boats that were under every bridge".split(),
         "de": "das haus und der fluss mit kleinen booten die unter jeder brücke schwammen".split(),
         "fr": "la maison et la rivière avec des petits bateaux qui étaient sous chaque pont".split()}
ODD = [(900, None), (901, ""), (902, "!!! 123"), (903, "the river " * 20_000), (None, "the house"), (905, "the house"), (905, "the house")]


def prose(rng, lang="en", size=60):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(size))


@pytest.fixture(scope="module")
def rng():
    return random.Random(3)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, score string")


def test_quality_separates_held_out_texts_and_scores_odd_rows(spark, rng):
    good = [(i, prose(rng)) for i in range(0, 160, 2)]
    bad = [(i, " ".join(w.upper() + "$$$" for w in prose(rng).split())) for i in range(1, 160, 2)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(None, 1), (900, None)], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, labels))
    assert scored.columns == ["doc_id", "text", "score", "quality_score"]  # a column named like ours is left alone
    rows = scored.collect()
    assert len(rows) == 160 + len(ODD) and all(0 <= r["quality_score"] <= 1 for r in rows)
    held_out = [(r["quality_score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in rows if r["doc_id"] is not None and 120 <= r["doc_id"] < 160]
    assert sum(held_out) >= 39


def test_quality_without_labels_scores_one_half(spark):
    docs = documents(spark, ODD)
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["quality_score"] for r in quality.score(docs, model).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0


def test_language_of_held_out_texts(spark, rng):
    rows = [(i, prose(rng, lang, 25), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.fit(docs.where("doc_id < 120"))
    found = {r["doc_id"]: r["language"]["lang"] for r in langid.identify(docs, model).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows if i >= 120]) > 0.98
    odd = langid.identify(documents(spark, ODD), model).collect()
    assert [r["language"]["lang"] for r in odd[:3]] == ["und"] * 3 and odd[0]["language"]["score"] == 0
    assert odd[3]["language"]["lang"] == "en" and len(odd) == len(ODD)


def test_language_without_training_texts_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "a house", None)], "doc_id long, text string, lang string")
    assert langid.identify(docs, langid.fit(docs)).first()["language"]["lang"] == "und"


def test_toxicity_grades_follow_the_number_of_insults(spark, rng):
    # Insults made up for the test.
    insults = ["blockhead", "numbskull", "nitwit"]
    rows, labels = [], []
    for i in range(400):
        words = prose(rng).split() + [f"w{rng.randrange(200)}" for _ in range(10)]
        if i % 4 == 0:
            words += rng.sample(insults, rng.choice([1, 2, 3]))
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, rows + ODD)
    model = toxicity.fit(docs.where("doc_id < 300"), spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    assert list(np.diff(model.thresholds) > 0) == [True] * (len(model.thresholds) - 1)
    severity = {r["doc_id"]: r["severity"] for r in toxicity.grade(docs, model).where(F.col("doc_id") < 900).collect()}
    assert all((severity[i] >= toxicity.REJECTED_FROM) == bool(toxic) for i, toxic in labels)
    one, three = toxicity.severity(["a nitwit", "nitwit blockhead numbskull"], model)
    assert one < three
    assert toxicity.grade(documents(spark, ODD), model).count() == len(ODD)


def test_no_toxic_label_rejects_nothing(spark):
    docs = documents(spark, ODD)
    model = toxicity.fit(docs, spark.createDataFrame([(901, 0)], "doc_id long, toxic int"))
    assert toxicity.grade(docs, model).agg(F.max("severity")).first()[0] < 1e-6
