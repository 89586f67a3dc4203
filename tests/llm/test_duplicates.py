"""Near-duplicates, fingerprints and benchmark leaks against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from memberlens.llm import imatch, neardup, templates
from memberlens.operators.components import components


def prose(rng, size):
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(size))


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_classes(rows):
    """Smallest ID of each row's component over all pairs of similarity 0.8 or more."""
    sets, label = [shingle_set(t) for _, t in rows], [i for i, _ in rows]
    changed = True
    links = [(a, b) for a in range(len(rows)) for b in range(a)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: c for (i, _), c in zip(rows, label, strict=True)}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(40, 300)) for _ in range(60)]
    for base in texts[:20]:
        texts += [edited(rng, base, rng.randrange(1, 9)) for _ in range(3)]
    hot = prose(rng, 120)
    texts += [edited(rng, hot, 1) for _ in range(60)] + [hot] * 30
    texts += ["one two three", "One, two... THREE!", "one two four"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: r["class_id"] for r in neardup.classes(docs).collect()}
    plain = [(i, "one two three" if i == len(texts) - 2 else t) for i, t in rows]
    assert found == brute_classes(plain)


def test_links_between_outer_members_of_a_family_are_found(spark):
    rng = random.Random(5)
    centre = prose(rng, 150)
    texts = [edited(rng, centre, 1) for _ in range(40)]
    for _ in range(12):  # too far from the centre, but near each other
        far = edited(rng, centre, 7)
        texts += [far, edited(rng, far, 1), edited(rng, far, 2)]
    texts += [" ".join(centre.split()[:length]) for length in (100, 118, 122, 135)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = brute_classes(rows)
    assert len(set(expected.values())) > 5
    assert {r["doc_id"]: r["class_id"] for r in neardup.classes(docs).collect()} == expected


def test_one_row_of_each_class_is_kept(spark):
    text = "a b c d e f g h"
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (None, None, "z"), (5, "", "z"), (6, "!?", "z"), (7, "other words here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = neardup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, ""), (2, text), (6, "!?"), (7, "other words here")]
    assert neardup.keep_one(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (102, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100, 102: 100}


def test_fingerprints_of_edited_texts_stay_near(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"term{rng.randrange(3000)}" for _ in range(rng.randrange(60, 400)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "..."), (903, rows[0][1])]
    docs = spark.createDataFrame([(i, t, t and " ".join(t.split()[: len(t.split()) * 4 // 5])) for i, t in rows],
                                 "doc_id long, text string, cut string")
    lexicon = imatch.lexicon(docs)
    printed = docs.select("doc_id", imatch.fingerprint(F.col("text"), lexicon).alias("own"), imatch.fingerprint(F.col("cut"), lexicon).alias("cut"))
    rows = {r["doc_id"]: r for r in printed.withColumn("near", imatch.likeness(F.col("own"), F.col("cut"))).collect()}
    assert rows[0]["own"] == rows[903]["own"] and rows[900]["own"] == rows[901]["own"] == rows[902]["own"]
    assert sum(rows[i]["near"] > 0.3 for i in range(150)) >= 140 and rows[901]["near"] == 1.0
    other = printed.where("doc_id < 150").select((F.col("doc_id") + 1).alias("doc_id"), F.col("own").alias("next"))
    far = printed.join(other, "doc_id").where("doc_id < 150").select(imatch.likeness(F.col("own"), F.col("next")).alias("near"))
    assert far.agg(F.avg("near")).first()[0] < 0.1
    assert imatch.lexicon(docs.limit(0)) == [0] * len(lexicon)


QUESTION = ("Anna buys 12 red apples for 3 euros each and gives 12 of them to Omar before "
            "walking home along the old river road with the rest of her shopping")


@pytest.mark.parametrize(("text", "found"), [
    ("Some words before. " + QUESTION + " And after.", True),
    (QUESTION.replace("Anna", "Mia").replace("12", "45").replace("3", "9"), True),
    (QUESTION.upper(), True),
    (" ".join(QUESTION.split()[:9]), False),
    (None, False), ("", False), ("12 3 4 5 6 7 8 9 10 11 12 13", False)])
def test_leaks(spark, text, found):
    docs = spark.createDataFrame([(1, text), (None, "nothing to see here at all in this text")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, QUESTION), (8, QUESTION), (9, None), (None, QUESTION)], "item_id long, text string")
    assert [r["item_id"] for r in templates.contaminated(docs, bench).collect()] == [7] * found


def test_inconsistent_slots_are_no_leak(spark):
    changed = QUESTION.replace("12 red", "45 red")  # the second 12 stays, so one value has two fillings
    docs = spark.createDataFrame([(1, changed)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    row = templates.contaminated(docs, bench).first()
    assert row is None or row["matched_windows"] < row["item_windows"]
    assert templates.contaminated(docs, bench.limit(0)).count() == 0


def test_verbatim_windows_count_beside_inconsistent_slots(spark):
    changed = QUESTION.replace("12 red", "45 red")  # 14 words at the end and more hold no changed number
    docs = spark.createDataFrame([(1, changed)], "doc_id long, text string")
    row = templates.contaminated(docs, spark.createDataFrame([(7, QUESTION)], "item_id long, text string")).first()
    assert row["item_id"] == 7 and row["exact"] and templates.ENOUGH_WINDOWS <= row["matched_windows"] < row["item_windows"]


def test_lower_cased_names_are_found(spark):
    # Made up for the test: a name in every run of eight words.
    item = "we saw Anna and then met Omar near the old Bridge where little Mia sold warm bread to Tom and his friend Lena"
    docs = spark.createDataFrame([(1, "so " + item.lower())], "doc_id long, text string")
    row = templates.contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert row["exact"] and row["matched_windows"] == row["item_windows"]


@pytest.mark.parametrize(("text", "found"), [
    ("They asked: what is the capital of France? Nobody in the room knew the answer.", True),
    ("what is the capital of France", True), ("what is the capital", False),
    ("They asked what is the capital of Spain and nobody in the room knew.", False)])
def test_items_shorter_than_a_window(spark, text, found):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "What is the capital of France?"), (8, QUESTION)], "item_id long, text string")
    assert [r["item_id"] for r in templates.contaminated(docs, bench).collect()] == [7] * found


def test_shared_windows_count_for_every_item(spark):
    rng = random.Random(8)
    start, end_a, end_b = prose(rng, 20), prose(rng, 20), prose(rng, 20)
    across = " ".join((start + " " + end_b).split()[10:25])  # 15 words in a row of the second item
    other = QUESTION.replace("12", "45")
    bench = spark.createDataFrame([(1, f"{start} {end_a}"), (2, f"{start} {end_b}"), (3, QUESTION), (4, other)], "item_id long, text string")
    docs = spark.createDataFrame([(1, across), (2, other)], "doc_id long, text string")
    found = {(r["item_id"], r["matched_windows"], r["exact"]) for r in templates.contaminated(docs, bench).collect()}
    assert found == {(2, 8, True), (4, len(QUESTION.split()) - 7, True)}


def test_all_items_of_a_document_are_named(spark):
    rng = random.Random(9)
    items = [prose(rng, size) for size in (30, 20, 25)]
    docs = spark.createDataFrame([(1, " ".join(items[:2])), (2, items[2])], "doc_id long, text string")
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    assert sorted((r["item_id"], r["item_ids"]) for r in templates.contaminated(docs, bench).collect()) == [(0, [0, 1]), (2, [2])]
    assert templates.matches(docs, bench).count() == 3


def test_texts_that_repeat_their_lines_unequally_are_linked(spark):
    rng, rows = random.Random(11), []
    for pair in range(0, 60, 2):
        line, rest = prose(rng, 40), prose(rng, 160)
        rows += [(pair, f"{line} {rest}"), (pair + 1, f"{line} " * 100 + edited(rng, rest, 2))]
    expected = brute_classes(rows)
    assert sum(expected[i] == i - 1 for i, _ in rows) > 20
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in neardup.classes(docs).collect()} == expected


def test_different_figures_may_become_equal(spark):
    item = "a farmer sells 12 sheep and 30 goats at the old market and then walks home along the river with his dog"
    text = "Here is one. " + item.replace("12", "7").replace("30", "7")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = templates.contaminated(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r["item_id"], r["exact"], r["matched_windows"]) for r in found] == [(5, False, found[0]["item_windows"])]
