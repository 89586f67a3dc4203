"""Benchmark decontamination that also finds questions with changed figures and names.

Numbers, names and units are replaced by typed placeholders ("slots"), so that
"Anna has 3 kg" and "Omar has 8 kg" become the same template.  Windows of the
templates are joined by hash.  A window with changed slots counts only if the slots
are filled consistently: wherever the benchmark repeats a value, the document must
repeat one too.  Different values may become equal.  Windows that are equal
word for word always count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.keys import document_key
from memberlens.llm.text import DIGIT, character_tables, mix, shingles, slices, words
from memberlens.llm.workers import share

WINDOW = 8
# A document is contaminated by an item if it holds this many of its windows (13 words in a row), or half of them.
ENOUGH_WINDOWS = 6
ENOUGH_SHARE = 0.5
NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3))
# Words that are a unit when they follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal ms s sec min h hr hrs hour hours minute minutes second "
         "seconds day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp pound pounds "
         "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches gram grams "
         "kilogram kilograms liter liters litre litres kmh mph percent pct").split()
# The windows of the benchmark set bits in a table of this size; only document windows that hit one reach the join.
FILTER_BITS = 22
WINDOW_SCHEMA = "key long, place int, window long, length int, slots array<long>"


def _template(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of ``texts``: its own hash, its hash in the template, and where each text's words begin.

    A word in capitals at its start is a name unless it opens a sentence.
    """
    kinds, lower = character_tables()
    found = words(texts)
    first = found.points[found.starts]
    ends_sentence = np.isin(found.points, np.frombuffer(".!?:;|\n\"“”«»".encode("utf-32-le"), np.uint32))
    passed = np.concatenate([[0], np.cumsum(ends_sentence)])
    before = np.concatenate([[0], found.ends[:-1]])
    opens = passed[found.starts] > passed[before]
    opens[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    number = kinds[first] == DIGIT
    unit = np.concatenate([[False], number[:-1]]) & np.isin(found.hashes, _unit_hashes())
    template = found.hashes.copy()
    template[(lower[first] != first) & ~opens] = NAME
    template[number] = NUMBER
    template[unit] = UNIT
    return found.hashes, template, found.bounds


@lru_cache(maxsize=1)
def _unit_hashes() -> np.ndarray:
    return words([" ".join(UNITS)]).hashes


def _windows(keys: np.ndarray, texts: list[str], wanted: np.ndarray | None, sizes: Sequence[int]) -> pd.DataFrame:
    """Windows of ``texts``; of these, those whose bit is set in ``wanted``.

    Every window is given as written, without slots, and a window with slots as a
    template with their values too: names are known by their capitals only, so text in
    other letter case matches as written.  A window that is placeholders for more than
    half says little, so it is no template.  Of a text that is looked up (``wanted`` given)
    all runs of ``sizes`` words are windows as written too, of other texts only a run
    that is the whole text.
    """
    own, template, bounds = _template(texts)
    as_template, owner, first = shingles(template, bounds, WINDOW)
    as_written, _, _ = shingles(own, bounds, WINDOW)
    slot = np.concatenate([[0], np.cumsum(own != template)])
    last = np.minimum(first + WINDOW, bounds[1:][owner])
    filled = slot[last] - slot[first]
    written = _wanted(as_written, wanted)
    changeable = _wanted(as_template, wanted)
    changeable = changeable[(filled[changeable] > 0) & (2 * filled[changeable] <= (last - first)[changeable])]
    slots = [[] for _ in written]
    for at in changeable:
        run = slice(first[at], last[at])
        slots.append(own[run][own[run] != template[run]].view(np.int64).tolist())
    kept = np.concatenate([written, changeable])
    found = [(owner[kept], first[kept], np.concatenate([as_written[written], as_template[changeable]]), (last - first)[kept])]
    for size in sizes:
        runs, owner, first = shingles(own, bounds, size)
        length = np.diff(bounds)[owner]
        short = _wanted(runs, wanted)
        short = short[length[short] == size if wanted is None else length[short] >= size]
        found.append((owner[short], first[short], runs[short], np.full(len(short), size)))
        slots += [[] for _ in short]
    owner, first, window, length = (np.concatenate(part) for part in zip(*found, strict=True))
    return pd.DataFrame({"key": keys[owner], "place": (first - bounds[owner]).astype(np.int32), "window": window.view(np.int64),
                         "length": length.astype(np.int32), "slots": pd.Series(slots, dtype=object)})


def _wanted(windows: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    return np.arange(len(windows)) if wanted is None else np.flatnonzero(wanted[windows >> np.uint64(64 - FILTER_BITS)])


def template_windows(texts: DataFrame, wanted: np.ndarray | None = None, sizes: Sequence[int] = range(1, WINDOW)) -> DataFrame:
    """Windows of ``texts`` (key, text): key, place, window hash, length and slot values."""
    shared = share(texts, wanted)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, run in slices(list(batch["text"])):
                yield _windows(keys[first:first + len(run)], run, shared.value, sizes)

    return texts.select("key", "text").where("text is not null").mapInPandas(cut, WINDOW_SCHEMA)


def matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds: key, item_id, matched_windows, item_windows, and exact.

    ``exact`` is false if slots were filled anew.  A window that several items share
    counts for each of them.  Items shorter than a window are found wherever their
    exact words stand in a row, and with changed slots where they are the whole document.
    """
    items = (template_windows(benchmark.select(F.col("item_id").alias("key"), "text").where("item_id is not null"))
             .select("window", "length", F.col("key").alias("item_id"), F.col("place").alias("item_place"),
                     F.col("slots").alias("item_slots")))
    totals = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("item_windows"))
    wanted = np.zeros(1 << FILTER_BITS, bool)
    prefix = F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("bit")
    sizes = set()
    for row in items.groupBy(prefix).agg(F.collect_set("length").alias("lengths")).toLocalIterator():  # at most a row per bit
        wanted[row["bit"]] = True
        sizes.update(row["lengths"])
    found = template_windows(documents.select(document_key().alias("key"), "text"), wanted, sorted(sizes - {WINDOW}))
    pairs = F.arrays_zip("item_slots", "slots")
    runs = (found.join(items, "window")
            .groupBy("key", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
            .agg(F.collect_set("item_place").alias("places"),
                 F.collect_set(F.when(F.col("item_slots") == F.col("slots"), F.col("item_place"))).alias("unchanged"),
                 F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled")))
    values = F.size(F.array_distinct(F.transform("filled", lambda p: p["item_slots"])))
    consistent = F.size("filled") == values
    enough = F.least(F.lit(ENOUGH_WINDOWS), F.ceil(F.col("item_windows") * ENOUGH_SHARE))
    return (runs.select("key", "item_id", "unchanged", F.when(consistent, F.col("places")).otherwise(F.col("unchanged")).alias("places"))
            .groupBy("key", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched_windows"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("unchanged")))).alias("unchanged"))
            .withColumn("exact", F.col("matched_windows") == F.col("unchanged"))
            .join(totals, "item_id").where(F.col("matched_windows") >= enough)
            .select("key", "item_id", "matched_windows", "item_windows", "exact"))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: key, the best match as in ``matches``, and item_ids (all items, sorted).

    The best match has the most matched windows; of equal ones an exact one is named,
    then the smallest item_id.
    """
    best = F.max_by(F.struct("item_id", "matched_windows", "item_windows", "exact"),
                    F.struct("matched_windows", "exact", -F.col("item_id")))
    return (matches(documents, benchmark).groupBy("key")
            .agg(best.alias("best"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .select("key", "best.*", "item_ids"))
