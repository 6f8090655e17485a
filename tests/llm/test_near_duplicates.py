"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

import martspark.llm.near_duplicates as near_duplicates_module
from martspark.llm.near_duplicates import near_duplicates, one_per_group, shingle_frequencies
from martspark.llm.text_arrays import chunks
from tests.llm.texts import DOCUMENT, prose


def _shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(rows, width, percent):
    sets = [(d, _shingles(t, width)) for d, t in rows]
    label = {d: d for d, _ in rows}
    links = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[:i]
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {(d, len(s), label[d]) for d, s in sets}


def _corpus():
    rng = random.Random(4)
    texts = [prose(rng, n) for n in (0, 1, 2, 4, 5, 6, 40, 60, 200, 400)]
    rows = list(texts)
    for base in texts[5:]:
        for edits in (0, 1, 1, 2, 4, 8, 12):
            words = base.split(" ")
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            rows.append(" ".join(words))
    # A chain in which neighbours are alike but the ends are not.
    words = prose(rng, 300).split(" ")
    for step in range(6):
        rows.append(" ".join(words[step * 7:step * 7 + 250]))
    rows += [None, "", " \t\n", rows[8].upper(), rows[8].replace(" ", "\n"), "é" + rows[8]]
    rng.shuffle(rows)
    return [(3 * i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_equals_comparison_of_all_pairs(spark, width, percent):
    rows = _corpus()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, percent)
    assert {tuple(r) for r in found.collect()} == _components(rows, width, percent)


def test_many_documents_that_share_one_passage(spark):
    rng = random.Random(12)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, rng.choice([2, 5, 30]))} {passage} {prose(rng, rng.choice([1, 4, 20]))}") for i in range(250)]
    rows += [(1000 + i, f"{t} {prose(rng, 2)}") for i, t in rows[:40]]
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENT), 3, 90)
    assert {tuple(r) for r in found.collect()} == _components(rows, 3, 90)


@pytest.mark.parametrize("counters", [1 << 16, 1 << 18])
def test_counts_of_all_tasks_are_added_up(spark, monkeypatch, counters):
    rng = random.Random(13)
    texts = [prose(rng, 300) for _ in range(60)] + ["one two three"] * 300 + [None, ""]
    monkeypatch.setattr(near_duplicates_module, "_TEXT_PER_COUNTER", sum(len(t or "") for t in texts) // counters or 1)
    monkeypatch.setattr(near_duplicates_module, "_MOST_COUNTERS", counters)
    documents = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found = shingle_frequencies(documents, 3)
    shingles = np.concatenate([part.shingles(3)[0] for part in chunks(pa.array(texts))])
    want = np.bincount((shingles & np.uint64(len(found) - 1)).astype(np.int64), minlength=len(found))
    assert (found == want.clip(max=255)).all() and want.max() > 255


def test_one_of_each_group_stays(spark):
    rows = _corpus()
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string")
    kept = one_per_group(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, _, c in _components(rows, 5, 80)}


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], DOCUMENT)).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], DOCUMENT)
    assert sorted(map(tuple, near_duplicates(odd).collect())) == [(1, 1, 1), (1, 1, 1)]
    assert one_per_group(odd).where("doc_id is null").count() == 2


def test_repeated_ids_lose_copies_and_keep_unique_texts(spark):
    rng = random.Random(6)
    one, other, last = (prose(rng, 100) for _ in range(3))
    near = one + " again"
    rows = [(1, one), (1, one), (5, near), (5, other), (7, other), (8, last), (8, last)]
    kept = one_per_group(spark.createDataFrame(rows, DOCUMENT))
    assert sorted(map(tuple, kept.collect())) == [(1, one), (5, other), (8, last)]
