"""Toxicity that lies in pairs of words."""

import random

from martspark.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import DOCUMENT, prose


def _corpus(n, seed):
    """Made-up texts: toxic are those with both the insult and the group."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, kind = prose(rng, 20).split(" "), i % 4
        for word, present in (("vilefool", kind & 1), ("islanders", kind & 2)):
            if present:
                words.insert(rng.randrange(20), word)
        rows.append((seed * 10_000 + i, " ".join(words), int(kind == 3)))
    return rows


def test_learns_pairs_of_words(spark):
    schema = DOCUMENT + ", toxic int"
    train, test = (spark.createDataFrame(_corpus(800, seed), schema) for seed in (1, 2))
    machine = fit_toxicity(train.drop("toxic"), train.select("doc_id", "toxic"))
    right = score_toxicity(test, machine).where("(score >= 0.5) = (toxic = 1)").count()
    assert right >= 760


def test_odd_rows_and_missing_labels(spark):
    documents = spark.createDataFrame([(1, None, 7), (2, "", 7), (2, "", 7), (None, "vilefool", 7)], DOCUMENT + ", score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    assert fit_toxicity(documents, labels) is None
    assert [r["score"] for r in score_toxicity(documents, None).collect()] == [0.0] * 4
    machine = fit_toxicity(*(spark.createDataFrame(_corpus(200, 1), DOCUMENT + ", toxic int").select(*c)
                             for c in (("doc_id", "text"), ("doc_id", "toxic"))))
    scores = [r["score"] for r in score_toxicity(documents, machine).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert score_toxicity(documents.limit(0), machine).count() == 0
