"""Fingerprints of equal, edited and unrelated texts."""

import random

from pyspark.sql import functions as F

from martspark.llm.fingerprints import fingerprint, likeness
from tests.llm.texts import prose


def _likeness(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    marked = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [r[0] for r in marked.orderBy("i").select(likeness(F.col("a"), F.col("b"))).collect()]


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(3)
    one, other = prose(rng, 3000), " ".join(f"w{rng.randrange(10**6)}" for _ in range(3000))
    third = len(one) // 3
    found = _likeness(spark, [(one, one), (one, "some words before " + one), (one, one[:-third] + other[:third]), (one, other)])
    assert found[0] == 1
    assert found[1] > 0.9
    assert 0.3 < found[2] < 0.8
    assert found[3] < 0.1


def test_near_copies_of_any_size_are_alike(spark):
    rng = random.Random(5)
    texts = [prose(rng, 200)[:size] for size in (200, 250, 255, 260, 400)]
    assert min(_likeness(spark, [(t, t + " and more") for t in texts])) > 0.6


def test_odd_texts(spark):
    found = _likeness(spark, [(None, ""), ("", "a"), ("a", "a"), ("aaaa" * 500, "aaaa" * 500), ("é", "e")])
    assert found[0] == found[2] == found[3] == 1
    assert found[1] == found[4] == 0
