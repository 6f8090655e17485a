"""Verdicts of url rules against a plain search for the longest rule."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from martspark.llm.url_filters import (RULE_SCHEMA, SITE_RULES, Level, _positions, build_cascade, in_cascade,
                                       judge_urls)

HOSTS = ["example.org", "m.example.org", "EXAMPLE.org", "notexample.org", "a.com", "com", "x.net", "org", ""]
PATHS = ["", "/", "/es/1", "/es", "/en/1", "/en/12?q=/es/", "/en/2#x", "/fr/", "/de/9", "?x", "#y", "/FR/1"]


def _expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("#")[0].split("?")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in SITE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_longest_rule_wins(spark):
    urls = [f"https://{h}{p}" for h in HOSTS for p in PATHS] + [None, "", "example.org/es/", "a://b://org/", "://org/x"]
    pages = spark.createDataFrame([(u, "own") for u in urls + urls[:5]], "url string, rule string").withColumn("_best", F.lit(7))
    judged = judge_urls(pages, spark.createDataFrame(SITE_RULES, RULE_SCHEMA))
    found = [(r["url"], (r["host"], r["path"], r["rule"], r["verdict"])) for r in judged.collect()]
    assert len(found) == len(urls) + 5 and judged.where("_best = 7").count() == len(found)
    assert all(got == _expected(url) for url, got in found)


def test_cascade_is_exact(spark):
    from martspark.llm.url_filters import _hashes

    keys = [f"host{i}.org/" for i in range(3000)]
    listed = set(random.Random(1).sample(keys, 300))
    universe = spark.createDataFrame([(k,) for k in keys + [None]], "key string")
    levels = build_cascade(universe.where(F.col("key").isin(listed)), universe)
    hashed = universe.where("key is not null").select("key", *_hashes(F.col("key"))).toPandas()
    found = in_cascade(levels, hashed["h1"].to_numpy(), hashed["h2"].to_numpy())
    assert set(hashed["key"][found]) == listed
    assert len(levels) > 1


def test_small_lists_end_within_few_levels():
    # The cascade over many small lists, with Spark's part (setting the bits of a level) done in place.
    def level(keys, n_keys, error, number):
        words = max(1, math.ceil(n_keys * 1.44 * math.log2(1 / error) / 64))
        probes = max(1, round(1.44 * math.log2(1 / error) * 0.69))
        bits = np.zeros(words, dtype=np.int64)
        for at in _positions(*keys, words, probes, number):
            np.bitwise_or.at(bits, at >> 6, np.int64(1) << (at & 63))
        return Level(bits, probes, number)

    rng = np.random.default_rng(2)
    for size in [1, 2, 5, 20] * 50:
        keys = rng.integers(-2 ** 63, 2 ** 63, (2, 2000))
        inside, outside, levels = keys[:, :size], keys[:, size:], []
        while inside.shape[1]:
            error = 2.0 ** -6 if levels else min(0.25, inside.shape[1] / outside.shape[1])
            levels.append(level(inside, inside.shape[1], error, len(levels)))
            inside, outside = outside[:, levels[-1].contains(*outside)], inside
            assert len(levels) <= 20
        assert (np.flatnonzero(in_cascade(levels, *keys)) == np.arange(size)).all()


def test_small_lists_in_spark(spark):
    from martspark.llm.url_filters import _hashes

    keys = [f"site{i}.com/" for i in range(2000)]
    universe = spark.createDataFrame([(k,) for k in keys], "key string").cache()
    hashed = universe.select("key", *_hashes(F.col("key"))).toPandas()
    for seed in range(4):
        listed = set(random.Random(seed).sample(keys, 20))
        levels = build_cascade(universe.where(F.col("key").isin(listed)), universe)
        found = in_cascade(levels, hashed["h1"].to_numpy(), hashed["h2"].to_numpy())
        assert set(hashed["key"][found]) == listed and len(levels) <= 20


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("https://a.org/",)], "url string")
    assert judge_urls(pages, spark.createDataFrame([], RULE_SCHEMA)).first()["verdict"] == "allow"
    assert judge_urls(pages.limit(0), spark.createDataFrame(SITE_RULES, RULE_SCHEMA)).count() == 0
