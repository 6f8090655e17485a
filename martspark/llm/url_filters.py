"""URL filter lists as Bloom filter cascades.

A filter list holds keys such as ``example.org/en/`` (a host and the start of a path). A single
Bloom filter would sometimes report a key that is not listed. The cascade removes those errors:
level 1 encodes the listed keys, level 2 the unlisted keys of the corpus that level 1 lets
through, level 3 the listed keys that level 2 lets through, and so on until a level has no false
positive. As the levels were checked against every key that occurs in the corpus, membership is
exact for it, and urls are judged without joining them to the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import ascii_lower, fresh_name, load, stored
from martspark.llm.text_arrays import mixed

#: Verdicts for hosts with their subdomains and the start of the path; the longest rule wins.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
#: Each level mixes up a small share of the keys before, so a cascade of that many levels means a fault.
MOST_LEVELS = 40


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``bits`` as 64-bit words, ``probes`` positions per key.

    ``number`` goes into the positions, so that keys which meet in one level are apart in the next.
    """

    bits: np.ndarray
    probes: int
    number: int

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        found = np.ones(len(h1), dtype=bool)
        for at in _positions(h1, h2, len(self.bits), self.probes, self.number):
            found &= (self.bits[at >> 6] >> (at & 63)) & 1 == 1
        return found


def _positions(h1: np.ndarray, h2: np.ndarray, words: int, probes: int, number: int) -> Iterator[np.ndarray]:
    """For each probe, the bit of each hashed key in level ``number`` of ``words`` 64-bit words."""
    salt = np.uint64(number * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    start, step = (mixed(h.astype(np.uint64) + salt) >> np.uint64(1) for h in (h1, h2))
    for i in range(probes):
        yield ((start + np.uint64(i) * step) % np.uint64(words * 64)).astype(np.int64)


def in_cascade(levels: list[Level], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Membership of each hashed key: the first level that lacks it decides."""
    listed = np.zeros(len(h1), dtype=bool)
    rest = np.arange(len(h1))
    for level in levels:
        rest = rest[level.contains(h1[rest], h2[rest])]
        listed[rest] = ~listed[rest]
    return listed


def _hashes(key: Column) -> list[Column]:
    """Two 64-bit hashes that stand for the key."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


def _level(keys: DataFrame, n_keys: int, error: float, number: int) -> Level:
    """A Bloom filter over hashed ``keys``; Spark sets the bits, the driver gets the filter."""
    per_key = 1.44 * math.log2(1 / error)
    words = max(1, math.ceil(n_keys * per_key / 64))
    probes = max(1, round(per_key * 0.69))

    @F.pandas_udf("array<long>")
    def positions(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(list(_positions(h1.to_numpy(), h2.to_numpy(), words, probes, number)), axis=1)))

    rows = (keys.select(F.explode(positions("h1", "h2")).alias("at"))
            .groupBy(F.expr("at div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).collect())
    bits = np.zeros(words, dtype=np.int64)
    for row in rows:
        bits[row["word"]] = row["bits"]
    return Level(bits, probes, number)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that separate the ``listed`` keys from all others of ``universe``.

    Both frames have one string column ``key``; nulls and repeats are ignored. Level 1 is sized
    so that about as many unlisted keys pass as there are listed ones, so the whole cascade, which
    the driver holds and sends to the tasks, is bounded by the list: some 1.5 log2(keys in the
    corpus / listed keys) bits for each listed key. An empty list gives no level.
    """
    listed = stored(listed.where("key is not null").select(*_hashes(F.col("key"))).distinct(), "listed")
    others = stored(universe.where("key is not null").select(*_hashes(F.col("key"))).distinct()
                    .join(listed, ["h1", "h2"], "left_anti"), "unlisted")
    inside, outside = (listed, listed.count()), (others, others.count())
    levels: list[Level] = []
    while inside[1]:
        if len(levels) == MOST_LEVELS:
            raise RuntimeError(f"{inside[1]} keys are still mixed up after {MOST_LEVELS} levels")
        error = 2.0 ** -6 if levels else min(0.25, inside[1] / max(1, outside[1]))
        levels.append(level := _level(*inside, error, len(levels)))

        @F.pandas_udf("boolean")
        def passes(h1: pd.Series, h2: pd.Series) -> pd.Series:
            return pd.Series(level.contains(h1.to_numpy(), h2.to_numpy()))

        wrong = stored(outside[0].where(passes("h1", "h2")), "passed")
        inside, outside = (wrong, wrong.count()), inside
    return levels


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.expr(f"case when locate('://', `{url}`) > 0 "
                  f"then substring(`{url}`, locate('://', `{url}`) + 3) else '' end")
    return pages.withColumns({
        "host": ascii_lower(F.regexp_extract(rest, r"\A[^/?#]*", 0)),
        "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1),
    })


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the url's path starts with the rule's; the longest fitting rule decides. An url
    on neither list has a null rule and the ``default`` verdict. Columns of ``pages`` with one of
    the four names are replaced. Repeated rows are judged alike; no page is dropped. Equal rules
    with both verdicts block.
    """
    pages = with_host_and_path(pages, url)
    rules = rules.where("host is not null and path is not null")
    # The few shapes of rules (labels in the host, length of the path) say which keys of an url to look up.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"),
                          F.length("path").alias("chars")).distinct().collect()
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = [F.when(F.length("path") >= s["chars"],
                   F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["chars"])))
            for s in shapes]
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    universe = stored(pages.select(F.explode(F.array(*keys)).alias("key")).distinct()
                      .union(listed.select("key")), "url-keys")
    allowed, blocked = (build_cascade(listed.where(F.col("verdict") == v).select("key"), universe)
                        for v in VERDICTS)

    @F.pandas_udf("int")
    def look_up(h1: pd.Series, h2: pd.Series) -> pd.Series:
        a, b = h1.to_numpy(), h2.to_numpy()
        return pd.Series(np.where(in_cascade(blocked, a, b), 2, in_cascade(allowed, a, b)).astype("int32"))

    found = F.array(*(F.struct(F.length(k).alias("chars"), k.alias("rule"), look_up(*_hashes(k)).alias("list"))
                      for k in keys))
    best = F.array_max(F.filter(found, lambda x: x["rule"].isNotNull() & (x["list"] > 0)))
    chosen = fresh_name(pages, "_best")
    return (pages.drop("rule", "verdict").withColumn(chosen, best)
            .withColumns({"rule": F.col(f"{chosen}.rule"),
                          "verdict": F.when(F.col(f"{chosen}.list") == 1, "allow")
                          .when(F.col(f"{chosen}.list") == 2, "block").otherwise(default)})
            .drop(chosen))


def filter_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the site rules on every page's url."""
    rules = spark.createDataFrame(SITE_RULES, RULE_SCHEMA)
    return judge_urls(load(spark, sf_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
