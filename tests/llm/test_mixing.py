"""Rates that bring the expected words per domain to their targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martspark.llm.mixing import mix, mixing_rates
from tests.llm.texts import DOCUMENT

WORDS = {"north": ["snow", "ice", "fir", "elk"], "south": ["palm", "sand", "sun", "fig"], "sea": ["wave", "salt", "tide", "fish"]}


def _corpus(spark, sizes=(("north", 60), ("south", 30), ("sea", 10)), seed=1):
    rng = random.Random(seed)
    rows = []
    for domain, n in sizes:
        for _ in range(n):
            rows.append((len(rows), " ".join(rng.choice(WORDS[domain]) for _ in range(30)), domain))
    return spark.createDataFrame(rows, DOCUMENT + ", domain string")


def _shares(documents, column="domain"):
    rows = documents.groupBy(column).agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    return {r[column]: r["n"] / sum(x["n"] for x in rows) for r in rows}


def test_expected_words_match_the_targets(spark):
    documents = _corpus(spark)
    targets = {"north": 2.0, "south": 1.0, "sea": 1.0}
    rates = mixing_rates(documents, documents.select("doc_id", "domain"), targets)
    total = rates.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.get("posterior", F.lit(i))) for i in range(3))).first()
    assert [x / sum(total) for x in total] == pytest.approx([0.5, 0.25, 0.25], abs=1e-3)  # north, sea, south
    assert sum(total) == pytest.approx(3000, rel=1e-3)
    assert rates.where("rate < 0").count() == 0


def test_rates_are_those_of_plain_least_squares(spark):
    # Made-up texts that mix two domains, so that hardly any two have equal probabilities.
    rng = random.Random(3)
    names = sorted(WORDS)
    rows = []
    for i in range(400):
        a, b = rng.sample(names, 2)
        words = [rng.choice(WORDS[a if rng.random() < i / 400 else b]) for _ in range(rng.randrange(5, 60))]
        rows.append((i, " ".join(words), a if i >= 200 else b))
    documents = spark.createDataFrame(rows, DOCUMENT + ", domain string")
    targets = [0.2, 0.5, 0.3]
    found = mixing_rates(documents, documents.select("doc_id", "domain"), dict(zip(names, targets))).collect()
    posterior, tokens = np.array([r["posterior"] for r in found]), np.array([r["tokens"] for r in found])
    rate, have = np.ones(len(found)), tokens @ posterior
    wanted = tokens.sum() * np.array(targets)
    for _ in range(5000):
        rate = np.maximum(0, rate - posterior @ (((tokens * rate) @ posterior - wanted) / have))
    assert (tokens * rate) @ posterior == pytest.approx(wanted, rel=1e-6)
    got = np.array([r["rate"] for r in found])
    assert (tokens * got) @ posterior == pytest.approx(wanted, rel=2e-3)
    assert np.abs(got - rate).max() < 0.05
    assert len({tuple(r["posterior"]) for r in found}) > len({tuple(r["profile"]) for r in found})


def test_domain_without_weight_goes(spark):
    documents = _corpus(spark)
    rates = mixing_rates(documents, documents.select("doc_id", "domain"), {"north": 1, "south": 1, "sea": 0})
    assert rates.join(documents, "doc_id").where("domain = 'sea'").agg(F.max("rate")).first()[0] == pytest.approx(0, abs=1e-3)


def test_mixing_up_loses_no_document(spark):
    documents = _corpus(spark, (("north", 600), ("south", 200), ("sea", 200)))
    targets = {"north": 0.4, "south": 0.3, "sea": 0.3}
    mixed = mix(documents, documents.select("doc_id", "domain"), targets, least=1.0)
    assert mixed.columns == documents.columns
    assert mixed.select("doc_id").distinct().count() == 1000
    assert _shares(mixed) == pytest.approx(targets, abs=0.03)


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, "snow ice"), (1, "snow ice"), (2, None), (3, ""), (None, "sand"), (4, " \t")],
                                DOCUMENT).withColumns({c: F.lit("own") for c in ("rate", "_id", "_hash", "_rate")})
    labelled = spark.createDataFrame([(1, "north"), (None, "south"), (9, None)], "doc_id long, domain string")
    rates = {(r["doc_id"], r["tokens"]) for r in mixing_rates(odd, labelled, {"north": 1, "south": 1}).collect()}
    assert rates == {(1, 4), (2, 0), (3, 0), (None, 1), (4, 0)}
    assert mix(odd, labelled, {"north": 1, "south": 1}, least=1.0).select("doc_id").distinct().count() == 5
    assert mix(odd.limit(0), labelled, {"north": 1, "south": 1}).count() == 0
    assert mix(odd, labelled.limit(0), {"north": 1, "south": 1}).count() == 6
