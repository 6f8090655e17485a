"""Products bought together and recommended, on made-up purchases."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martspark.plans import baskets
from martspark.schemas import RETAIL_LINES

from tests.conftest import tables, write_table


@pytest.mark.parametrize("block", [1, 3, 64])
def test_each_pair_of_a_group_once(spark, block):
    rng = random.Random(block)
    items = {(g, f"p{rng.randrange(60)}") for g in range(20) for _ in range(rng.randrange(1, 9))}
    items |= {(99, f"p{i}") for i in range(50)}
    got = baskets.pairs_within(spark.createDataFrame(list(items), "g int, p string").repartition(4), "g", "p", block).collect()
    groups = defaultdict(list)
    for g, p in items:
        groups[g].append(p)
    want = Counter((g, a, b) for g, found in groups.items() for a, b in combinations(sorted(found), 2))
    assert Counter(map(tuple, got)) == want


def _lines(purchases):
    """Order lines (customer, order, day, product, category) with made-up values in the other columns."""
    out = []
    for i, (customer, order, day, product, category) in enumerate(purchases):
        row = dict.fromkeys(RETAIL_LINES.names) | {
            "row_id": i, "order_id": order, "customer_id": customer, "product_id": product, "category": category,
            "order_date": dt.date(2024, 1, 1) + dt.timedelta(day)}
        out.append(tuple(row.values()))
    return out


def test_the_purchases_of_a_customer_lie_together(spark):
    purchases = [(f"c{n:02}", f"o{n}-{day}", day, f"p{i}", "x") for n in range(40) for day in range(5) for i in range(4)]
    lines = spark.createDataFrame(_lines(purchases), RETAIL_LINES).repartition(4)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")
    try:
        parts = baskets.purchases_of(lines).select("customer_id", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set(merged, "true")
    assert len(parts) == 800 and len({r.part for r in parts}) > 1
    # Only a customer at the border of two parts is in both.
    assert len(set(parts)) < 40 + len({r.part for r in parts})


def test_recommendations_follow_the_taste_of_a_customer(spark, workdir):
    rng = random.Random(1)
    products = {c: [f"{c}{i:02}" for i in range(40)] for c in ("books", "tools", "toys")}
    purchases = []
    for n in range(200):
        favourite = ("books", "tools", "toys")[n % 3]
        for day in range(6):
            for _ in range(2):
                c = favourite if rng.random() < 0.95 else rng.choice(list(products))
                purchases.append((f"c{n:03}", f"o{n}-{day}", day, products[c][min(rng.randrange(40), rng.randrange(40))], c))
    write_table(spark, workdir, "retail_lines", _lines(purchases), RETAIL_LINES)
    quality = baskets.recommendation_quality(spark, workdir).first()
    assert quality.recommended_share > 1.3 * quality.most_bought_share > 0
    bought = {(p[0], p[3]) for p in purchases}
    found = baskets.product_recommendations(spark, workdir, k=10).collect()
    assert not bought & {(r.customer_id, r.product_id) for r in found}
    c0 = sorted((r.rank, r.product_id, r.score) for r in found if r.customer_id == "c000")
    assert [r[0] for r in c0] == list(range(1, 11)) and [r[2] for r in c0] == sorted((r[2] for r in c0), reverse=True)
    assert sum(p.startswith("books") for _, p, _ in c0) >= 8


def test_all_that_remain_and_nothing_for_who_has_everything(spark, workdir):
    purchases = [("all", "o1", 0, p, c) for p, c in (("a", "x"), ("b", "x"), ("c", "y"), ("d", "y"))]
    purchases += [("few", "o2", 0, "a", "x"), ("few", "o2", 0, "a", "x"), ("few", "o3", 1, "c", "y")]
    write_table(spark, workdir, "retail_lines", _lines(purchases), RETAIL_LINES)
    found = baskets.product_recommendations(spark, workdir, k=10).collect()
    assert sorted((r.customer_id, r.product_id) for r in found) == [("few", "b"), ("few", "d")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_customer_gets_k_new_products(spark, scale):
    lines = spark.read.parquet(f"{tables(scale)}/retail_lines.parquet").select("customer_id", "product_id").distinct().collect()
    bought = defaultdict(set)
    for r in lines:
        bought[r.customer_id].add(r.product_id)
    n_products = len(set().union(*bought.values()))
    found = defaultdict(list)
    for r in baskets.product_recommendations(spark, tables(scale), k=7).collect():
        assert r.product_id not in bought[r.customer_id]
        found[r.customer_id].append((r.rank, -r.score, r.product_id))
    for customer, products in bought.items():
        got = sorted(found[customer])
        assert [g[0] for g in got] == list(range(1, min(7, n_products - len(products)) + 1))
        assert [g[1] for g in got] == sorted(g[1] for g in got) and len({g[2] for g in got}) == len(got)


def test_retention_of_made_up_customers(spark, workdir):
    # Day 0 is 1 January 2024. Customer b comes back after two months, c is won in February.
    purchases = [("a", "o1", 0, "p", "x"), ("b", "o2", 30, "p", "x"), ("b", "o3", 61, "p", "x"), ("b", "o3", 61, "p", "x"), ("c", "o4", 31, "p", "x")]
    write_table(spark, workdir, "retail_lines", _lines(purchases), RETAIL_LINES)
    found = sorted((r.cohort_month.month, *r[1:]) for r in baskets.customer_retention(spark, workdir).collect())
    assert found == [(1, 0, 2, 2, 100), (1, 1, 2, 0, 0), (1, 2, 2, 1, 50), (2, 0, 1, 1, 100), (2, 1, 1, 0, 0)]
