"""Operators on small hand-made rows, including repeated keys and nulls."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from martspark.operators.aggregates import count_by, share_of_total, sum_by, truncated_avg_by
from martspark.operators.joins import lookup_join, one_per_key, role_join
from martspark.operators.ordering import normalize_k, top_k, with_position
from martspark.operators.sets import tagged_union

from tests.conftest import rows


def test_one_per_key_picks_greatest_with_null_lowest(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", None), (1, None, "z"), (2, None, None), (2, None, "y")],
                               "k int, p string, d string")
    got = rows(one_per_key(df, "k", ["p", "d"]))
    assert got == [(1, "b", None), (2, None, "y")]


def test_lookup_never_multiplies_facts_and_drops_null_keys(spark):
    facts = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (3, 13)], "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n")], "k int, name string")
    chosen = one_per_key(dim, "k", ["name"])
    got = rows(lookup_join(facts, chosen, "k", "k", ["name"]))
    assert got == [(1, 10, "b"), (1, 11, "b")]
    # The same result without the broadcast path.
    got = rows(lookup_join(facts, chosen, "k", "k", ["name"], max_broadcast_bytes=0))
    assert got == [(1, 10, "b"), (1, 11, "b")]


def test_role_join_joins_one_dimension_twice(spark):
    facts = spark.createDataFrame([(1, 10, 20), (2, 10, 99)], "id int, s int, e int")
    days = spark.createDataFrame([(10, "d10"), (20, "d20")], "date_id int, label string")
    got = rows(role_join(facts, days, "date_id", {"start_": "s", "end_": "e"}, ["label"]))
    assert got == [(1, 10, 20, "d10", "d20")]


def test_keys_stay_separate_and_sums_are_exact(spark):
    df = spark.createDataFrame([("a-b", "c", 2_000_000_000), ("a", "b-c", 2_000_000_000),
                                ("a", "b-c", 2_000_000_000), (None, None, None)], "x string, y string, v int")
    got = rows(sum_by(df, ["x", "y"], "v"))
    assert got == sorted([("a-b", "c", 2_000_000_000), ("a", "b-c", 4_000_000_000), (None, None, None)], key=repr)


def test_truncated_average_and_share(spark):
    df = spark.createDataFrame([("p", 3), ("p", 4), ("n", -3), ("n", -4)], "g string, v int")
    assert rows(truncated_avg_by(df, "g", "v")) == [("n", -3), ("p", 3)]
    counts = count_by(spark.createDataFrame([("a",), ("a",), ("b",)], "g string"), "g")
    assert rows(share_of_total(counts)) == [("a", 2, 66), ("b", 1, 33)]
    empty = count_by(spark.createDataFrame([], "g string"), "g")
    assert rows(share_of_total(empty)) == []


@pytest.mark.parametrize("k,expected", [(2, ["a", "b"]), (0, ["a"]), (99, ["a", "b", "c"])])
def test_top_k_ties_go_to_smaller_key(spark, k, expected):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 1)], "w string, n bigint")
    with pytest.warns(UserWarning) if k <= 0 else _nothing():
        out = top_k(df, [F.col("n").desc(), F.col("w").asc()], k).collect()
    assert [r.w for r in out] == expected
    assert [r.rank for r in out] == list(range(1, len(expected) + 1))


class _nothing:
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_normalize_k_rejects_non_integers():
    with pytest.raises(ValueError):
        normalize_k("ten")
    with pytest.raises(ValueError):
        normalize_k(2.5)
    assert normalize_k("7") == 7


def test_position_follows_binary_order_across_partitions(spark):
    keys = ["10", "9", "Z", "a", "é", None] * 50
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int").repartition(7)
    out = with_position(df, [F.col("k").desc_nulls_last()]).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, len(keys) + 1))
    by_pos = [r.k for r in sorted(out, key=lambda r: r.position)]
    assert by_pos == ["é"] * 50 + ["a"] * 50 + ["Z"] * 50 + ["9"] * 50 + ["10"] * 50 + [None] * 50


def test_tagged_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    assert rows(tagged_union({"a": a, "b": b})) == [("a", 1), ("a", 1), ("b", 1)]


def test_position_survives_many_and_empty_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        df = spark.createDataFrame([(k % 5, k) for k in range(37)], "g int, v int")
        out = with_position(df, [F.col("g").asc(), F.col("v").desc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    ordered = [(r.g, r.v) for r in sorted(out, key=lambda r: r.position)]
    assert [r.position for r in sorted(out, key=lambda r: r.position)] == list(range(1, 38))
    assert ordered == sorted(((k % 5, k) for k in range(37)), key=lambda x: (x[0], -x[1]))
