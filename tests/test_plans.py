"""Physical plans: no Python evaluation in relational reports, no cartesian products, top-k
as a bounded per-partition merge, and filters and column pruning reaching the Parquet scan."""

import contextlib
import io

import pytest

from martspark.plans import consumption, feed, purchasing, retail, shoppers, words

from tests.conftest import tables


def _plan(df) -> str:
    """The physical plan as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


RELATIONAL = [retail.profit_by_customer, retail.line_share_by_category, retail.profit_by_customer_deduped,
              shoppers.customer_order_comments, shoppers.orders_per_shopper,
              consumption.consumption_by_profile, consumption.contract_share_by_profile,
              consumption.consumption_by_region_profile, consumption.latest_reading_per_contract,
              purchasing.avg_duration_by_producer_type, feed.ingest_consumption_feed,
              words.word_counts, words.frequent_words]


@pytest.mark.parametrize("report", RELATIONAL, ids=[r.__name__ for r in RELATIONAL])
def test_no_python_and_no_cartesian_product(spark, report):
    plan = _plan(report(spark, tables("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("report", [words.top_words, retail.top_customers_by_profit,
                                    purchasing.top_producers_by_volume, shoppers.top_shoppers_by_orders])
def test_top_k_is_a_bounded_merge(spark, report):
    plan = _plan(report(spark, tables("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_dimension_is_broadcast_and_fact_aggregated_before_the_join(spark):
    plan = _plan(consumption.consumption_by_profile(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_sum(consumption" in plan


def test_large_dimension_falls_back_to_a_shuffle_join(spark):
    from pyspark.sql import functions as F
    from martspark.operators.joins import lookup_join
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).select(F.col("id").alias("k"))
        dim = spark.range(100).select(F.col("id").alias("k"), F.col("id").cast("string").alias("v"))
        out = lookup_join(facts, dim, "k", "k", ["v"], max_broadcast_bytes=100)
        assert out.count() == 100
        assert "BroadcastHashJoin" not in _plan(out)
        small = lookup_join(facts, dim, "k", "k", ["v"], max_broadcast_bytes=1 << 20)
        assert "BroadcastHashJoin" in _plan(small)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_file_filter_and_columns_reach_the_scan(spark):
    plan = _plan(feed.feed_lines_by_source(spark, tables("sf0.01")))
    assert "PushedFilters: [In(file_name" in plan
    plan = _plan(retail.profit_by_customer(spark, tables("sf0.01")))
    assert "ReadSchema: struct<customer_id:string,profit:decimal(18,4)>" in plan
