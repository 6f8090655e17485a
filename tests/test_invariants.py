"""Laws that hold whatever the data: totals add up, lookups never add rows, top-k is a prefix
of the full order, and results do not depend on how the input files are split."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from martspark.plans import basics, consumption, purchasing, retail, shoppers, words
from martspark.sources.tables import read_table

from tests.conftest import rows, tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_group_totals_add_up_to_the_table_total(spark, scale):
    folder = tables(scale)
    lines = read_table(spark, folder, "retail_lines")
    total = lines.agg(F.sum("profit").cast("double")).first()[0]
    n = lines.count()
    for report in (retail.profit_by_customer, retail.profit_by_state_date, retail.profit_by_category_date):
        assert report(spark, folder).agg(F.sum("total_profit")).first()[0] == pytest.approx(total)
    assert retail.order_line_summary(spark, folder).agg(F.sum("n_lines")).first()[0] == n
    assert retail.line_share_by_category(spark, folder).agg(F.sum("n_lines")).first()[0] == n
    shares = retail.line_share_by_category(spark, folder).collect()
    assert 100 - len(shares) <= sum(r.share_pct for r in shares) <= 100
    assert purchasing.contracts_by_year(spark, folder).agg(F.sum("n_contracts")).first()[0] == \
        read_table(spark, folder, "purchase_contracts").count()
    tokens = words.word_counts(spark, folder).agg(F.sum("n")).first()[0]
    assert words.token_length_histogram(spark, folder).agg(F.sum("n_tokens")).first()[0] == tokens
    assert words.word_counts_by_file(spark, folder).agg(F.sum("n")).first()[0] == tokens


@pytest.mark.parametrize("scale", SCALES)
def test_lookups_never_add_rows(spark, scale):
    folder = tables(scale)
    readings = read_table(spark, folder, "meter_readings")
    with_config = readings.join(read_table(spark, folder, "meter_configs").select("config_id").distinct(),
                                "config_id")
    assert basics.lookup_join(spark, folder).count() == with_config.count()
    orders = read_table(spark, folder, "shopper_orders")
    known = orders.join(read_table(spark, folder, "shoppers").select(F.col("c_custkey").alias("o_custkey"))
                        .distinct(), "o_custkey")
    assert shoppers.customer_order_comments(spark, folder).count() == known.count()
    # The ERR total plus the classified totals equal the sum over readings with a configuration.
    classified = consumption.consumption_by_profile(spark, folder).agg(F.sum("total_consumption")).first()[0]
    err = basics.lookup_join(spark, folder).where(F.col("profile") == "ERR").agg(F.sum("consumption")).first()[0]
    assert classified + (err or 0) == with_config.agg(F.sum("consumption")).first()[0]


@pytest.mark.parametrize("k", [1, 3, 10, 50])
def test_top_k_is_a_prefix_of_the_full_order(spark, k):
    folder = tables("sf0.01")
    counts = words.word_counts(spark, folder).collect()
    full = sorted(((r.word, r.n) for r in counts), key=lambda x: (-x[1], x[0].encode()))
    top = [(r.word, r.n) for r in sorted(words.top_words(spark, folder, k).collect(), key=lambda r: r.rank)]
    assert top == full[:k]


def test_results_do_not_depend_on_file_splitting(spark, workdir):
    folder = tables("odd")
    split = os.path.join(workdir, "split")
    os.makedirs(split)
    for name in os.listdir(folder):
        if not name.endswith(".parquet"):
            continue
        table = name[: -len(".parquet")]
        if table in ("retail_lines", "meter_readings", "corpus_lines", "shopper_orders"):
            read_table(spark, folder, table).repartition(7).write.parquet(os.path.join(split, name))
        else:
            shutil.copy(os.path.join(folder, name), os.path.join(split, name))
    for report in (retail.profit_by_customer_deduped, consumption.consumption_by_profile_current,
                   consumption.latest_reading_per_contract, shoppers.orders_per_shopper,
                   words.top_words, retail.profit_by_customer_ordered):
        assert rows(report(spark, split)) == rows(report(spark, folder)), report.__name__
