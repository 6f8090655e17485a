"""Retail sales reports over order lines (``retail_lines``).

Money is summed exactly as decimal and converted to double only at the end. Re-delivered
copies of a line (same ``row_id``) count again unless a report says it deduplicates.
One customer can hold a large share of all lines; every grouping here aggregates partially
before its shuffle, so that customer never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martspark.functions.expressions import days_between, truncated_quotient
from martspark.operators.aggregates import count_and_sum_by, count_by, share_of_total, sum_by
from martspark.operators.ordering import top_k, with_position
from martspark.sources.reports import write_lines
from martspark.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_lines")


def _profit_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return sum_by(lines, keys, "profit", "_exact")


def profit_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total profit per customer_id (null is a group), exact, returned as double."""
    totals = _profit_totals(_lines(spark, tables_dir), ["customer_id"])
    return totals.select("customer_id", F.col("_exact").cast("double").alias("total_profit"))


def profit_by_state_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total profit per (state, order_date); the keys stay separate columns."""
    totals = _profit_totals(_lines(spark, tables_dir), ["state", "order_date"])
    return totals.select("state", "order_date", F.col("_exact").cast("double").alias("total_profit"))


def profit_by_category_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total profit per (category, order_date)."""
    totals = _profit_totals(_lines(spark, tables_dir), ["category", "order_date"])
    return totals.select("category", "order_date",
                         F.col("_exact").cast("double").alias("total_profit"))


def order_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: the number of lines (not distinct products) and the exact quantity sum."""
    return count_and_sum_by(_lines(spark, tables_dir), "order_id", "quantity", "n_lines", "total_quantity")


def sales_sorted_descending(spark: SparkSession, tables_dir: str, sort_key: str = "state") -> DataFrame:
    """Every order line, descending by a text column in binary order (nulls last), with its
    1-based ``position`` in that order."""
    lines = _lines(spark, tables_dir)
    field = {f.name: f.dataType for f in lines.schema.fields}.get(sort_key)
    if not isinstance(field, T.StringType):
        raise ValueError(f"sort_key must name a text column of retail_lines, got {sort_key!r}")
    return with_position(lines, [F.col(sort_key).desc_nulls_last()])


def profit_by_customer_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer profit totals numbered in ascending binary customer_id order, null first."""
    totals = profit_by_customer(spark, tables_dir)
    return with_position(totals, [F.col("customer_id").asc_nulls_first()])


def top_customers_by_profit(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the greatest exact profit total; ties to the smaller id."""
    totals = (_lines(spark, tables_dir).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.sum("profit").alias("_exact"))
              .where(F.col("_exact").isNotNull()))
    best = top_k(totals, [F.col("_exact").desc(), F.col("customer_id").asc()], k)
    return best.select("customer_id", F.col("_exact").cast("double").alias("total_profit"), "rank")


def profit_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and profit per (region, order year, order month)."""
    lines = _lines(spark, tables_dir)
    return (lines.groupBy("region", F.year("order_date").alias("order_year"),
                          F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("profit").cast("double").alias("total_profit")))


def line_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per category and their truncated percentage of all lines."""
    lines = _lines(spark, tables_dir)
    counts = count_by(lines, "category", "n_lines")
    # The total is the table's row count, which Parquet answers from file metadata.
    return share_of_total(counts, "n_lines", "share_pct", total=lines.agg(F.count(F.lit(1))).scalar())


def shipping_delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean of whole days from order to shipment per ship mode."""
    lines = _lines(spark, tables_dir)
    delay = days_between("order_date", "ship_date")
    return (lines.groupBy("ship_mode")
            .agg(F.count(delay).alias("n_lines"), F.sum(delay).alias("_sum"))
            .select("ship_mode", "n_lines", truncated_quotient("_sum", "n_lines").alias("avg_delay_days")))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line. Copies of a line are identical, so equal rows are merged by hash,
    first within each task."""
    return lines.distinct()


def dedup_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with re-delivered copies removed."""
    return dedup_lines(_lines(spark, tables_dir))


def profit_by_customer_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and distinct line count per customer, each row_id counted once.

    Deduplication shuffles by row_id (evenly spread), and the customer grouping then
    aggregates partially, so a dominant customer does not concentrate the dedup work.
    """
    distinct_lines = dedup_lines(_lines(spark, tables_dir).select("row_id", "customer_id", "profit"))
    return (distinct_lines.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("profit").cast("double").alias("total_profit")))


def profit_report_lines(lines: DataFrame) -> DataFrame:
    """``customer_id<TAB>total`` with the exact total written as plain decimal text with four
    fraction digits (for example ``-3.4770``); nulls are written as empty text."""
    totals = lines.groupBy("customer_id").agg(F.sum("profit").cast("decimal(38,4)").alias("_exact"))
    return totals.select(F.concat(F.coalesce(F.col("customer_id"), F.lit("")), F.lit("\t"),
                                  F.coalesce(F.col("_exact").cast("string"), F.lit(""))).alias("line"))


def profit_report_files(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                        prefix: str = "profit_by_customer-") -> DataFrame:
    """Write customer profit totals as tab-separated lines into a new folder named by
    ``prefix`` and the epoch second, then return the lines read back from that folder."""
    from martspark.session import scratch_dir
    root = out_root or scratch_dir(spark, "reports")
    folder = write_lines(profit_report_lines(_lines(spark, tables_dir)), root, prefix)
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


PROFIT_REPORT_FILES_SQL = """
SELECT coalesce(customer_id, '') || chr(9) || coalesce(CAST(sum(profit) AS VARCHAR), '') AS line
FROM retail_lines GROUP BY customer_id
"""

PROFIT_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM retail_lines GROUP BY customer_id
"""

PROFIT_BY_STATE_DATE_SQL = """
SELECT state, order_date, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM retail_lines GROUP BY state, order_date
"""

PROFIT_BY_CATEGORY_DATE_SQL = """
SELECT category, order_date, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM retail_lines GROUP BY category, order_date
"""

ORDER_LINE_SUMMARY_SQL = """
SELECT order_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM retail_lines GROUP BY order_id
"""

PROFIT_BY_REGION_MONTH_SQL = """
SELECT region, CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       count(*) AS n_lines, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM retail_lines GROUP BY ALL
"""

LINE_SHARE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS n_lines,
       CAST(count(*) * 100 // (SELECT count(*) FROM retail_lines) AS BIGINT) AS share_pct
FROM retail_lines GROUP BY category
"""

SHIPPING_DELAY_BY_MODE_SQL = """
SELECT ship_mode, count(d) AS n_lines,
       CAST(CASE WHEN count(d) > 0 THEN sum(d) // count(d) END AS BIGINT) AS avg_delay_days
FROM (SELECT ship_mode, abs(date_diff('day', order_date, ship_date)) AS d FROM retail_lines) t
GROUP BY ship_mode
"""

TOP_CUSTOMERS_BY_PROFIT_SQL = """
SELECT customer_id, CAST(total AS DOUBLE) AS total_profit,
       CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INT) AS rank
FROM (SELECT customer_id, sum(profit) AS total FROM retail_lines
      WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(profit) IS NOT NULL) t
ORDER BY total DESC, customer_id LIMIT 10
"""

DEDUP_RETAIL_LINES_SQL = """
SELECT DISTINCT * FROM retail_lines
"""

PROFIT_BY_CUSTOMER_DEDUPED_SQL = """
SELECT customer_id, count(*) AS n_lines, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM (SELECT DISTINCT * FROM retail_lines) t GROUP BY customer_id
"""

PROFIT_BY_CUSTOMER_ORDERED_SQL = """
SELECT customer_id, CAST(sum(profit) AS DOUBLE) AS total_profit,
       row_number() OVER (ORDER BY customer_id NULLS FIRST) AS position
FROM retail_lines GROUP BY customer_id
"""


def approx_distinct_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null customers per state (HyperLogLog++, well within 5%)."""
    from martspark.operators.sketches import approx_distinct
    lines = _lines(spark, tables_dir)
    return (lines.groupBy("state")
            .agg(approx_distinct("customer_id").cast("double").alias("approx_customers")))
