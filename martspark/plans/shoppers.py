"""Customer and order reports (``shoppers``, ``shopper_orders``).

A customer key may be delivered twice with another name; reports that need a name use one
row per key (the greatest name in binary order), so a duplicate never multiplies orders.
Order counts per customer are skewed, so order-side work is aggregated per customer key
before it meets the customer table whenever the report allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.expressions import format_fields, prefix_before
from martspark.functions.text import contains_text
from martspark.operators.joins import lookup_join, semi_join
from martspark.operators.ordering import top_k, with_position
from martspark.sources.tables import read_table


def _shoppers(spark, tables_dir):
    return read_table(spark, tables_dir, "shoppers")


def _orders(spark, tables_dir):
    return read_table(spark, tables_dir, "shopper_orders")


def shopper_names(shoppers: DataFrame) -> DataFrame:
    """One name per customer key: the greatest ``c_name`` in binary order."""
    return shoppers.groupBy("c_custkey").agg(F.max("c_name").alias("c_name"))


def comments_with_names(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    joined = lookup_join(orders.select("o_custkey", "o_comment"), shopper_names(shoppers),
                         "o_custkey", "c_custkey", ["c_name"], size_source=shoppers)
    return joined.select(F.col("c_name").alias("customer_name"),
                         F.col("o_comment").alias("order_comment"))


def customer_order_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's comment beside its customer's name; orders without a known customer vanish."""
    return comments_with_names(_shoppers(spark, tables_dir), _orders(spark, tables_dir))


def customer_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer/comment pairs as ``| name | comment |`` lines (null comment as empty text)."""
    pairs = customer_order_comments(spark, tables_dir)
    return pairs.select(format_fields("| %s | %s |", "customer_name", "order_comment").alias("line"))


def _orders_per_key(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    per_key = (orders.where(F.col("o_custkey").isNotNull()).groupBy("o_custkey")
               .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("o_totalprice").alias("total_price")))
    known = semi_join(per_key, shoppers.select("c_custkey").distinct(), "o_custkey", "c_custkey",
                      size_source=shoppers)
    return known.withColumnRenamed("o_custkey", "c_custkey")


def orders_per_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and exact total price per customer key that has orders."""
    return _orders_per_key(_shoppers(spark, tables_dir), _orders(spark, tables_dir)) \
        .select("c_custkey", "n_orders", "total_price")


def top_shoppers_by_orders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most orders; ties to the smaller key."""
    counts = _orders_per_key(_shoppers(spark, tables_dir), _orders(spark, tables_dir))
    return top_k(counts.select("c_custkey", "n_orders"),
                 [F.col("n_orders").desc(), F.col("c_custkey").asc()], k)


def shoppers_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row numbered by name (binary order), then key, then balance."""
    return with_position(_shoppers(spark, tables_dir),
                         [F.col("c_name").asc_nulls_first(), F.col("c_custkey").asc_nulls_first(),
                          F.col("c_acctbal").asc_nulls_first()])


def orders_by_priority_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count per priority level, the priority's text before its first hyphen."""
    orders = _orders(spark, tables_dir)
    return (orders.groupBy(prefix_before("o_orderpriority", "-").alias("priority_level"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def order_comments_mentioning(spark: SparkSession, tables_dir: str, needle: str = "Cust") -> DataFrame:
    """Orders whose comment contains ``needle`` (case-sensitive)."""
    orders = _orders(spark, tables_dir)
    return orders.where(contains_text("o_comment", needle)).select("o_orderkey", "o_custkey", "o_comment")


CUSTOMER_ORDER_COMMENTS_SQL = """
SELECT s.c_name AS customer_name, o.o_comment AS order_comment
FROM shopper_orders o JOIN (SELECT c_custkey, max(c_name) AS c_name FROM shoppers GROUP BY c_custkey) s
  ON o.o_custkey = s.c_custkey
"""

CUSTOMER_ORDER_REPORT_SQL = """
SELECT '| ' || s.c_name || ' | ' || coalesce(o.o_comment, '') || ' |' AS line
FROM shopper_orders o JOIN (SELECT c_custkey, max(c_name) AS c_name FROM shoppers GROUP BY c_custkey) s
  ON o.o_custkey = s.c_custkey
"""

ORDERS_PER_SHOPPER_SQL = """
SELECT o_custkey AS c_custkey, count(*) AS n_orders, sum(o_totalprice) AS total_price
FROM shopper_orders WHERE o_custkey IN (SELECT c_custkey FROM shoppers)
GROUP BY o_custkey
"""

TOP_SHOPPERS_BY_ORDERS_SQL = """
SELECT c_custkey, n_orders, CAST(row_number() OVER (ORDER BY n_orders DESC, c_custkey) AS INT) AS rank
FROM (SELECT o_custkey AS c_custkey, count(*) AS n_orders FROM shopper_orders
      WHERE o_custkey IN (SELECT c_custkey FROM shoppers) GROUP BY o_custkey) t
ORDER BY n_orders DESC, c_custkey LIMIT 10
"""

SHOPPERS_BY_NAME_SQL = """
SELECT *, row_number() OVER (ORDER BY c_name, c_custkey, c_acctbal) AS position FROM shoppers
"""

ORDERS_BY_PRIORITY_LEVEL_SQL = """
SELECT split_part(o_orderpriority, '-', 1) AS priority_level, count(*) AS n_orders
FROM shopper_orders GROUP BY 1
"""

ORDER_COMMENTS_MENTIONING_SQL = """
SELECT o_orderkey, o_custkey, o_comment FROM shopper_orders WHERE contains(o_comment, 'Cust')
"""
