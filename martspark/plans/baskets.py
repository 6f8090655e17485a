"""What customers buy together, and what they are likely to buy next (``retail_lines``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.functions.expressions import integer_ratio
from martspark.operators.joins import sized_broadcast
from martspark.operators.ordering import normalize_k
from martspark.session import scratch_dir
from martspark.sources.reports import write_table
from martspark.sources.tables import read_table

#: Products of an order that one task pairs at a time; larger orders are divided into blocks of about this size.
BLOCK_PRODUCTS = 64
#: How many purchases the average customer's taste may count for, beside a customer's own purchases.
PRIOR_PURCHASES = [3, 10, 30, 100, 300, 1000, 3000]


def pairs_within(items: DataFrame, group: str, item: str, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair (``a`` < ``b``) of different items of each group, once per group.

    ``items`` holds each (group, item) once. A group of more than ``block`` items is divided by a hash of the item,
    and each pair of its blocks is a piece of work of its own, so a very large group is spread over many tasks.
    """
    large = (items.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks")).where("_blocks > 1"))
    large = sized_broadcast(large)
    dealt = items.join(large, group, "left").select(
        group, F.col(item).alias("item"), F.coalesce("_blocks", F.lit(1)).alias("_blocks"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("item"), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = dealt.select(group, "own", "item", other.alias("other"))
    both = dealt.groupBy(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.sort_array(F.collect_list(F.struct("item", "own"))).alias("members"))

    def partners(member: Column, at: Column) -> Column:
        later = F.slice("members", at + 2, F.size("members"))
        # Two items of one block meet in the piece that has only this block.
        new = F.filter(later, lambda x: (F.col("low") == F.col("high")) | (x["own"] != member["own"]))
        return F.transform(new, lambda x: F.struct(member["item"].alias("a"), x["item"].alias("b")))

    return both.select(group, F.inline(F.flatten(F.transform("members", partners))))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that at least one order contains together: in how many orders, and how many times as often
    as if the products were bought independently (``lift``)."""
    items = read_table(spark, tables_dir, "retail_lines").select("order_id", "product_id").distinct()
    together = pairs_within(items, "order_id", "product_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders"))
    n_orders = items.agg(F.count_distinct("order_id")).scalar()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    of_a, of_b = (sized_broadcast(per_product.select(F.col("product_id").alias(c), F.col("n").alias(f"n_{c}"))) for c in "ab")
    lift = F.col("n_orders").cast("double") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return together.join(of_a, "a").join(of_b, "b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "n_orders", lift.alias("lift"))


def purchases_of(lines: DataFrame) -> DataFrame:
    """Each product once per order that has it: customer_id, order_id, order_date, product_id, category.

    A customer's purchases lie together, those of a very large customer in several parts between orders. Totals per
    customer of the stored rows then move little more than one row per customer.
    """
    return (lines.select("customer_id", "order_id", "product_id", "order_date", "category")
            .repartitionByRange("customer_id", "order_id").groupBy("customer_id", "order_id", "product_id")
            .agg(F.max("order_date").alias("order_date"), F.max("category").alias("category"))
            .withColumn("order_date", F.max("order_date").over(Window.partitionBy("customer_id", "order_id"))))


def latest_orders(purchases: DataFrame, n: int) -> DataFrame:
    """The purchases of each customer's ``n`` latest orders; ``age`` is 1 for the latest. Of several on one day the
    greatest order_id is the latest."""
    latest_first = Window.partitionBy("customer_id").orderBy(F.desc("order_date"), F.desc("order_id"))
    return purchases.withColumn("age", F.dense_rank().over(latest_first)).where(F.col("age") <= n)


def bought_products(purchases: DataFrame, hidden: DataFrame | None = None) -> DataFrame:
    """How many orders of each customer have each product: customer_id, product_id, category, n. The ``hidden``
    ones of the purchases don't count; a product that only they have is there with n = 0."""
    counted = purchases.select("customer_id", "product_id", "category", F.lit(1).alias("n"))
    if hidden is not None:
        counted = counted.unionByName(hidden.select("customer_id", "product_id", "category", F.lit(-1).alias("n")))
    return (counted.groupBy("customer_id", "product_id").agg(F.max("category").alias("category"), F.sum("n").alias("n"))
            .repartition("customer_id"))


class NextPurchases:
    """Learns which products a customer is likely to buy next, from what was bought (see :func:`bought_products`).

    The chance of a product is that of its category for this customer, times the product's share of what everyone
    buys in that category. A customer's own purchases tell which categories are preferred; how far they are to be
    trusted against the average customer's taste is learned too, by predicting each customer's latest order from
    the earlier ones.

    ``bought`` and ``latest``, the purchases among them that are of each customer's latest order, should be stored
    tables, as they are read several times.
    """

    def __init__(self, bought: DataFrame, latest: DataFrame):
        self.bought = bought.where("n > 0")
        self.products = (self.bought.groupBy("product_id").agg(F.max("category").alias("category"), F.sum("n").alias("n"))
                         .withColumn("place", F.row_number().over(
                             Window.partitionBy("category").orderBy(F.desc("n"), "product_id"))))
        self.own = self.bought.groupBy("customer_id", "category").agg(F.sum("n").alias("own"))
        self.every = self.bought.groupBy("customer_id").agg(F.sum("n").alias("every"))
        self.prior = self._trusted_prior(latest)

    @staticmethod
    def _shares(counts: DataFrame) -> DataFrame:
        """Each category's share of all purchases, from counts ``n``."""
        counts = counts.groupBy("category").agg(F.sum("n").alias("_n"))
        return counts.select("category", (F.col("_n") / counts.agg(F.sum("_n")).scalar()).alias("share"))

    def _trusted_prior(self, latest: DataFrame) -> int:
        """The number of average purchases with which the latest orders' categories are predicted best."""
        times = latest.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("times"))
        size = latest.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size"))
        earlier = self.bought.select("category", "n").unionByName(latest.select("category", F.lit(-1).cast("long").alias("n")))
        seen = (times.join(self.own, ["customer_id", "category"]).join(self.every, "customer_id").join(size, "customer_id")
                .where(F.col("every") > F.col("size")).join(F.broadcast(self._shares(earlier)), "category"))
        own, every = F.col("own") - F.col("times"), F.col("every") - F.col("size")
        # One customer's order counts as one observation, however large it is.
        fit = [F.avg(F.log((own + p * F.col("share")) / (every + p))).alias(str(p)) for p in PRIOR_PURCHASES]
        found = seen.where("share > 0").agg(*fit).first()
        return max(PRIOR_PURCHASES, key=lambda p: (found[str(p)] if found[str(p)] is not None else 0.0, p))

    def offers(self, customers: DataFrame, k: int) -> DataFrame:
        """Products that each of the ``customers`` (customer_id) has not bought yet, the ``k`` likeliest of each category
        or all that remain: customer_id, product_id, score, and average_score for someone of average taste.

        Within a category the order of products is the same for everyone. So a customer's best k new products are
        among the first k of each category that the customer has not bought.
        """
        categories = self._shares(self.products)
        known = (self.bought.select("customer_id", "product_id")
                 .join(sized_broadcast(self.products.select("product_id", "category", "place")), "product_id")
                 .groupBy("customer_id", "category").agg(F.collect_set("place").alias("known")))
        taste = customers.select("customer_id").withColumn(
            "category", F.explode(categories.agg(F.sort_array(F.collect_set("category"))).scalar()))
        taste = (taste.join(known, ["customer_id", "category"], "left").join(self.own, ["customer_id", "category"], "left")
                 .join(self.every, "customer_id", "left").join(F.broadcast(categories), "category").na.fill(0, ["own", "every"]))
        chance = (F.col("own") + self.prior * F.col("share")) / (F.col("every") + self.prior)
        known = F.coalesce("known", F.array().cast("array<int>"))
        places = F.slice(F.array_except(F.sequence(F.lit(1), F.size(known) + k), known), 1, k)
        # From here on each customer's rows stay together.
        wanted = taste.select("customer_id", "category", "share", chance.alias("chance"), places.alias("places")) \
            .repartition("customer_id").select("customer_id", "category", "share", "chance", F.explode("places").alias("place"))
        sold = self.products.groupBy("category").agg(F.sum("n").alias("sold"))
        products = self.products.join(F.broadcast(sold), "category").select(
            "category", "place", "product_id", (F.col("n") / F.col("sold")).alias("part"))
        return wanted.join(sized_broadcast(products, size_source=self.products), ["category", "place"]).select(
            "customer_id", "product_id", (F.col("chance") * F.col("part")).alias("score"),
            (F.col("share") * F.col("part")).alias("average_score"))

    def recommend(self, customers: DataFrame, k: int) -> DataFrame:
        """The ``k`` likeliest products that each of the ``customers`` (customer_id) has not bought yet, or all that
        remain: customer_id, product_id, rank, score."""
        return (self.offers(customers, k).withColumn("rank", best_first("score")).where(F.col("rank") <= k)
                .select("customer_id", "product_id", "rank", "score"))


def best_first(score: str) -> Column:
    """A product's rank among those offered to the customer, by ``score``."""
    return F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc(score), "product_id"))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_table(df, f"{folder}/{name}"))


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each customer the ``k`` products not bought yet that are likeliest to be bought next, best first."""
    folder = scratch_dir(spark, "purchases")
    purchases = _stored(purchases_of(read_table(spark, tables_dir, "retail_lines")), folder, "purchases")
    latest = _stored(latest_orders(purchases, 1), folder, "latest")
    bought = _stored(bought_products(purchases), folder, "bought")
    return NextPurchases(bought, latest).recommend(bought.select("customer_id").distinct(), normalize_k(k))


def recommendation_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How good :func:`product_recommendations` is on each customer's latest order, hidden from learning.

    One row: the customers who bought something new in it, the share of them with such a product among their ``k``
    recommendations, and that share when everyone is offered the most bought products that they don't have.
    """
    k = normalize_k(k)
    folder = scratch_dir(spark, "purchases")
    purchases = _stored(purchases_of(read_table(spark, tables_dir, "retail_lines")), folder, "purchases")
    latest = _stored(latest_orders(purchases, 2), folder, "latest")
    bought = _stored(bought_products(purchases, hidden=latest.where("age = 1")), folder, "bought")
    new = bought.where("n = 0").groupBy("customer_id").agg(F.collect_set("product_id").alias("new"))
    offers = NextPurchases(bought, latest.where("age = 2")).offers(new, k)
    ranked = offers.select("customer_id", "product_id", best_first("score").alias("recommended_share"),
                           best_first("average_score").alias("most_bought_share"))
    shares = ["recommended_share", "most_bought_share"]
    is_new = F.array_contains("new", F.col("product_id"))
    hits = ranked.where(F.least(*shares) <= k).join(new, "customer_id").groupBy("customer_id").agg(*(
        F.max(F.when(is_new & (F.col(name) <= k), 1.0).otherwise(0.0)).alias(name) for name in shares))
    return new.select("customer_id").join(hits, "customer_id", "left").agg(F.count(F.lit(1)).alias("n_customers"), *(
        F.avg(F.coalesce(name, F.lit(0.0))).alias(name) for name in shares)).where("n_customers > 0")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers won in each month, how many order in each later month, up to the table's last one.

    A customer is won in the month of the earliest order. ``months_later`` is 0 for that month.
    """
    lines = read_table(spark, tables_dir, "retail_lines")
    months = lines.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    # A customer has one entry per calendar month at most.
    customers = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = (customers.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", later)
              .agg(F.count(F.lit(1)).alias("n_active")))
    last = months.agg(F.max("month")).scalar()
    cohorts = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_customers")).withColumn("_last", last).select(
        "cohort_month", "n_customers",
        F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort_month").cast("int"))).alias("months_later"))
    return (cohorts.join(active, ["cohort_month", "months_later"], "left").na.fill(0, ["n_active"])
            .select("cohort_month", "months_later", "n_customers", "n_active",
                    integer_ratio("n_active", "n_customers", 100).alias("retained_pct")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM retail_lines),
per_product AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders,
       n_orders * CAST((SELECT count(DISTINCT order_id) FROM items) AS DOUBLE) / (a.n * CAST(b.n AS DOUBLE)) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b
"""

CUSTOMER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM retail_lines),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS n_customers FROM cohorts GROUP BY cohort_month),
spans AS (
  SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM months), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes),
active AS (SELECT cohort_month, m, count(*) AS n FROM months JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_later, n_customers, coalesce(n, 0) AS n_active,
       CAST(coalesce(n, 0) * 100 // n_customers AS BIGINT) AS retained_pct
FROM spans LEFT JOIN active USING (cohort_month, m)
"""
