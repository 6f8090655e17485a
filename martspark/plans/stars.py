"""Reports across both energy stars: bought energy against used energy, and the keys that link facts to dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.operators.joins import lookup_join
from martspark.plans.consumption import calendar_dates, upsert_meter_readings
from martspark.plans.purchasing import with_contract_dates
from martspark.sources.tables import read_table

_BALANCE = ["purchased_volume", "purchase_cost", "total_consumption", "total_billed"]

#: Fact table, its key column, and the dimension with that dimension's key column.
LINKS = [
    ("meter_readings", "config_id", "meter_configs", "config_id"),
    ("meter_readings", "client_id", "energy_clients", "client_id"),
    ("meter_readings", "date_id", "snapshot_days", "date_id"),
    ("meter_readings", "contract_id", "supply_contracts", "contract_id"),
    ("purchase_contracts", "producer_id", "producers", "producer_id"),
    ("purchase_contracts", "distributor_id", "distributors", "distributor_id"),
    ("purchase_contracts", "start_date_id", "purchase_days", "date_id"),
    ("purchase_contracts", "end_date_id", "purchase_days", "date_id"),
    ("purchase_contracts", "contract_id", "purchase_contract_details", "contract_id"),
]
#: Dimensions that hold several different rows for one key by design.
SEVERAL_ROWS = ("supply_contracts",)


def spread_by_month(spans: DataFrame, first: str, last: str, values: list[str]) -> DataFrame:
    """Spread each row's ``values`` evenly over its days from ``first`` to ``last``, both included, and add them up
    by ``month`` (its first day). Months without any such day give no row.

    A span changes the total per day twice: on its first day and on the day after its last. So the spans are
    reduced to one row per day on which something changes, however many or long they are. The running total over
    those days is exact to 16 decimals, as sums of doubles would leave traces of spans that have ended.
    """
    days = F.datediff(last, first) + 1
    shares = [(F.coalesce(F.col(v), F.lit(0)).cast("decimal(28,2)") / days).cast("decimal(38,16)") for v in values]

    def change(sign: int) -> Column:
        day = F.col(first) if sign > 0 else F.date_add(last, 1)
        return F.struct(day.alias("day"), F.lit(sign).alias("open"),
                        *((s if sign > 0 else -s).alias(v) for s, v in zip(shares, values)))

    changes = (spans.select(F.inline(F.array(change(1), change(-1)))).groupBy("day")
               .agg(F.sum("open").alias("open"), *(F.sum(v).cast("decimal(38,16)").alias(v) for v in values)))
    # One row per calendar day at most, so this fits into one task.
    until_now = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("day", F.date_sub(F.lead("day").over(Window.orderBy("day")), 1).alias("until"),
                             F.sum("open").over(until_now).alias("open"), *(F.sum(v).over(until_now).alias(v) for v in values))
    months = running.where("open > 0").withColumn(
        "month", F.explode(F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))))
    in_month = F.datediff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1
    return months.groupBy("month").agg(*(F.sum(F.col(v).cast("double") * in_month).alias(v) for v in values))


def energy_balance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month, the energy bought and its cost beside what clients used and were billed.

    Each purchase contract is spread evenly over its days. Contracts and readings with an unknown day are left
    out; repeated contract rows count once, and corrected readings replace earlier ones.
    """
    contracts = read_table(spark, tables_dir, "purchase_contracts").select(
        "contract_id", "start_date_id", "end_date_id", "planned_volume", "contract_amount").distinct()
    dated = with_contract_dates(contracts, read_table(spark, tables_dir, "purchase_days")).select(
        F.least("start_date", "end_date").alias("first"), F.greatest("start_date", "end_date").alias("last"),
        F.col("planned_volume").alias("purchased_volume"), F.col("contract_amount").alias("purchase_cost"))
    bought = spread_by_month(dated.where("first is not null and last is not null"), "first", "last",
                             ["purchased_volume", "purchase_cost"])
    per_day = upsert_meter_readings(spark, tables_dir).groupBy("date_id").agg(
        F.sum("consumption").alias("total_consumption"), F.sum("billed_amount").alias("total_billed"))
    days = calendar_dates(read_table(spark, tables_dir, "snapshot_days")).where("calendar_date is not null")
    used = lookup_join(per_day, days, "date_id", "date_id", ["calendar_date"]).select(
        F.trunc("calendar_date", "month").alias("month"), "total_consumption", "total_billed")
    types = ["double", "double", "bigint", "decimal(28,2)"]
    return (bought.unionByName(used, allowMissingColumns=True).groupBy("month")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in zip(_BALANCE, types)))
            .select(F.year("month").alias("year"), F.month("month").alias("month"), *_BALANCE))


def _by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link and id: the fact rows that have it, whether the dimension has it, and whether its rows differ there.

    All keys of a fact are counted in one pass over it, and facts and dimensions meet in one grouping.
    """
    parts = []
    for fact in dict.fromkeys(link[0] for link in LINKS):
        ids = F.array(*(F.struct(F.lit(column).alias("column_name"), F.col(column).alias("id"))
                        for name, column, _, _ in LINKS if name == fact))
        parts.append(read_table(spark, tables_dir, fact).select(F.lit(fact).alias("table_name"), F.inline(ids))
                     .groupBy("table_name", "column_name", "id").agg(F.count(F.lit(1)).alias("n_rows"))
                     .withColumns({"known": F.lit(False), "differs": F.lit(False)}))
    for fact, column, dimension, key in LINKS:
        rows = read_table(spark, tables_dir, dimension)
        whole = F.struct(*rows.columns)
        parts.append(rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg((F.min(whole) != F.max(whole)).alias("differs"))
                     .select(F.lit(fact).alias("table_name"), F.lit(column).alias("column_name"), "id",
                             F.lit(0).cast("bigint").alias("n_rows"), F.lit(True).alias("known"), "differs"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("table_name", "column_name", "id").agg(
        F.sum("n_rows").alias("n_rows"), F.max("known").alias("known"), F.max("differs").alias("differs"))


_UNMATCHED = "id is not null and not known"


def star_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key column of the facts: rows, null ids, rows and distinct ids without a dimension row, and ids for which
    the dimension has differing rows (null where several rows per id are meant to be there)."""
    by_design = [(fact, column) for fact, column, dimension, _ in LINKS if dimension in SEVERAL_ROWS]
    meant = F.struct("table_name", "column_name").isin([F.struct(F.lit(t), F.lit(c)) for t, c in by_design])
    none = spark.createDataFrame([link[:2] for link in LINKS], "table_name string, column_name string").select(
        "*", F.lit(None).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("n_rows"),
        F.lit(False).alias("known"), F.lit(False).alias("differs"))

    def total(condition: Column, value="n_rows") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)), F.lit(0))

    counts = _by_id(spark, tables_dir).unionByName(none).groupBy("table_name", "column_name").agg(
        F.sum("n_rows").alias("n_rows"), total(F.col("id").isNull()).alias("n_null"), total(F.expr(_UNMATCHED)).alias("n_unmatched"),
        total(F.expr(_UNMATCHED), F.lit(1)).cast("bigint").alias("n_unmatched_ids"),
        total(F.col("differs"), F.lit(1)).cast("bigint").alias("n_ambiguous_ids"))
    return counts.withColumn("n_ambiguous_ids", F.when(~meant, F.col("n_ambiguous_ids")))


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids behind ``n_unmatched_ids`` of :func:`star_key_audit`, for repair, with the fact rows that have them."""
    return _by_id(spark, tables_dir).where(_UNMATCHED).select("table_name", "column_name", "id", "n_rows")


ENERGY_BALANCE_BY_MONTH_SQL = """
WITH days AS (SELECT date_id, make_date(year, month, day) AS dt FROM purchase_days),
spans AS (
  SELECT planned_volume, contract_amount, least(s.dt, e.dt) AS a, greatest(s.dt, e.dt) AS b
  FROM (SELECT DISTINCT * FROM purchase_contracts) c
  JOIN days s ON c.start_date_id = s.date_id JOIN days e ON c.end_date_id = e.date_id),
contract_days AS (
  SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS dt,
         planned_volume / (b - a + 1) AS v, CAST(contract_amount AS DOUBLE) / (b - a + 1) AS c FROM spans),
bought AS (SELECT date_trunc('month', dt) AS m, sum(v) AS v, sum(c) AS c FROM contract_days GROUP BY 1),
readings AS (
  SELECT * FROM meter_readings QUALIFY row_number() OVER (PARTITION BY contract_id, config_id, date_id
    ORDER BY received_at DESC, consumption DESC NULLS LAST, billed_amount DESC NULLS LAST, cumulative_consumption DESC,
             days_to_contract_end DESC, client_id DESC NULLS LAST) = 1),
used AS (
  SELECT date_trunc('month', make_date(year, month, day)) AS m, sum(consumption) AS n, sum(billed_amount) AS b
  FROM readings JOIN snapshot_days USING (date_id) GROUP BY 1)
SELECT CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, coalesce(v, 0) AS purchased_volume,
       coalesce(c, 0) AS purchase_cost, CAST(coalesce(n, 0) AS BIGINT) AS total_consumption,
       CAST(coalesce(b, 0) AS DECIMAL(28,2)) AS total_billed
FROM bought FULL JOIN used USING (m)
"""

STAR_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{fact}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
  count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {dimension})) AS n_unmatched,
  count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {dimension})) AS n_unmatched_ids,
  {"NULL" if dimension in SEVERAL_ROWS else f'''(SELECT count(*) FROM (
    SELECT {key} FROM (SELECT DISTINCT * FROM {dimension}) GROUP BY 1 HAVING count(*) > 1))'''} AS n_ambiguous_ids
FROM {fact}""" for fact, column, dimension, key in LINKS)
