"""Energy purchasing reports over the transaction star.

Fact ``purchase_contracts``; dimensions ``producers`` (type) and ``purchase_days`` (calendar,
joined twice: as start day and as end day). Producers are strongly skewed, so producer-side
groupings aggregate the fact per producer_id before looking up the producer's type.
Everything runs as one plan; no intermediate files are staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.expressions import date_from_parts, days_between, truncated_quotient, year_of
from martspark.operators.aggregates import share_of_total
from martspark.operators.joins import lookup_join, one_per_key, role_join
from martspark.operators.ordering import top_k
from martspark.operators.sets import tagged_union
from martspark.sources.tables import read_table


def _contracts(spark, tables_dir):
    return read_table(spark, tables_dir, "purchase_contracts")


def producer_types(producers: DataFrame) -> DataFrame:
    """One type per producer_id: the greatest producer_type (null only if all are null)."""
    return producers.groupBy("producer_id").agg(F.max("producer_type").alias("producer_type"))


def _join_type(fact: DataFrame, spark, tables_dir) -> DataFrame:
    """Look up each row's producer type by producer_id (one type per producer)."""
    producers = read_table(spark, tables_dir, "producers")
    return lookup_join(fact, producer_types(producers), "producer_id", "producer_id",
                       ["producer_type"], size_source=producers)


def dated(days: DataFrame) -> DataFrame:
    return days.select("date_id", date_from_parts("year", "month", "day").alias("calendar_date"))


def with_contract_dates(contracts: DataFrame, days: DataFrame) -> DataFrame:
    """Contracts whose start and end day both exist, with both dates resolved."""
    joined = role_join(contracts, dated(days), "date_id",
                       {"start_": "start_date_id", "end_": "end_date_id"}, ["calendar_date"])
    return (joined.withColumnRenamed("start_calendar_date", "start_date")
                  .withColumnRenamed("end_calendar_date", "end_date"))


def contracts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts signed per calendar year, with a null year for unsigned rows."""
    return (_contracts(spark, tables_dir).groupBy(year_of("signed_on").alias("signed_year"))
            .agg(F.count(F.lit(1)).alias("n_contracts")))


def avg_duration_by_producer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean absolute contract length in days per producer type (one plan: producer,
    start-day and end-day lookups, then one aggregate)."""
    contracts = _contracts(spark, tables_dir).select("producer_id", "start_date_id", "end_date_id")
    days = read_table(spark, tables_dir, "purchase_days")
    spans = with_contract_dates(contracts, days)
    spans = spans.select("producer_id", days_between("start_date", "end_date").alias("_days"))
    per_producer = spans.groupBy("producer_id").agg(F.sum("_days").alias("_s"),
                                                    F.count(F.lit(1)).alias("_c"))
    joined = _join_type(per_producer, spark, tables_dir)
    return (joined.groupBy("producer_type").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
            .select("producer_type", truncated_quotient("_s", "_c").alias("avg_days")))


def contract_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract with its resolved start and end dates and its length in days."""
    contracts = _contracts(spark, tables_dir)
    spans = with_contract_dates(contracts.select("contract_id", "producer_id", "start_date_id",
                                                 "end_date_id"),
                                read_table(spark, tables_dir, "purchase_days"))
    return spans.select("contract_id", "producer_id", "start_date", "end_date",
                        days_between("start_date", "end_date").alias("days"))


def purchase_volume_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract count, planned volume and contract value per (producer type, signing year)."""
    contracts = _contracts(spark, tables_dir)
    per_key = (contracts.groupBy("producer_id", F.year("signed_on").alias("signed_year"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("planned_volume").alias("_v"),
                    F.sum("contract_amount").alias("_a")))
    joined = _join_type(per_key, spark, tables_dir)
    return (joined.groupBy("producer_type", "signed_year")
            .agg(F.sum("_n").alias("n_contracts"), F.sum("_v").cast("bigint").alias("total_volume"),
                 F.sum("_a").cast("decimal(28,2)").alias("total_amount")))


def top_producers_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k producer ids with the greatest planned volume; ties to the smaller id."""
    per_producer = (_contracts(spark, tables_dir).groupBy("producer_id")
                    .agg(F.count(F.lit(1)).alias("n_contracts"),
                         F.sum("planned_volume").cast("bigint").alias("total_volume")))
    return top_k(per_producer, [F.col("total_volume").desc(), F.col("producer_id").asc()], k)


def active_contract_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer type and calendar month, the purchase contracts active in that month
    (from the month of the earlier of start and end date to the month of the later) and their
    planned volume. Each contract row yields one row per active month, so the work grows with
    contracts times their length, never with pairs of contracts."""
    contracts = _contracts(spark, tables_dir).select("producer_id", "start_date_id", "end_date_id",
                                                     "planned_volume")
    spans = with_contract_dates(contracts, read_table(spark, tables_dir, "purchase_days"))
    first = F.trunc(F.least("start_date", "end_date"), "month")
    last = F.trunc(F.greatest("start_date", "end_date"), "month")
    months = spans.select("producer_id", "planned_volume",
                          F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    per_producer = (months.groupBy("producer_id", "month")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("planned_volume").alias("_v")))
    joined = _join_type(per_producer, spark, tables_dir)
    return (joined.groupBy("producer_type", "month")
            .agg(F.sum("_n").alias("n_active"), F.sum("_v").cast("bigint").alias("active_volume")))


def tagged_calendars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both calendar dimensions concatenated, each row labelled with its source."""
    both = tagged_union({"snapshot": read_table(spark, tables_dir, "snapshot_days"),
                         "purchase": read_table(spark, tables_dir, "purchase_days")})
    return both.withColumn("calendar_date", date_from_parts("year", "month", "day"))


def contract_share_by_producer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts per producer type and their truncated share of all contracts with a producer."""
    per_producer = (_contracts(spark, tables_dir).groupBy("producer_id")
                    .agg(F.count(F.lit(1)).alias("_n")))
    joined = _join_type(per_producer, spark, tables_dir)
    counts = joined.groupBy("producer_type").agg(F.sum("_n").alias("n_contracts"))
    return share_of_total(counts, "n_contracts", "share_pct")


def distributor_commitments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What active purchase contracts commit per distributor, firm and flexible, beside its capacity.

    Repeated rows count once; contracts without details are not active. Distributors without active contracts
    have counts of 0, ids that only contracts know have null attributes. Of several rows for a distributor the
    one with the greatest type, then name, region and capacity counts.
    """
    contracts = _contracts(spark, tables_dir).select("contract_id", "distributor_id", "planned_volume",
                                                     "contract_amount").distinct()
    active = (read_table(spark, tables_dir, "purchase_contract_details").where("active = 1")
              .select("contract_id", (F.coalesce("flexible", F.lit(0)) == 1).alias("_flexible")).distinct())
    volume = F.coalesce("planned_volume", F.lit(0))
    totals = (contracts.join(active, "contract_id").groupBy("distributor_id")
              .agg(F.count(F.lit(1)).alias("n_contracts"),
                   F.sum(F.when(F.col("_flexible"), F.lit(0)).otherwise(volume)).alias("firm_volume"),
                   F.sum(F.when(F.col("_flexible"), volume).otherwise(0)).alias("flexible_volume"),
                   F.sum("contract_amount").cast("decimal(28,2)").alias("total_amount")))
    known = one_per_key(read_table(spark, tables_dir, "distributors"), "distributor_id",
                        ["distributor_type", "name", "region_name", "capacity"])
    return known.join(totals, "distributor_id", "full").select(
        "distributor_id", "name", "distributor_type", "region_name", "capacity",
        *(F.coalesce(c, F.lit(0)).cast(totals.schema[c].dataType).alias(c)
          for c in ("n_contracts", "firm_volume", "flexible_volume", "total_amount")))


_TYPES_SQL = "types AS (SELECT producer_id, max(producer_type) AS producer_type FROM producers GROUP BY producer_id)"
_DAYS_SQL = "days AS (SELECT date_id, make_date(year, month, day) AS dt FROM purchase_days)"

CONTRACTS_WITH_TYPE_AND_DATES_SQL = f"""
WITH {_TYPES_SQL}, {_DAYS_SQL}
SELECT contract_id, producer_type, s.dt AS start_date, e.dt AS end_date
FROM purchase_contracts c JOIN types USING (producer_id)
JOIN days s ON c.start_date_id = s.date_id JOIN days e ON c.end_date_id = e.date_id
"""

CONTRACTS_BY_YEAR_SQL = """
SELECT CAST(year(signed_on) AS INT) AS signed_year, count(*) AS n_contracts FROM purchase_contracts GROUP BY 1
"""

AVG_DURATION_BY_PRODUCER_TYPE_SQL = f"""
WITH {_TYPES_SQL}, {_DAYS_SQL}
SELECT producer_type, CAST(sum(abs(date_diff('day', s.dt, e.dt))) // count(*) AS BIGINT) AS avg_days
FROM purchase_contracts c JOIN types USING (producer_id)
JOIN days s ON c.start_date_id = s.date_id JOIN days e ON c.end_date_id = e.date_id
GROUP BY producer_type
"""

CONTRACT_DURATIONS_SQL = f"""
WITH {_DAYS_SQL}
SELECT contract_id, producer_id, s.dt AS start_date, e.dt AS end_date,
       CAST(abs(date_diff('day', s.dt, e.dt)) AS BIGINT) AS days
FROM purchase_contracts c JOIN days s ON c.start_date_id = s.date_id JOIN days e ON c.end_date_id = e.date_id
"""

PURCHASE_VOLUME_BY_TYPE_YEAR_SQL = f"""
WITH {_TYPES_SQL}
SELECT producer_type, CAST(year(signed_on) AS INT) AS signed_year, count(*) AS n_contracts,
       CAST(sum(planned_volume) AS BIGINT) AS total_volume, CAST(sum(contract_amount) AS DECIMAL(28,2)) AS total_amount
FROM purchase_contracts JOIN types USING (producer_id) GROUP BY 1, 2
"""

TOP_PRODUCERS_BY_VOLUME_SQL = """
SELECT producer_id, n_contracts, total_volume,
       CAST(row_number() OVER (ORDER BY total_volume DESC, producer_id) AS INT) AS rank
FROM (SELECT producer_id, count(*) AS n_contracts, CAST(sum(planned_volume) AS BIGINT) AS total_volume
      FROM purchase_contracts GROUP BY producer_id) t
ORDER BY total_volume DESC, producer_id LIMIT 10
"""

ACTIVE_CONTRACT_VOLUME_BY_MONTH_SQL = f"""
WITH {_TYPES_SQL}, {_DAYS_SQL},
spans AS (
  SELECT producer_id, planned_volume, s.dt AS s_dt, e.dt AS e_dt
  FROM purchase_contracts c JOIN days s ON c.start_date_id = s.date_id JOIN days e ON c.end_date_id = e.date_id),
months AS (
  SELECT producer_id, planned_volume,
         CAST(unnest(generate_series(date_trunc('month', least(s_dt, e_dt)),
                                     date_trunc('month', greatest(s_dt, e_dt)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spans)
SELECT producer_type, month, count(*) AS n_active, CAST(sum(planned_volume) AS BIGINT) AS active_volume
FROM months JOIN types USING (producer_id) GROUP BY producer_type, month
"""

TAGGED_CALENDARS_SQL = """
SELECT 'snapshot' AS source, *, make_date(year, month, day) AS calendar_date FROM snapshot_days
UNION ALL
SELECT 'purchase' AS source, *, make_date(year, month, day) AS calendar_date FROM purchase_days
"""

CONTRACT_SHARE_BY_PRODUCER_TYPE_SQL = f"""
WITH {_TYPES_SQL},
counts AS (SELECT producer_type, count(*) AS n_contracts FROM purchase_contracts JOIN types USING (producer_id) GROUP BY 1)
SELECT producer_type, n_contracts, CAST(n_contracts * 100 // sum(n_contracts) OVER () AS BIGINT) AS share_pct FROM counts
"""

DISTRIBUTOR_COMMITMENTS_SQL = """
WITH known AS (
  SELECT * FROM distributors QUALIFY row_number() OVER (PARTITION BY distributor_id
    ORDER BY distributor_type DESC NULLS LAST, name DESC NULLS LAST, region_name DESC NULLS LAST, capacity DESC NULLS LAST) = 1),
totals AS (
  SELECT distributor_id, count(*) AS n, sum(planned_volume) FILTER (flexible IS DISTINCT FROM 1) AS firm,
         sum(planned_volume) FILTER (flexible = 1) AS flexible, sum(contract_amount) AS amount
  FROM (SELECT DISTINCT * FROM purchase_contracts) JOIN (SELECT DISTINCT * FROM purchase_contract_details) USING (contract_id)
  WHERE active = 1 GROUP BY distributor_id)
SELECT distributor_id, name, distributor_type, region_name, capacity, coalesce(n, 0) AS n_contracts,
       CAST(coalesce(firm, 0) AS BIGINT) AS firm_volume, CAST(coalesce(flexible, 0) AS BIGINT) AS flexible_volume,
       CAST(coalesce(amount, 0) AS DECIMAL(28,2)) AS total_amount
FROM known FULL JOIN totals USING (distributor_id)
"""
