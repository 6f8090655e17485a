"""Supply contracts: the reporting table of the consumption star, and invoices.

``supply_contracts`` has the periods of each contract. A reading belongs to the period in force on its day,
which is the latest one that had begun. Periods are few per contract, readings many, so the readings are only
ever joined on the contract and never sorted against the periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.functions.expressions import integer_ratio
from martspark.operators.joins import as_of_join, lookup_join, one_per_key, semi_join
from martspark.plans.consumption import (calendar_dates, clean_client_directory, config_profiles,
                                         upsert_meter_readings)
from martspark.sources.tables import read_table

MART_COLUMNS = ["contract_id", "config_id", "date_id", "snapshot_date", "client_id", "region_name", "profile",
                "period_no", "billed_amount", "consumption", "days_to_contract_end"]
QUARTERLY = "Trimestre"


def periods_in_force(contracts: DataFrame, *carry: str) -> DataFrame:
    """One period per contract and start: the one with the greatest number."""
    return one_per_key(contracts, ["contract_id", "period_start"], ["period_no"], carry=carry)


def _readings_in_context(spark: SparkSession, tables_dir: str, *period_columns: str) -> DataFrame:
    """The current readings with date, region, profile and the supply period's number and further columns."""
    def table(name):
        return read_table(spark, tables_dir, name)

    days = calendar_dates(table("snapshot_days")).withColumnRenamed("calendar_date", "snapshot_date")
    contracts = table("supply_contracts")
    rows = upsert_meter_readings(spark, tables_dir)
    rows = lookup_join(rows, days, "date_id", "date_id", ["snapshot_date"], keep_unmatched=True)
    rows = lookup_join(rows, config_profiles(spark, tables_dir), "config_id", "config_id", ["profile"],
                       size_source=table("meter_configs"), keep_unmatched=True)
    rows = lookup_join(rows, clean_client_directory(spark, tables_dir), "client_id", "client_id", ["region_name"],
                       size_source=table("energy_clients"), keep_unmatched=True)
    return as_of_join(rows, periods_in_force(contracts, *period_columns), "contract_id", "snapshot_date",
                      "period_start", ["period_no", *period_columns], size_source=contracts)


def consumption_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current reading with its date, client region, tariff profile and the number of the supply period in
    force. A period stays in force until the next one starts. What an id does not resolve to is null."""
    return _readings_in_context(spark, tables_dir).select(*MART_COLUMNS)


def invoices_of(readings: DataFrame) -> DataFrame:
    """Invoices over ``readings`` with period_no and billing_mode; those without a period are left out."""
    first_day = F.when(F.col("billing_mode") == QUARTERLY, F.trunc("snapshot_date", "quarter")) \
        .otherwise(F.trunc("snapshot_date", "month"))
    return (readings.where(F.col("period_no").isNotNull())
            .groupBy("contract_id", "period_no", first_day.alias("invoice_start"))
            .agg(F.max("client_id").alias("client_id"), F.count(F.lit(1)).alias("n_readings"),
                 F.sum("consumption").cast("bigint").alias("total_consumption"),
                 F.sum("billed_amount").cast("decimal(28,2)").alias("total_billed")))


def contract_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One invoice per contract, supply period and calendar month, or quarter where the period is billed
    quarterly, with the readings, consumption and amount that it covers."""
    return invoices_of(_readings_in_context(spark, tables_dir, "billing_mode"))


def readings_without_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current readings that no invoice covers, each with the ``reason``: ``unknown day``,
    ``no supply contract`` or ``before the first period``."""
    left_out = consumption_mart(spark, tables_dir).where(F.col("period_no").isNull())
    contracts = read_table(spark, tables_dir, "supply_contracts")
    known = semi_join(left_out, contracts, "contract_id", "contract_id").select("contract_id").distinct() \
        .withColumn("_known", F.lit(True))
    reason = F.when(F.col("snapshot_date").isNull(), "unknown day") \
        .when(F.col("_known").isNull(), "no supply contract").otherwise("before the first period")
    return left_out.join(known, "contract_id", "left").select(*MART_COLUMNS, reason.alias("reason"))


def supply_renewals_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales channel and year of their planned end, how many supply periods were renewed, cancelled or left to
    lapse. Only periods that end by the last snapshot day are judged; a period is renewed if its contract has a
    later one."""
    today = calendar_dates(read_table(spark, tables_dir, "snapshot_days")).agg(F.max("calendar_date")).scalar()
    periods = read_table(spark, tables_dir, "supply_contracts").distinct().withColumn(
        "_last", F.max("period_no").over(Window.partitionBy("contract_id")))
    outcome = F.when(F.col("period_no") < F.col("_last"), "renewed").when(F.col("terminated_on").isNotNull(), "cancelled") \
        .otherwise("lapsed")
    return (periods.where(F.col("period_end") <= today).withColumn("_outcome", outcome)
            .groupBy("channel", F.year("period_end").alias("end_year"))
            .agg(F.count(F.lit(1)).alias("n_periods"),
                 *(F.count_if(F.col("_outcome") == o).alias(f"n_{o}") for o in ("renewed", "cancelled", "lapsed")))
            .withColumn("renewed_pct", integer_ratio("n_renewed", "n_periods", 100)))


def contract_end_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose recorded days to contract end differ from those to the contract's latest planned end, both days
    included. Readings of an unknown day or contract can't be checked and are left out."""
    contracts = read_table(spark, tables_dir, "supply_contracts")
    ends = contracts.groupBy("contract_id").agg(F.max("period_end").alias("_end"))
    readings = read_table(spark, tables_dir, "meter_readings").select(
        "contract_id", "config_id", "date_id", "received_at", "days_to_contract_end")
    dated = lookup_join(readings, calendar_dates(read_table(spark, tables_dir, "snapshot_days")), "date_id", "date_id",
                        ["calendar_date"])
    expected = (F.datediff("_end", "calendar_date") + 1).cast("bigint")
    return (lookup_join(dated, ends, "contract_id", "contract_id", ["_end"], size_source=contracts)
            .withColumn("expected_days", expected).where("days_to_contract_end != expected_days")
            .drop("calendar_date", "_end"))


_MART_SQL = """
WITH readings AS (
  SELECT * FROM meter_readings QUALIFY row_number() OVER (PARTITION BY contract_id, config_id, date_id
    ORDER BY received_at DESC, consumption DESC NULLS LAST, billed_amount DESC NULLS LAST, cumulative_consumption DESC,
             days_to_contract_end DESC, client_id DESC NULLS LAST) = 1),
profiles AS (
  SELECT config_id, CASE (profile_type, dials)
      WHEN ('Résidentiel', 'Base') THEN 'RES1' WHEN ('Résidentiel', 'HP/HC') THEN 'RES2'
      WHEN ('Professionnel', 'Base') THEN 'PRO1' WHEN ('Professionnel', 'HP/HC') THEN 'PRO2'
      WHEN ('Entreprise', 'Base') THEN 'ENT1' WHEN ('Entreprise', 'HP/HC') THEN 'ENT2'
      WHEN ('Entreprise', 'HPH/HPE/HCH/HCE') THEN 'ENT4' ELSE 'ERR' END AS profile
  FROM meter_configs QUALIFY row_number() OVER (PARTITION BY config_id
    ORDER BY profile_type DESC NULLS LAST, dials DESC NULLS LAST) = 1),
regions AS (
  SELECT client_id, regexp_replace(max(region_name), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS region_name
  FROM energy_clients GROUP BY client_id),
days AS (SELECT date_id, make_date(year, month, day) AS snapshot_date FROM snapshot_days),
mart AS (
  SELECT r.*, snapshot_date, region_name, profile, period_no, billing_mode
  FROM readings r LEFT JOIN days USING (date_id) LEFT JOIN profiles USING (config_id) LEFT JOIN regions USING (client_id)
  LEFT JOIN LATERAL (
    SELECT period_no, billing_mode FROM supply_contracts s
    WHERE s.contract_id = r.contract_id AND s.period_start <= days.snapshot_date
    ORDER BY period_start DESC, period_no DESC LIMIT 1) ON true)
"""

CONSUMPTION_MART_SQL = _MART_SQL + """
SELECT contract_id, config_id, date_id, snapshot_date, client_id, region_name, profile, period_no, billed_amount,
       consumption, days_to_contract_end FROM mart
"""

CONTRACT_INVOICES_SQL = _MART_SQL + """
SELECT contract_id, period_no,
       CAST(date_trunc(CASE WHEN billing_mode = 'Trimestre' THEN 'quarter' ELSE 'month' END, snapshot_date) AS DATE) AS invoice_start,
       max(client_id) AS client_id, count(*) AS n_readings, CAST(sum(consumption) AS BIGINT) AS total_consumption,
       CAST(sum(billed_amount) AS DECIMAL(28,2)) AS total_billed
FROM mart WHERE period_no IS NOT NULL GROUP BY ALL
"""

SUPPLY_RENEWALS_BY_CHANNEL_SQL = """
WITH periods AS (
  SELECT *, max(period_no) OVER (PARTITION BY contract_id) AS last_no FROM (SELECT DISTINCT * FROM supply_contracts)),
judged AS (
  SELECT channel, CAST(year(period_end) AS INT) AS end_year, period_no < last_no AS renewed, terminated_on IS NOT NULL AS ended
  FROM periods WHERE period_end <= (SELECT max(make_date(year, month, day)) FROM snapshot_days))
SELECT channel, end_year, count(*) AS n_periods, count(*) FILTER (renewed) AS n_renewed,
       count(*) FILTER (NOT renewed AND ended) AS n_cancelled, count(*) FILTER (NOT renewed AND NOT ended) AS n_lapsed,
       CAST(count(*) FILTER (renewed) * 100 // count(*) AS BIGINT) AS renewed_pct
FROM judged GROUP BY channel, end_year
"""

CONTRACT_END_MISMATCHES_SQL = """
WITH ends AS (SELECT contract_id, max(period_end) AS period_end FROM supply_contracts GROUP BY contract_id)
SELECT contract_id, config_id, date_id, received_at, days_to_contract_end,
       CAST(period_end - make_date(year, month, day) + 1 AS BIGINT) AS expected_days
FROM meter_readings JOIN snapshot_days USING (date_id) JOIN ends USING (contract_id)
WHERE days_to_contract_end <> period_end - make_date(year, month, day) + 1
"""
