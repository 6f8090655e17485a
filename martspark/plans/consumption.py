"""Energy supplier reports over the daily consumption snapshot star.

Fact ``meter_readings`` (one row per contract, configuration and day, with corrections and
re-sent copies), dimensions ``meter_configs`` (tariff profile), ``energy_clients`` (region)
and ``snapshot_days`` (calendar).

Dimension keys can be delivered twice, so each dimension is reduced to one row per key before
it is joined (greatest attributes first, null lowest). Where a report only needs per-key
totals, the fact is aggregated per foreign key *before* the join, so the join and the final
grouping see one row per configuration or client instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.expressions import date_from_parts, truncated_quotient
from martspark.functions.tariff import UNCLASSIFIED, tariff_profile
from martspark.functions.text import trim_controls
from martspark.operators.aggregates import share_of_total
from martspark.operators.joins import lookup_join, one_per_key, semi_join, sized_broadcast
from martspark.sources.tables import read_table

# Tie-break order among rows of the same snapshot key: the latest arrival wins, then the
# greatest consumption, amount, cumulative consumption, days to contract end and client id.
UPSERT_ORDER = ["received_at", "consumption", "billed_amount", "cumulative_consumption",
                "days_to_contract_end", "client_id"]
SNAPSHOT_KEY = ["contract_id", "config_id", "date_id"]
READING_COLUMNS = ["contract_id", "config_id", "client_id", "date_id", "billed_amount",
                   "consumption", "cumulative_consumption", "days_to_contract_end", "received_at"]


def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "meter_readings")


def profiles_of(configs: DataFrame) -> DataFrame:
    """One configuration per config_id (greatest profile_type, then dials; null lowest) with
    its tariff profile code."""
    chosen = one_per_key(configs, "config_id", ["profile_type", "dials"])
    return chosen.select("config_id", "profile_type", "dials",
                         tariff_profile("profile_type", "dials").alias("profile"))


def client_regions(clients: DataFrame) -> DataFrame:
    """One region per client_id: the greatest region_name (null only if all are null)."""
    return clients.groupBy("client_id").agg(F.max("region_name").alias("region_name"))


def calendar_dates(days: DataFrame) -> DataFrame:
    """Calendar dimension rows with the date they stand for."""
    return days.withColumn("calendar_date", date_from_parts("year", "month", "day"))


def latest_snapshot(readings: DataFrame) -> DataFrame:
    """One row per (contract_id, config_id, date_id): the latest delivery, ties broken by
    :data:`UPSERT_ORDER` (null lowest). The choice is a max over a struct, which does not depend
    on the order or batching of deliveries and aggregates partially before its shuffle."""
    return one_per_key(readings, SNAPSHOT_KEY, UPSERT_ORDER).select(*READING_COLUMNS)


def config_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tariff profile code of each configuration."""
    return profiles_of(read_table(spark, tables_dir, "meter_configs"))


def _configs(spark, tables_dir):
    return read_table(spark, tables_dir, "meter_configs")


def _classified(spark, tables_dir):
    profiles = config_profiles(spark, tables_dir)
    return profiles.where(F.col("profile") != UNCLASSIFIED).select("config_id", "profile")


def _join_profile(fact: DataFrame, spark, tables_dir, classified_only: bool = True) -> DataFrame:
    """Look up each row's profile by config_id (one configuration per key)."""
    dim = _classified(spark, tables_dir) if classified_only else config_profiles(spark, tables_dir)
    return lookup_join(fact, dim, "config_id", "config_id", ["profile"],
                       size_source=_configs(spark, tables_dir))


def _join_region(fact: DataFrame, spark, tables_dir) -> DataFrame:
    """Look up each row's client region by client_id (one region per client)."""
    clients = read_table(spark, tables_dir, "energy_clients")
    return lookup_join(fact, client_regions(clients), "client_id", "client_id", ["region_name"],
                       size_source=clients)


def _consumption_per_profile(readings: DataFrame, spark, tables_dir, count_name=None) -> DataFrame:
    aggs = [F.sum("consumption").alias("_s")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    per_config = readings.groupBy("config_id").agg(*aggs)
    joined = _join_profile(per_config, spark, tables_dir)
    outs = [F.sum("_s").cast("bigint").alias("total_consumption")]
    if count_name:
        outs.insert(0, F.sum("_n").alias(count_name))
    return joined.groupBy("profile").agg(*outs)


def consumption_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total consumption per tariff profile over every reading row, unclassified left out."""
    return _consumption_per_profile(_readings(spark, tables_dir), spark, tables_dir)


def consumption_by_profile_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`consumption_by_profile` over the corrected snapshot (latest delivery per key)."""
    current = latest_snapshot(_readings(spark, tables_dir))
    return _consumption_per_profile(current, spark, tables_dir, "n_snapshots") \
        .select("profile", "n_snapshots", "total_consumption")


def avg_days_left_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean of days to contract end per client region, over all snapshot rows."""
    readings = _readings(spark, tables_dir)
    per_client = (readings.where(F.col("client_id").isNotNull()).groupBy("client_id")
                  .agg(F.sum("days_to_contract_end").alias("_s"),
                       F.count("days_to_contract_end").alias("_c")))
    joined = _join_region(per_client, spark, tables_dir)
    return (joined.groupBy("region_name").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
            .select("region_name", truncated_quotient("_s", "_c").alias("avg_days_left")))


def contract_share_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (configuration, contract) pairs per profile and their truncated share of all
    classified pairs (unclassified included in the total, then dropped)."""
    readings = _readings(spark, tables_dir)
    pairs_per_config = (readings.select("config_id", "contract_id").distinct()
                        .groupBy("config_id").agg(F.count(F.lit(1)).alias("_pairs")))
    joined = _join_profile(pairs_per_config, spark, tables_dir, classified_only=False)
    counts = joined.groupBy("profile").agg(F.sum("_pairs").alias("n_contracts"))
    shares = share_of_total(counts, "n_contracts", "share_pct")
    return shares.where(F.col("profile") != UNCLASSIFIED)


def consumption_by_profile_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count and consumption per (profile, year, month) of the snapshot day.

    The fact is not pre-aggregated here: (configuration, day) pairs are nearly as many as the
    readings, so a pre-aggregation would only add a shuffle. Readings are joined to the
    dimensions as they are (broadcast when small) and aggregated once, partially per task.
    """
    readings = _readings(spark, tables_dir).select("config_id", "date_id", "consumption")
    days = read_table(spark, tables_dir, "snapshot_days")
    joined = _join_profile(readings, spark, tables_dir)
    joined = lookup_join(joined, days, "date_id", "date_id", ["year", "month"])
    return (joined.groupBy("profile", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.sum("consumption").cast("bigint").alias("total_consumption")))


def consumption_by_region_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption and distinct contracts per (client region, profile)."""
    readings = _readings(spark, tables_dir)
    per_key = (readings.where(F.col("client_id").isNotNull())
               .groupBy("client_id", "config_id", "contract_id")
               .agg(F.sum("consumption").alias("_s")))
    joined = _join_region(_join_profile(per_key, spark, tables_dir), spark, tables_dir)
    per_contract = (joined.groupBy("region_name", "profile", "contract_id")
                    .agg(F.sum("_s").alias("_s")))
    return (per_contract.groupBy("region_name", "profile")
            .agg(F.count(F.lit(1)).alias("n_contracts"),
                 F.sum("_s").cast("bigint").alias("total_consumption")))


def avg_consumption_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean daily consumption per (profile, kind of day); null when no reading has one."""
    readings = _readings(spark, tables_dir).select("config_id", "date_id", "consumption")
    days = read_table(spark, tables_dir, "snapshot_days")
    joined = _join_profile(readings, spark, tables_dir)
    joined = lookup_join(joined, days, "date_id", "date_id", ["day_type"])
    return (joined.groupBy("profile", "day_type")
            .agg(F.count("consumption").alias("n_readings"), F.sum("consumption").alias("_s"))
            .select("profile", "day_type", "n_readings",
                    truncated_quotient("_s", "n_readings").alias("avg_consumption")))


def consumption_by_profile_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count and consumption per (profile, season of the snapshot day)."""
    readings = _readings(spark, tables_dir).select("config_id", "date_id", "consumption")
    days = read_table(spark, tables_dir, "snapshot_days")
    joined = lookup_join(_join_profile(readings, spark, tables_dir), days, "date_id", "date_id", ["season"])
    return (joined.groupBy("profile", "season")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.sum("consumption").cast("bigint").alias("total_consumption")))


def late_readings_by_day(spark: SparkSession, tables_dir: str, lateness_days: int = 8) -> DataFrame:
    """Per snapshot day, the readings that arrived at or after midnight ``lateness_days`` after
    the day (those a daily cut-off ignores): their count, consumption and longest delay."""
    readings = _readings(spark, tables_dir).select("date_id", "consumption", "received_at")
    days = calendar_dates(read_table(spark, tables_dir, "snapshot_days"))
    joined = lookup_join(readings, days, "date_id", "date_id", ["calendar_date"])
    cutoff = F.date_add("calendar_date", lateness_days).cast("timestamp_ntz")
    late = joined.where(F.col("received_at") >= cutoff)
    delay = F.datediff(F.to_date("received_at"), F.col("calendar_date"))
    return (late.groupBy("date_id", F.col("calendar_date").alias("snapshot_date"))
            .agg(F.count(F.lit(1)).alias("n_late"),
                 F.sum("consumption").cast("bigint").alias("late_consumption"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def contract_end_alerts(spark: SparkSession, tables_dir: str, within_days: int = 30) -> DataFrame:
    """Contracts whose latest reading (see :func:`latest_reading_per_contract`) shows the
    contract ending within ``within_days`` days (0 included), with the client's region."""
    latest = latest_reading_per_contract(spark, tables_dir)
    ending = latest.where(F.col("days_to_contract_end").between(0, within_days)).select(
        "contract_id", "client_id", "date_id", "days_to_contract_end")
    clients = read_table(spark, tables_dir, "energy_clients")
    regions = sized_broadcast(client_regions(clients).withColumnRenamed("client_id", "_cid"), size_source=clients)
    # A left join: a contract whose client is unknown is still reported, without a region.
    joined = ending.join(regions, ending["client_id"] == regions["_cid"], "left")
    return joined.select("contract_id", "client_id", "region_name", "date_id", "days_to_contract_end")


def latest_reading_per_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's most recent reading among those whose day exists."""
    readings = _readings(spark, tables_dir)
    days = read_table(spark, tables_dir, "snapshot_days")
    valid = semi_join(readings, days, "date_id", "date_id")
    order = ["date_id", "received_at", "consumption", "billed_amount", "config_id",
             "cumulative_consumption", "days_to_contract_end", "client_id"]
    return one_per_key(valid, "contract_id", order).select(*READING_COLUMNS)


def billed_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount billed and reading count per (client region, year, month)."""
    readings = (_readings(spark, tables_dir).where(F.col("client_id").isNotNull())
                .select("client_id", "date_id", "billed_amount"))
    days = read_table(spark, tables_dir, "snapshot_days")
    joined = lookup_join(_join_region(readings, spark, tables_dir), days, "date_id", "date_id",
                         ["year", "month"])
    return (joined.groupBy("region_name", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.sum("billed_amount").cast("decimal(28,2)").alias("total_billed")))


def clean_client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client: greatest region, then name, then latest creation date; name and
    region trimmed of U+0000..U+0020 at both ends."""
    clients = read_table(spark, tables_dir, "energy_clients")
    chosen = one_per_key(clients, "client_id", ["region_name", "name", "created_on"],
                         carry=["country", "postal_code"])
    return chosen.select("client_id", trim_controls("name").alias("name"), "country",
                         trim_controls("region_name").alias("region_name"), "postal_code", "created_on")


def upsert_meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot after applying every delivery: one row per snapshot key, the
    latest delivery winning (see :func:`latest_snapshot`)."""
    return latest_snapshot(_readings(spark, tables_dir))


class SnapshotStore:
    """A stored current-snapshot table keyed by (contract_id, config_id, date_id).

    Deliveries are merged as write-once segments, one per delivery id; the current table
    resolves each key to its winning row (:func:`latest_snapshot`). Because the resolution is
    a maximum, merging is idempotent (re-applying a delivery adds nothing new), independent of
    delivery order, and an older row never replaces a newer one. Only the delivery itself is
    written, never the whole table, and nothing is deleted.

    :meth:`compact` folds the deliveries merged so far into a base (one row per key). The list
    of folded deliveries names its base, so both take effect at once when the list is written:
    a compaction that stops before leaves a base that nobody reads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, delivery: DataFrame, delivery_id: str) -> None:
        from martspark.sources.segments import write_segment
        best = latest_snapshot(delivery.select(*READING_COLUMNS))
        write_segment(best, f"{self.path}/delivery={delivery_id}")

    def _deliveries(self) -> dict[str, str]:
        """Delivery id -> the committed folder with its rows."""
        from martspark.sources.segments import committed_segments
        return {seg.rsplit("/delivery=", 1)[1]: folder for seg, folder in
                committed_segments(self.spark, f"{self.path}/delivery=*").items()}

    def _latest_base(self) -> tuple[int, str | None, set[str]]:
        """Number and folder of the newest base, and the deliveries folded into it."""
        from martspark.sources.segments import committed_segments
        lists = committed_segments(self.spark, f"{self.path}/folded=*")
        if not lists:
            return -1, None, set()
        seq, folder = max((int(seg.rsplit("/folded=", 1)[1]), folder) for seg, folder in lists.items())
        rows = self.spark.read.schema("delivery string, base string").parquet(folder).collect()
        return seq, rows[0]["base"], {r["delivery"] for r in rows}

    def _resolved(self, folders: list[str]) -> DataFrame:
        from martspark.schemas import METER_READINGS
        if not folders:
            return self.spark.createDataFrame([], METER_READINGS).select(*READING_COLUMNS)
        return latest_snapshot(self.spark.read.schema(METER_READINGS).parquet(*folders))

    def current(self) -> DataFrame:
        _, base, folded = self._latest_base()
        pending = [folder for name, folder in sorted(self._deliveries().items()) if name not in folded]
        return self._resolved([f"{self.path}/{base}"] * (base is not None) + pending)

    def compact(self) -> int | None:
        """Fold the deliveries merged until now into a new base; returns its number, or None if
        nothing was ever merged."""
        import uuid
        from martspark.sources.segments import write_segment
        seq, base, folded = self._latest_base()
        pending = {name: folder for name, folder in self._deliveries().items() if name not in folded}
        if not pending:
            return seq if base is not None else None
        rows = self._resolved([f"{self.path}/{base}"] * (base is not None) + sorted(pending.values()))
        new = f"base={seq + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{self.path}/{new}")
        names = [(name, new) for name in sorted(folded | set(pending))]
        write_segment(self.spark.createDataFrame(names, "delivery string, base string").coalesce(1),
                      f"{self.path}/folded={seq + 1}")
        return seq + 1


def _profiles_sql(body: str) -> str:
    return """
WITH chosen AS (
  SELECT config_id, profile_type AS p, dials AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY config_id
          ORDER BY profile_type DESC NULLS LAST, dials DESC NULLS LAST) AS rn FROM meter_configs) t
  WHERE rn = 1),
config_profiles AS (
  SELECT config_id, p AS profile_type, d AS dials,
    CASE
      WHEN p = 'Résidentiel' AND d = 'Base' THEN 'RES1'
      WHEN p = 'Résidentiel' AND d = 'HP/HC' THEN 'RES2'
      WHEN p = 'Professionnel' AND d = 'Base' THEN 'PRO1'
      WHEN p = 'Professionnel' AND d = 'HP/HC' THEN 'PRO2'
      WHEN p = 'Entreprise' AND d = 'Base' THEN 'ENT1'
      WHEN p = 'Entreprise' AND d = 'HP/HC' THEN 'ENT2'
      WHEN p = 'Entreprise' AND d = 'HPH/HPE/HCH/HCE' THEN 'ENT4'
      ELSE 'ERR' END AS profile
  FROM chosen),
regions AS (SELECT client_id, max(region_name) AS region_name FROM energy_clients GROUP BY client_id)
""" + body


CONFIG_PROFILES_SQL = _profiles_sql("SELECT * FROM config_profiles")

CLASSIFIED_PROFILES_SQL = _profiles_sql("SELECT * FROM config_profiles WHERE profile <> 'ERR'")

READINGS_WITH_PROFILE_SQL = _profiles_sql("""
SELECT contract_id, config_id, date_id, consumption, profile
FROM meter_readings JOIN config_profiles USING (config_id)
""")

CONSUMPTION_BY_PROFILE_SQL = _profiles_sql("""
SELECT profile, CAST(sum(consumption) AS BIGINT) AS total_consumption
FROM meter_readings JOIN config_profiles USING (config_id)
WHERE profile <> 'ERR' GROUP BY profile
""")

AVG_DAYS_LEFT_BY_REGION_SQL = _profiles_sql("""
SELECT region_name, CAST(sum(days_to_contract_end) // count(days_to_contract_end) AS BIGINT) AS avg_days_left
FROM meter_readings JOIN regions USING (client_id) GROUP BY region_name
""")

CONTRACT_SHARE_BY_PROFILE_SQL = _profiles_sql("""
, pairs AS (SELECT DISTINCT config_id, contract_id FROM meter_readings),
counts AS (SELECT profile, count(*) AS n_contracts FROM pairs JOIN config_profiles USING (config_id) GROUP BY profile),
shares AS (SELECT profile, n_contracts, CAST(n_contracts * 100 // sum(n_contracts) OVER () AS BIGINT) AS share_pct FROM counts)
SELECT * FROM shares WHERE profile <> 'ERR'
""")

UPSERT_METER_READINGS_SQL = """
SELECT contract_id, config_id, client_id, date_id, billed_amount, consumption,
       cumulative_consumption, days_to_contract_end, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id, config_id, date_id
        ORDER BY received_at DESC NULLS LAST, consumption DESC NULLS LAST, billed_amount DESC NULLS LAST,
                 cumulative_consumption DESC NULLS LAST, days_to_contract_end DESC NULLS LAST,
                 client_id DESC NULLS LAST) AS rn FROM meter_readings) t
WHERE rn = 1
"""

CONSUMPTION_BY_PROFILE_CURRENT_SQL = _profiles_sql("""
, cur AS (""" + UPSERT_METER_READINGS_SQL + """)
SELECT profile, count(*) AS n_snapshots, CAST(sum(consumption) AS BIGINT) AS total_consumption
FROM cur JOIN config_profiles USING (config_id) WHERE profile <> 'ERR' GROUP BY profile
""")

CONSUMPTION_BY_PROFILE_MONTH_SQL = _profiles_sql("""
SELECT profile, year, month, count(*) AS n_readings, CAST(sum(consumption) AS BIGINT) AS total_consumption
FROM meter_readings JOIN config_profiles USING (config_id) JOIN snapshot_days USING (date_id)
WHERE profile <> 'ERR' GROUP BY profile, year, month
""")

CONSUMPTION_BY_REGION_PROFILE_SQL = _profiles_sql("""
SELECT region_name, profile, count(DISTINCT contract_id) AS n_contracts,
       CAST(sum(consumption) AS BIGINT) AS total_consumption
FROM meter_readings JOIN config_profiles USING (config_id) JOIN regions USING (client_id)
WHERE profile <> 'ERR' GROUP BY region_name, profile
""")

AVG_CONSUMPTION_BY_DAY_TYPE_SQL = _profiles_sql("""
SELECT profile, day_type, count(consumption) AS n_readings,
       CAST(CASE WHEN count(consumption) > 0 THEN sum(consumption) // count(consumption) END AS BIGINT) AS avg_consumption
FROM meter_readings JOIN config_profiles USING (config_id) JOIN snapshot_days USING (date_id)
WHERE profile <> 'ERR' GROUP BY profile, day_type
""")

CONSUMPTION_BY_PROFILE_SEASON_SQL = _profiles_sql("""
SELECT profile, season, count(*) AS n_readings, CAST(sum(consumption) AS BIGINT) AS total_consumption
FROM meter_readings JOIN config_profiles USING (config_id) JOIN snapshot_days USING (date_id)
WHERE profile <> 'ERR' GROUP BY profile, season
""")

LATE_READINGS_BY_DAY_SQL = """
SELECT date_id, make_date(year, month, day) AS snapshot_date, count(*) AS n_late,
       CAST(sum(consumption) AS BIGINT) AS late_consumption,
       CAST(max(date_diff('day', make_date(year, month, day), CAST(received_at AS DATE))) AS INT) AS max_delay_days
FROM meter_readings JOIN snapshot_days USING (date_id)
WHERE received_at >= CAST(make_date(year, month, day) + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY date_id, snapshot_date
"""

LATEST_READING_PER_CONTRACT_SQL = """
SELECT contract_id, config_id, client_id, date_id, billed_amount, consumption,
       cumulative_consumption, days_to_contract_end, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id
        ORDER BY date_id DESC NULLS LAST, received_at DESC NULLS LAST, consumption DESC NULLS LAST,
                 billed_amount DESC NULLS LAST, config_id DESC NULLS LAST,
                 cumulative_consumption DESC NULLS LAST, days_to_contract_end DESC NULLS LAST,
                 client_id DESC NULLS LAST) AS rn
      FROM meter_readings WHERE date_id IN (SELECT date_id FROM snapshot_days)) t
WHERE rn = 1
"""

CONTRACT_END_ALERTS_SQL = _profiles_sql(""",
latest AS (""" + LATEST_READING_PER_CONTRACT_SQL + """)
SELECT contract_id, client_id, region_name, date_id, days_to_contract_end
FROM latest LEFT JOIN regions USING (client_id)
WHERE days_to_contract_end BETWEEN 0 AND 30
""")

BILLED_BY_REGION_MONTH_SQL = _profiles_sql("""
SELECT region_name, year, month, count(*) AS n_readings, CAST(sum(billed_amount) AS DECIMAL(28,2)) AS total_billed
FROM meter_readings JOIN regions USING (client_id) JOIN snapshot_days USING (date_id)
GROUP BY region_name, year, month
""")

CLEAN_CLIENT_DIRECTORY_SQL = """
SELECT client_id,
       regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name, country,
       regexp_replace(region_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS region_name,
       postal_code, created_on
FROM (SELECT *, row_number() OVER (PARTITION BY client_id
        ORDER BY region_name DESC NULLS LAST, name DESC NULLS LAST, created_on DESC NULLS LAST,
                 country DESC NULLS LAST, postal_code DESC NULLS LAST) AS rn
      FROM energy_clients) t
WHERE rn = 1
"""


def approx_distinct_contracts_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct contracts per classified profile (HyperLogLog++ sketches merged
    across tasks, well within 5%)."""
    from martspark.operators.sketches import approx_distinct
    readings = _readings(spark, tables_dir).select("config_id", "contract_id")
    joined = _join_profile(readings, spark, tables_dir)
    return joined.groupBy("profile").agg(approx_distinct("contract_id").cast("double")
                                         .alias("approx_contracts"))


def approx_median_days_left_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of days to contract end per client region (rank error far below
    1%), with the number of joined readings."""
    from martspark.operators.sketches import approx_median
    readings = _readings(spark, tables_dir).where(F.col("client_id").isNotNull()) \
        .select("client_id", "days_to_contract_end")
    joined = _join_region(readings, spark, tables_dir)
    return joined.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("n"),
        approx_median("days_to_contract_end").cast("bigint").alias("median_days"))
