"""Streaming reports: running totals, top-k, feed ingestion, snapshot upserts and a
late-reading cut-off, each resumable from its checkpoint without loss or double counting."""

from __future__ import annotations

from datetime import datetime

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martspark import schemas
from martspark.functions.text import tokens
from martspark.operators.joins import lookup_join
from martspark.operators.ordering import top_k
from martspark.plans.consumption import READING_COLUMNS, SnapshotStore, calendar_dates, profiles_of
from martspark.plans.feed import parse_feed
from martspark.functions.tariff import UNCLASSIFIED
from martspark.session import scratch_dir
from martspark.sources.tables import read_table, table_path
from martspark.streaming.sinks import (latest_per_key, parquet_stream, publish_updates,
                                       read_epochs, run_until_caught_up, write_epoch)


@dataclass
class StreamFolders:
    """Where a stream keeps its progress and its published output."""
    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamFolders":
        root = scratch_dir(spark, f"stream-{label}")
        return cls(f"{root}/checkpoint", f"{root}/output")


# Running word counts ---------------------------------------------------------------------

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("n", T.LongType())])


def run_word_counts(spark: SparkSession, lines_path: str, folders: StreamFolders,
                    max_files_per_trigger: int | None = None) -> None:
    """Count raw tokens of arriving text lines; the count of every word is kept in the
    stream's state store and each batch publishes the counts it changed."""
    lines = parquet_stream(spark, lines_path, schemas.CORPUS_LINES, max_files_per_trigger)
    counts = (lines.select(F.explode(tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(counts, folders.checkpoint, publish_updates(folders.output), "update")


def current_word_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return latest_per_key(spark, folders.output, ["word"], WORD_COUNT_SCHEMA)


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw word counts over the corpus lines, read as a stream."""
    folders = StreamFolders.fresh(spark, "word-counts")
    run_word_counts(spark, table_path(tables_dir, "corpus_lines"), folders)
    return current_word_counts(spark, folders)


def stream_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-k raw words over all lines streamed so far (counts of every word are kept)."""
    folders = StreamFolders.fresh(spark, "top-words")
    run_word_counts(spark, table_path(tables_dir, "corpus_lines"), folders)
    counts = current_word_counts(spark, folders)
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)


# Running profit per customer ---------------------------------------------------------------

PROFIT_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                              T.StructField("total", T.DecimalType(28, 4))])


def run_profit_by_customer(spark: SparkSession, lines_path: str, folders: StreamFolders,
                           max_files_per_trigger: int | None = None) -> None:
    lines = parquet_stream(spark, lines_path, schemas.RETAIL_LINES, max_files_per_trigger)
    totals = lines.groupBy("customer_id").agg(F.sum("profit").alias("total"))
    run_until_caught_up(totals, folders.checkpoint, publish_updates(folders.output), "update")


def current_profit_by_customer(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    latest = latest_per_key(spark, folders.output, ["customer_id"], PROFIT_SCHEMA)
    return latest.select("customer_id", F.col("total").cast("double").alias("total_profit"))


def stream_profit_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exact profit totals per customer over order lines read as a stream."""
    folders = StreamFolders.fresh(spark, "profit")
    run_profit_by_customer(spark, table_path(tables_dir, "retail_lines"), folders)
    return current_profit_by_customer(spark, folders)


# Running consumption per tariff profile ---------------------------------------------------

PROFILE_TOTAL_SCHEMA = T.StructType([T.StructField("profile", T.StringType()),
                                     T.StructField("total_consumption", T.LongType())])


def run_consumption_by_profile(spark: SparkSession, readings_path: str, configs: DataFrame,
                               folders: StreamFolders, max_files_per_trigger: int | None = None) -> None:
    """Join arriving readings to the (static) classified configurations and keep running
    totals per profile in the state store."""
    readings = parquet_stream(spark, readings_path, schemas.METER_READINGS, max_files_per_trigger)
    classified = profiles_of(configs).where(F.col("profile") != UNCLASSIFIED).select("config_id", "profile")
    joined = lookup_join(readings.select("config_id", "consumption"), classified,
                         "config_id", "config_id", ["profile"])
    totals = joined.groupBy("profile").agg(F.sum("consumption").cast("bigint").alias("total_consumption"))
    run_until_caught_up(totals, folders.checkpoint, publish_updates(folders.output), "update")


def stream_consumption_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running consumption totals per tariff profile as readings arrive."""
    folders = StreamFolders.fresh(spark, "consumption")
    run_consumption_by_profile(spark, table_path(tables_dir, "meter_readings"),
                               read_table(spark, tables_dir, "meter_configs"), folders)
    return latest_per_key(spark, folders.output, ["profile"], PROFILE_TOTAL_SCHEMA)


# Daily totals with a lateness cut-off -----------------------------------------------------

# A reading counts only if it arrives before 00:00 of this many days after its snapshot day.
LATENESS_DAYS = 8

DAILY_SCHEMA = T.StructType([T.StructField("date_id", T.LongType()),
                             T.StructField("snapshot_date", T.DateType()),
                             T.StructField("n_readings", T.LongType()),
                             T.StructField("total_consumption", T.LongType())])


def on_time_readings(readings: DataFrame, days: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Readings whose day exists and that arrived before midnight ``lateness_days`` after it."""
    dated = calendar_dates(days).select("date_id", F.col("calendar_date").alias("snapshot_date"))
    joined = lookup_join(readings, dated, "date_id", "date_id", ["snapshot_date"])
    deadline = F.date_add("snapshot_date", lateness_days).cast("timestamp_ntz")
    return joined.where(F.col("received_at") < deadline)


def run_daily_consumption(spark: SparkSession, readings_path: str, days: DataFrame,
                          folders: StreamFolders, max_files_per_trigger: int | None = None) -> None:
    """Per batch, add each day's on-time readings to the day's partial totals. The cut-off is a
    property of each reading, so the result does not depend on arrival order."""
    readings = parquet_stream(spark, readings_path, schemas.METER_READINGS, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        counted = on_time_readings(batch, days)
        partial = (counted.groupBy("date_id", "snapshot_date")
                   .agg(F.count(F.lit(1)).alias("n_readings"),
                        F.sum("consumption").cast("bigint").alias("total_consumption")))
        write_epoch(partial, f"{folders.output}/days", epoch_id)

    run_until_caught_up(readings, folders.checkpoint, handle)


def daily_consumption(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Days with at least one counted reading and their totals so far."""
    partials = read_epochs(spark, f"{folders.output}/days", DAILY_SCHEMA)
    return (partials.groupBy("date_id", "snapshot_date")
            .agg(F.sum("n_readings").alias("n_readings"),
                 F.sum("total_consumption").cast("bigint").alias("total_consumption")))


def final_days(spark: SparkSession, folders: StreamFolders, delivered_until: datetime,
               lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """The days whose totals can't change any more. ``delivered_until`` is the arrival time up to
    which every reading has been delivered to the stream; as files may come out of order, only
    whoever delivers them knows it."""
    deadline = F.date_add("snapshot_date", lateness_days).cast("timestamp_ntz")
    return daily_consumption(spark, folders).where(deadline <= F.lit(delivered_until).cast("timestamp_ntz"))


def stream_daily_consumption_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption totals from arriving readings, ignoring readings that arrive a week
    or more after their day."""
    folders = StreamFolders.fresh(spark, "daily")
    run_daily_consumption(spark, table_path(tables_dir, "meter_readings"),
                          read_table(spark, tables_dir, "snapshot_days"), folders)
    return daily_consumption(spark, folders)


# Feed ingestion ---------------------------------------------------------------------------

VALID_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                             T.StructField("line_no", T.LongType())]
                            + list(schemas.CONSUMPTION_FEED_SCHEMA.fields))
REJECT_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("line_no", T.LongType()),
                              T.StructField("line", T.StringType()),
                              T.StructField("reason", T.StringType())])


def run_feed_ingest(spark: SparkSession, feed_path: str, folders: StreamFolders,
                    max_files_per_trigger: int | None = None) -> None:
    """Validate newly delivered feed lines; append valid rows to the snapshot table and
    rejected lines (with reason) to the quarantine table, once per delivery."""
    lines = parquet_stream(spark, feed_path, schemas.FEED_LINES, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_feed(batch).cache()
        try:
            write_epoch(parsed.where(F.col("reason").isNull()).select(*VALID_SCHEMA.names),
                        f"{folders.output}/snapshot", epoch_id)
            write_epoch(parsed.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.names),
                        f"{folders.output}/quarantine", epoch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(lines, folders.checkpoint, handle)


def ingested_rows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_epochs(spark, f"{folders.output}/snapshot", VALID_SCHEMA).drop("epoch")


def quarantined_rows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_epochs(spark, f"{folders.output}/quarantine", REJECT_SCHEMA).drop("epoch")


def stream_ingest_consumption_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously ingest delivered feed lines; returns the snapshot rows ingested."""
    folders = StreamFolders.fresh(spark, "feed")
    run_feed_ingest(spark, table_path(tables_dir, "feed_lines"), folders)
    return ingested_rows(spark, folders)


# Snapshot upserts -------------------------------------------------------------------------

def run_snapshot_upserts(spark: SparkSession, readings_path: str, store: SnapshotStore,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Merge each micro-batch of readings into the stored snapshot table by key."""
    readings = parquet_stream(spark, readings_path, schemas.METER_READINGS, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.merge(batch.select(*READING_COLUMNS), f"epoch-{epoch_id}")

    run_until_caught_up(readings, checkpoint, handle)


def stream_upsert_meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously merge arriving readings into the current snapshot table."""
    folders = StreamFolders.fresh(spark, "upsert")
    store = SnapshotStore(spark, folders.output)
    run_snapshot_upserts(spark, table_path(tables_dir, "meter_readings"), store, folders.checkpoint)
    return store.current()


DAILY_CONSUMPTION_CUTOFF_SQL = """
SELECT date_id, make_date(year, month, day) AS snapshot_date, count(*) AS n_readings,
       CAST(sum(consumption) AS BIGINT) AS total_consumption
FROM meter_readings JOIN snapshot_days USING (date_id)
WHERE received_at < CAST(make_date(year, month, day) + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY date_id, snapshot_date
"""
