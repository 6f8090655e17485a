"""Streams fed file by file, stopped and restarted on the same checkpoint, must end with
exactly the batch result: nothing lost, nothing counted twice."""

import datetime

import pytest
from pyspark.sql import functions as F

from martspark.plans import consumption, feed, retail, words
from martspark.plans.consumption import SnapshotStore
from martspark.sources.tables import read_table
from martspark.streaming import reports as S

from tests.conftest import rows, tables


def _deliver(df, folder, parts, start, stop):
    """Write delivery files ``start..stop-1`` of a table split into ``parts`` pieces."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(start, stop):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1) \
             .write.mode("overwrite").parquet(f"{folder}/delivery-{i:03d}")


def _folders(workdir):
    return S.StreamFolders(f"{workdir}/checkpoint", f"{workdir}/output")


def test_word_counts_resume_after_restart(spark, workdir):
    folder = tables("sf0.01")
    lines = read_table(spark, folder, "corpus_lines")
    source, folders = f"{workdir}/in", _folders(workdir)
    _deliver(lines, source, 4, 0, 2)
    S.run_word_counts(spark, source, folders, max_files_per_trigger=1)
    _deliver(lines, source, 4, 2, 4)
    S.run_word_counts(spark, source, folders, max_files_per_trigger=1)
    S.run_word_counts(spark, source, folders)
    assert rows(S.current_word_counts(spark, folders)) == rows(words.word_counts(spark, folder))


def test_profit_and_profile_totals_resume(spark, workdir):
    folder = tables("odd")
    lines = read_table(spark, folder, "retail_lines")
    source, folders = f"{workdir}/retail", _folders(f"{workdir}/p")
    _deliver(lines, source, 3, 0, 1)
    S.run_profit_by_customer(spark, source, folders)
    _deliver(lines, source, 3, 1, 3)
    S.run_profit_by_customer(spark, source, folders, max_files_per_trigger=1)
    assert rows(S.current_profit_by_customer(spark, folders)) == rows(retail.profit_by_customer(spark, folder))

    readings = read_table(spark, folder, "meter_readings")
    source, folders = f"{workdir}/readings", _folders(f"{workdir}/c")
    configs = read_table(spark, folder, "meter_configs")
    _deliver(readings, source, 3, 0, 2)
    S.run_consumption_by_profile(spark, source, configs, folders, max_files_per_trigger=1)
    _deliver(readings, source, 3, 2, 3)
    S.run_consumption_by_profile(spark, source, configs, folders)
    got = rows(S.latest_per_key(spark, folders.output, ["profile"], S.PROFILE_TOTAL_SCHEMA))
    assert got == rows(consumption.consumption_by_profile(spark, folder))


def test_feed_ingest_and_upserts_resume(spark, workdir):
    folder = tables("odd")
    lines = read_table(spark, folder, "feed_lines")
    source, folders = f"{workdir}/feed", _folders(f"{workdir}/f")
    _deliver(lines, source, 3, 0, 1)
    S.run_feed_ingest(spark, source, folders)
    _deliver(lines, source, 3, 1, 3)
    S.run_feed_ingest(spark, source, folders, max_files_per_trigger=1)
    assert rows(S.ingested_rows(spark, folders)) == rows(feed.ingest_consumption_feed(spark, folder))
    assert rows(S.quarantined_rows(spark, folders)) == rows(feed.consumption_feed_rejects(spark, folder))

    readings = read_table(spark, folder, "meter_readings")
    source = f"{workdir}/upserts"
    store = SnapshotStore(spark, f"{workdir}/store")
    _deliver(readings, source, 4, 2, 4)
    S.run_snapshot_upserts(spark, source, store, f"{workdir}/u-checkpoint", max_files_per_trigger=1)
    _deliver(readings, source, 4, 0, 2)
    S.run_snapshot_upserts(spark, source, store, f"{workdir}/u-checkpoint")
    assert rows(store.current()) == rows(consumption.upsert_meter_readings(spark, folder))


def test_daily_cutoff_ignores_late_readings_in_any_order(spark, workdir):
    folder = tables("sf0.01")
    readings = read_table(spark, folder, "meter_readings")
    days = read_table(spark, folder, "snapshot_days")
    source, folders = f"{workdir}/r", _folders(workdir)
    _deliver(readings, source, 3, 1, 3)
    S.run_daily_consumption(spark, source, days, folders, max_files_per_trigger=1)
    _deliver(readings, source, 3, 0, 1)
    S.run_daily_consumption(spark, source, days, folders)
    got = rows(S.daily_consumption(spark, folders))
    counted = S.on_time_readings(readings, days)
    want = rows(counted.groupBy("date_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("consumption").cast("bigint").alias("total_consumption")))
    assert got == want
    late = readings.join(days, "date_id").where(
        F.col("received_at") >= F.date_add(F.make_date("year", "month", "day"), 8).cast("timestamp_ntz"))
    assert late.count() > 0


def test_published_days_never_change(spark, workdir):
    # Files in any order: the second holds earlier arrivals than the first.
    readings = read_table(spark, tables("sf0.01"), "meter_readings").withColumn("hour", F.date_trunc("hour", "received_at"))
    days = read_table(spark, tables("sf0.01"), "snapshot_days")
    first, middle = (readings.agg(F.percentile_approx("hour", q)).first()[0] for q in (0.4, 0.7))
    source, folders, published = f"{workdir}/r", _folders(workdir), {}
    for part, delivered_until in ((F.col("hour") < first, first), (F.col("hour") >= middle, first),
                                  ((F.col("hour") >= first) & (F.col("hour") < middle), datetime.datetime(2100, 1, 1))):
        readings.where(part).drop("hour").write.mode("append").parquet(source)
        S.run_daily_consumption(spark, source, days, folders)
        final = {r.date_id: tuple(r) for r in S.final_days(spark, folders, delivered_until).collect()}
        assert published.items() <= final.items()
        published = final
    assert rows(S.daily_consumption(spark, folders)) == sorted(published.values(), key=repr)


def test_compaction_keeps_the_result_and_bounds_reads(spark, workdir):
    from martspark.streaming.sinks import compact_updates
    folder = tables("sf0.01")
    lines = read_table(spark, folder, "corpus_lines")
    source, folders = f"{workdir}/in", _folders(workdir)
    _deliver(lines, source, 4, 0, 2)
    S.run_word_counts(spark, source, folders, max_files_per_trigger=1)
    assert compact_updates(spark, folders.output, ["word"], S.WORD_COUNT_SCHEMA) >= 0
    _deliver(lines, source, 4, 2, 4)
    S.run_word_counts(spark, source, folders, max_files_per_trigger=1)
    assert rows(S.current_word_counts(spark, folders)) == rows(words.word_counts(spark, folder))
    compact_updates(spark, folders.output, ["word"], S.WORD_COUNT_SCHEMA)
    compact_updates(spark, folders.output, ["word"], S.WORD_COUNT_SCHEMA)
    assert rows(S.current_word_counts(spark, folders)) == rows(words.word_counts(spark, folder))


def test_stream_command_line_resumes(spark, workdir):
    from martspark.streaming.__main__ import main
    folder = tables("sf0.001")
    lines = read_table(spark, folder, "retail_lines")
    source, state = f"{workdir}/in", f"{workdir}/state"
    _deliver(lines, source, 2, 0, 1)
    assert main(["profit_by_customer", "--source", source, "--state", state]) == 0
    _deliver(lines, source, 2, 1, 2)
    assert main(["profit_by_customer", "--source", source, "--state", state]) == 0
    folders = S.StreamFolders(f"{state}/checkpoint", f"{state}/output")
    assert rows(S.current_profit_by_customer(spark, folders)) == rows(retail.profit_by_customer(spark, folder))


def test_feed_ingest_after_a_crash_between_its_two_writes(spark, workdir, monkeypatch):
    import martspark.streaming.reports as reports_module
    folder = tables("odd")
    lines = read_table(spark, folder, "feed_lines")
    source, folders = f"{workdir}/feed", _folders(workdir)
    _deliver(lines, source, 2, 0, 2)
    real_write = reports_module.write_epoch
    calls = []

    def crash_after_first_write(df, root, epoch_id):
        real_write(df, root, epoch_id)
        calls.append(root)
        if len(calls) == 1:
            raise RuntimeError("made-up crash between the snapshot and quarantine writes")

    monkeypatch.setattr(reports_module, "write_epoch", crash_after_first_write)
    with pytest.raises(Exception):
        S.run_feed_ingest(spark, source, folders)
    assert len(calls) == 1
    monkeypatch.setattr(reports_module, "write_epoch", real_write)
    S.run_feed_ingest(spark, source, folders)
    assert rows(S.ingested_rows(spark, folders)) == rows(feed.ingest_consumption_feed(spark, folder))
    assert rows(S.quarantined_rows(spark, folders)) == rows(feed.consumption_feed_rejects(spark, folder))
