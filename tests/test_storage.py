"""Stored tables lose nothing, and readers return every value."""

import pytest
from pyspark.sql import functions as F

from martspark import jobs
from martspark.plans import consumption, feed
from martspark.functions.text import rtrim_ascii_space
from martspark.schemas import METER_READINGS
from martspark.sources.delimited import read_csv_table, read_pipe_table, write_pipe_records, write_records
from martspark.sources.tables import read_table
from tests.conftest import rows, tables

LINE = "1,2,3,4,5.00,6,7,8"


@pytest.fixture(scope="module")
def halves(spark):
    readings = read_table(spark, tables("sf0.001"), "meter_readings")
    return [readings.where(F.col("contract_id") % 2 == i) for i in (0, 1)]


def test_compaction_that_stops_halfway_loses_nothing(spark, workdir, halves, monkeypatch):
    store = consumption.SnapshotStore(spark, f"{workdir}/store")
    store.merge(halves[0], "a")
    with monkeypatch.context() as patch:
        def fail(*_):
            raise RuntimeError("stopped")
        patch.setattr("martspark.sources.segments.write_segment", fail)
        with pytest.raises(RuntimeError):
            store.compact()
    store.merge(halves[1], "b")
    want = rows(consumption.upsert_meter_readings(spark, tables("sf0.001")))
    assert rows(store.current()) == want
    assert store.compact() == 0
    assert rows(store.current()) == want


def test_merge_during_compaction_is_kept(spark, workdir, halves, monkeypatch):
    store = consumption.SnapshotStore(spark, f"{workdir}/store")
    store.merge(halves[0], "a")
    plan = store._resolved

    def merge_meanwhile(folders):
        monkeypatch.setattr(store, "_resolved", plan)
        found = plan(folders)
        store.merge(halves[1], "b")
        return found

    monkeypatch.setattr(store, "_resolved", merge_meanwhile)
    store.compact()
    assert rows(store.current()) == rows(consumption.upsert_meter_readings(spark, tables("sf0.001")))


def test_new_readings_in_the_same_folder_are_merged(spark, workdir, halves):
    for half in halves:
        half.write.mode("overwrite").parquet(f"{workdir}/in/meter_readings.parquet")
        root = jobs.run(spark, "merge_meter_snapshot", f"{workdir}/in", workdir, {})
    jobs.run(spark, "compact_meter_snapshot", f"{workdir}/in", workdir, {})
    assert rows(consumption.SnapshotStore(spark, root).current()) == rows(
        consumption.upsert_meter_readings(spark, tables("sf0.001")))
    assert consumption.SnapshotStore(spark, f"{workdir}/none").current().schema == METER_READINGS


def test_file_delivered_again_with_more_lines(spark, workdir):
    loader = feed.FeedLoader(spark, f"{workdir}/feed")
    schema = "file_name string, line_no long, line string"
    lines = [("f", i, LINE if i % 4 else "bad") for i in range(1, 9)]
    for n in (3, 8, 5):
        loader.load(spark.createDataFrame(lines[:n], schema))
    assert sorted(r["line_no"] for r in loader.snapshot().collect()) == [1, 2, 3, 5, 6, 7]
    assert sorted(r["line_no"] for r in loader.quarantine().collect()) == [4, 8]


def test_feed_validation_survives_any_line(spark):
    # Made-up broken lines.
    lines = [LINE, '"' * 200_000, ",".join(['"a"'] * 3000), '1,2,3,4,5.00,6,7,"8"', '1,2,3,4,5.00,"6\r",7,8',
             '1,2,3,4,"5.00\n",6,7,8', '1,"2\n",3,4,5.00,6,7,8', '"1",2,3,4,5.00,6,7,"8,9"']
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    assert sorted(r["line_no"] for r in feed.valid_rows(table).collect()) == [0, 3]
    assert feed.rejected_rows(table).count() == 6


AWKWARD = [(1, "a\rb", "x"), (2, "a\nb\r\n", ""), (3, '"', "c,d"), (4, "", None), (5, " é ", "\r"), (6, "\n", "end")]


@pytest.mark.parametrize("header", [False, True])
def test_comma_files_keep_line_ends(spark, workdir, header):
    table = spark.createDataFrame(AWKWARD, "k long, a string, b string")
    write_records(table, f"{workdir}/csv", header=header)
    names = table.columns if header else None
    assert rows(read_csv_table(spark, f"{workdir}/csv", table.schema, header_names=names)) == rows(table)


def test_pipe_files_keep_what_the_format_can_hold(spark, workdir):
    table = spark.createDataFrame([(1, "a\rb", ""), (2, " ", '"'), (3, "", "\r")], "k long, a string, b string")
    write_pipe_records(table, f"{workdir}/pipe")
    assert rows(read_pipe_table(spark, f"{workdir}/pipe", table.schema)) == rows(table)
    for value in ("a|b", "a\nb"):
        with pytest.raises(Exception, match="cannot hold"):
            write_pipe_records(table.withColumn("a", F.lit(value)), f"{workdir}/{ord(value[1])}")


def test_only_ascii_space_is_trimmed(spark):
    table = spark.createDataFrame([("a \u0085",), ("a \t\r\n",), (" ",)], "line string")
    assert [r[0] for r in table.select(rtrim_ascii_space("line")).collect()] == ["a \u0085", "a", ""]
