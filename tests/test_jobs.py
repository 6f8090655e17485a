"""Command-line jobs: reports written once into new folders, in order when ranked."""

import pytest

from martspark import jobs

from tests.conftest import tables


def test_ranked_report_is_written_in_order(spark, workdir):
    path = jobs.run(spark, "top_words", tables("sf0.01"), workdir, {"k": 5})
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 5
    assert [int(line.split("\t")[2]) for line in lines] == [1, 2, 3, 4, 5]


def test_sorted_report_is_written_in_order(spark, workdir):
    path = jobs.run(spark, "sales_sorted_descending", tables("sf0.001"), workdir, {"sort_key": "city"})
    lines = [r.value for r in spark.read.text(path).collect()]
    positions = [int(line.split("\t")[-1]) for line in lines]
    assert positions == sorted(positions) == list(range(1, len(lines) + 1))


def test_params_are_checked():
    with pytest.warns(UserWarning):
        assert jobs.parse_params(["k=0"]) == {"k": 1}
    with pytest.raises(ValueError):
        jobs.parse_params(["k=ten"])
    assert jobs.parse_params(["names=a.csv,b.csv"]) == {"names": ["a.csv", "b.csv"]}


def test_table_report_and_no_overwrite(spark, workdir):
    path = jobs.run(spark, "clean_client_directory", tables("sf0.001"), workdir, {})
    assert spark.read.parquet(path).count() > 0
    from martspark.sources.reports import write_table
    with pytest.raises(Exception):
        write_table(spark.read.parquet(path), path)


def test_feed_and_snapshot_jobs_can_be_rerun(spark, workdir):
    from martspark.plans import consumption, feed
    folder = tables("sf0.001")
    for _ in range(2):
        root = jobs.run(spark, "load_consumption_feed", folder, workdir, {})
        store = jobs.run(spark, "merge_meter_snapshot", folder, workdir, {})
    loader = feed.FeedLoader(spark, root)
    assert loader.snapshot().count() == feed.ingest_consumption_feed(spark, folder).count()
    assert loader.quarantine().count() == feed.consumption_feed_rejects(spark, folder).count()
    current = consumption.SnapshotStore(spark, store).current()
    assert current.count() == consumption.upsert_meter_readings(spark, folder).count()


def test_word_report_reads_a_text_folder(spark, workdir):
    import os
    from martspark.plans import words
    os.makedirs(f"{workdir}/txt/a")
    with open(f"{workdir}/txt/a/x.txt", "w", encoding="utf-8") as fh:
        fh.write("b a\n  a c\n\n")
    path = jobs.run(spark, "word_counts", None, f"{workdir}/out", {}, text_folder=f"{workdir}/txt")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["a\t2", "b\t1", "c\t1"]
    with pytest.raises(SystemExit):
        jobs.run(spark, "profit_by_customer", None, f"{workdir}/out", {}, text_folder=f"{workdir}/txt")
