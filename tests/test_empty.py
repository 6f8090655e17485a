"""Every report on tables without rows returns no rows (and no division error)."""

import inspect

import pytest

from martspark.plans import (analytics, baskets, basics, consumption, feed, files, purchasing, retail, shoppers, stars,
                             supply, words)
from martspark.schemas import TABLES
from martspark.streaming import reports as streams

REPORTS = [f for m in (retail, shoppers, consumption, purchasing, feed, words, basics, files, analytics, baskets, stars,
                       supply)
           for name, f in vars(m).items()
           if inspect.isfunction(f) and f.__module__ == m.__name__ and not name.startswith("_")
           and f.__code__.co_varnames[:2] == ("spark", "tables_dir")]
STREAMS = [streams.stream_word_counts, streams.stream_top_words, streams.stream_profit_by_customer,
           streams.stream_consumption_by_profile, streams.stream_daily_consumption_cutoff,
           streams.stream_ingest_consumption_feed, streams.stream_upsert_meter_readings]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("report", REPORTS + STREAMS, ids=[r.__name__ for r in REPORTS + STREAMS])
def test_report_on_empty_tables(spark, empty_tables, report):
    out = report(spark, empty_tables).collect()
    if report.__name__ == "total_count":
        assert [tuple(r) for r in out] == [(0,)]
    elif report.__name__ == "star_key_audit":
        assert len(out) == 9 and not any(value for row in out for value in row[2:])
    else:
        assert out == []
