"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from martspark.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str = "sf0.01") -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="martspark-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martspark-tests-"))
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="martspark-test-")


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(scale_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{scale_dir}/{name}')")
    return con


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_table(spark, folder: str, name: str, data: list[tuple], schema) -> None:
    """Write small hand-made rows as a Parquet table ``<folder>/<name>.parquet``."""
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")
