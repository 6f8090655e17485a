"""Reports straight from delivered files.

Energy files are first stored as tables, so that each is parsed once however many reports read it, and the reports
themselves are those over stored tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.plans import consumption, purchasing, shoppers
from martspark.schemas import DELIVERED, SHOPPER_ORDERS, SHOPPERS, TABLES
from martspark.session import scratch_dir
from martspark.sources.delimited import read_pipe_table
from martspark.sources.delivered import read_delivered
from martspark.sources.reports import write_table
from martspark.sources.tables import table_path

#: Report -> its function, and the columns with its groups and values.
ENERGY_REPORTS = {
    "consumption_by_profile": (consumption.consumption_by_profile, "profile", "total_consumption"),
    "avg_days_left_by_region": (consumption.avg_days_left_by_region, "region_name", "avg_days_left"),
    "contract_share_by_profile": (consumption.contract_share_by_profile, "profile", "share_pct"),
    "contracts_by_year": (purchasing.contracts_by_year, "signed_year", "n_contracts"),
    "avg_duration_by_producer_type": (purchasing.avg_duration_by_producer_type, "producer_type", "avg_days"),
}
ENERGY_TABLES = ["meter_readings", "meter_configs", "energy_clients", "purchase_contracts", "producers", "purchase_days"]


def store_deliveries(spark: SparkSession, files: str, tables_dir: str, names: Iterable[str] = tuple(DELIVERED)) -> str:
    """Store the delivered files ``<files>/<table>/`` as the tables ``<tables_dir>/<table>.parquet``.

    Columns that files don't have, such as the arrival time of readings, are null. A wrong header or a malformed
    value fails the job; tables that exist are never overwritten.
    """
    for name in names:
        rows = read_delivered(spark, f"{files.rstrip('/')}/{name}", *DELIVERED[name])
        columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in TABLES[name]]
        write_table(rows.select(*columns), table_path(tables_dir, name))
    return tables_dir


def energy_reports_from_files(spark: SparkSession, files: str) -> DataFrame:
    """The five energy reports over the comma-delimited files in ``<files>/<table>/``, below each other: ``report``,
    ``group_name`` (a null group stays null) and ``value``."""
    tables_dir = store_deliveries(spark, files, scratch_dir(spark, "deliveries"), ENERGY_TABLES)
    found = [report(spark, tables_dir).select(F.lit(name).alias("report"), F.col(group).cast("string").alias("group_name"),
                                              F.col(value).cast("bigint").alias("value"))
             for name, (report, group, value) in ENERGY_REPORTS.items()]
    every = found[0]
    for rows in found[1:]:
        every = every.unionByName(rows)
    return every


def order_comments_from_files(spark: SparkSession, shopper_files: str, order_files: str) -> DataFrame:
    """Each order's comment beside its customer's name, from pipe-delimited files of customers and orders."""
    return shoppers.comments_with_names(read_pipe_table(spark, shopper_files, SHOPPERS),
                                        read_pipe_table(spark, order_files, SHOPPER_ORDERS))
