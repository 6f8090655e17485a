"""Report folders: text lines written once into a new folder named by a prefix and the epoch
second. A folder that already exists is never overwritten; the write fails instead."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_folder(out_root: str, prefix: str, epoch_second: int | None = None) -> str:
    second = int(time.time()) if epoch_second is None else int(epoch_second)
    return f"{out_root.rstrip('/')}/{prefix}{second}"


def as_text(col) -> Column:
    """A value rendered for a report: its string form, or empty text when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def report_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``key<TAB>value`` lines; several keys or values are themselves TAB-separated."""
    parts = [as_text(c) for c in list(keys) + list(values)]
    return df.select(F.concat_ws("\t", *parts).alias("line"))


def write_lines(lines: DataFrame, out_root: str, prefix: str, col: str = "line") -> str:
    """Write one text line per row into a new folder and return the folder's path.

    The write uses mode ``errorifexists``: if the folder is there already the job fails and
    nothing is overwritten. Row order within each partition is kept, so sorted input is
    written in order (part files follow partition order).
    """
    path = report_folder(out_root, prefix)
    lines.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_report(df: DataFrame, keys: Sequence[str], values: Sequence[str], out_root: str,
                 prefix: str) -> str:
    """Write ``key<TAB>value`` lines into a new folder named by ``prefix`` and the epoch second."""
    return write_lines(report_lines(df, keys, values), out_root, prefix)


def write_table(df: DataFrame, path: str, month_of: str | None = None) -> str:
    """Write a result as a Parquet table into a new folder (never overwriting).

    ``month_of`` may name a date column: the table is then divided by that date's calendar month
    (folders ``month=2024-03-01``, rows without a date in a folder of their own). The rows of a
    month are brought together first, large months in several files.
    """
    writer = df.write
    if month_of is not None:
        divided = df.withColumn("month", F.trunc(month_of, "month")).hint("rebalance", "month")
        writer = divided.write.partitionBy("month")
    writer.mode("errorifexists").parquet(path)
    return path
