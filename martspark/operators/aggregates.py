"""Grouped aggregates. Every one aggregates partially before its shuffle (map-side combine),
so a hot key is reduced to one row per map task before it reaches a single reducer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.expressions import integer_ratio, truncated_quotient


def _names(cols) -> list:
    return [cols] if isinstance(cols, str) else list(cols)


def sum_by(df: DataFrame, keys, value: str, name: str = "total") -> DataFrame:
    """Exact sum of a measure per key (decimal stays decimal, integers widen to bigint).
    Nulls are skipped; a group whose values are all null gets null. A null key is a group."""
    return df.groupBy(*_names(keys)).agg(F.sum(value).alias(name))


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key, repeated rows included."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def count_and_sum_by(df: DataFrame, keys, value: str, count_name: str = "n",
                     sum_name: str = "total") -> DataFrame:
    """Row count and exact sum per key in one pass."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(count_name),
                                         F.sum(value).alias(sum_name))


def truncated_avg_by(df: DataFrame, keys, value: str, name: str = "avg") -> DataFrame:
    """Integer mean per key, truncated toward zero (sum of non-null values div their count)."""
    return (df.groupBy(*_names(keys))
              .agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
              .select(*_names(keys), truncated_quotient("_s", "_c").alias(name)))


def distinct_within(df: DataFrame, keys, cols: Sequence[str] = ()) -> DataFrame:
    """Distinct combinations of the given columns."""
    return df.select(*_names(keys), *cols).distinct()


def total_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One-row count of a whole relation (lazy)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def share_of_total(counts: DataFrame, count_col: str = "n", name: str = "share_pct",
                   total=None) -> DataFrame:
    """Add ``count * 100 div total``, truncated toward zero.

    ``total`` defaults to the sum of ``count_col`` over ``counts``. It is evaluated once as a
    scalar subquery, so the groups are neither moved to one partition (as a global window
    would) nor joined to anything.
    """
    if total is None:
        total = counts.agg(F.sum(count_col)).scalar()
    return (counts.withColumn("_total", total)
                  .withColumn(name, integer_ratio(count_col, "_total", 100))
                  .drop("_total"))
