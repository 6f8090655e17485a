"""Sorting, top-k and global 1-based positions."""

from __future__ import annotations

from collections.abc import Sequence
import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martspark.session import shared_root


def normalize_k(k) -> int:
    """A top-k size: an integer (or integer text, as given on a command line); k of 0 or less
    becomes 1 with a warning."""
    if isinstance(k, str) and k.strip().lstrip("+-").isdigit():
        k = int(k)
    if isinstance(k, bool) or not isinstance(k, int):
        raise ValueError(f"k must be an integer, got {k!r}")
    if k <= 0:
        warnings.warn(f"k={k} is not positive; using k=1", stacklevel=2)
        return 1
    return k


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order: put a unique tie-breaker last), with
    ``rank`` 1..k, never shared.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so no full sort or single-task gather of the input happens.
    The rank window then runs over those ``k`` rows only.
    """
    k = normalize_k(k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  spread_ties: bool = True) -> DataFrame:
    """Sort globally by ``order`` and number the rows 1..N without gaps, in that order.

    Rows equal under ``order`` may come in any order. With ``spread_ties`` a hash of the whole
    row is appended as a last sort key, so the range partitioner can split a very frequent
    key over several tasks instead of sending all its rows to one.

    A window ``row_number()`` without a partition would move every row into one task. Instead
    the data is range-partitioned and sorted, each row is tagged with its partition and its
    index within it, and the sorted result is checkpointed to the shared checkpoint folder so
    that the numbering is computed on one fixed materialisation. The per-partition row counts
    (one row per partition, a bound proven by the partition count) are turned into starting
    offsets and broadcast back. The output keeps the sorted partitioning, so writing it out
    writes the rows in order.
    """
    spark = df.sparkSession
    shared_root(spark)
    keys = list(order) + ([F.xxhash64(*[F.col(c) for c in df.columns]).asc()] if spread_ties else [])
    tagged = (df.orderBy(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_idx", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_part", "inner")
    return (positioned
            .withColumn(name, (F.col("_idx") - F.col("_first") + F.col("_offset") + 1).cast("bigint"))
            .drop("_part", "_idx", "_first", "_offset"))
