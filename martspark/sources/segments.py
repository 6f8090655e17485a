"""Write-once segment folders: the building block of idempotent, delete-free sinks.

A segment is identified by a name (a micro-batch id, a delivery id, ...). Writing a segment
puts the rows into a fresh ``<segment>/attempt=<unique>`` folder with ``errorifexists``; the
Parquet committer writes ``_SUCCESS`` only when the whole job has committed. A segment that
already has a committed attempt is never written again, so replaying a batch after a failure
adds nothing, and nothing is ever deleted or overwritten. Readers take exactly one committed
attempt per segment; files of attempts that never committed are ignored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martspark.sources.filesystem import glob


def committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Committed attempt folders matching ``<pattern>/attempt=*`` (sorted)."""
    markers = glob(spark, f"{pattern.rstrip('/')}/attempt=*/_SUCCESS")
    return sorted(m.rsplit("/", 1)[0] for m in markers)


def _segment_of(attempt: str) -> str:
    return attempt.rsplit("/attempt=", 1)[0]


def write_segment(df: DataFrame, segment: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as segment ``segment`` unless it is already committed. Returns whether
    rows were written."""
    spark = df.sparkSession
    if committed_attempts(spark, segment):
        return False
    attempt = f"{segment.rstrip('/')}/attempt={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return True


def committed_segments(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Segment folder -> the committed attempt read for it, for segments matching ``pattern``."""
    chosen = {}
    for attempt in committed_attempts(spark, pattern):
        chosen.setdefault(_segment_of(attempt), attempt)
    return chosen


def read_segments(spark: SparkSession, pattern: str, schema: T.StructType,
                  extra: list[T.StructField] = (), keep=None) -> DataFrame:
    """Rows of one committed attempt per segment matching ``pattern`` (a glob such as
    ``<root>/epoch=*``). Partition columns found in the paths (for example ``epoch``) are
    added; ``extra`` declares their types. ``keep(segment_path)`` may skip segments before
    anything is read."""
    chosen = committed_segments(spark, pattern)
    if keep is not None:
        chosen = {seg: att for seg, att in chosen.items() if keep(seg)}
    full = T.StructType(list(schema.fields) + list(extra))
    if not chosen:
        return spark.createDataFrame([], full)
    base = pattern.rstrip("/").split("*", 1)[0].rsplit("/", 1)[0]
    df = spark.read.schema(T.StructType(list(full.fields) + [T.StructField("attempt", T.StringType())])) \
        .option("basePath", base).parquet(*sorted(chosen.values()))
    return df.drop("attempt")
