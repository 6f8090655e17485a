"""Stream sources and exactly-once, epoch-versioned sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martspark.operators.joins import one_per_key
from martspark.sources.filesystem import is_directory
from martspark.sources.segments import committed_segments, read_segments, write_segment


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files delivered into a folder (or a single delivered file, by
    watching its folder for that name). Files already processed are never read again."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def epoch_path(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch_id}"


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's output as its own write-once segment; a replayed batch whose
    segment is already committed writes nothing."""
    write_segment(df, epoch_path(root, epoch_id))


def _number(segment: str, name: str) -> int:
    return int(segment.rsplit(f"/{name}=", 1)[1])


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """Committed epochs of a sink numbered above ``after``, with the epoch number as column
    ``epoch``."""
    return read_segments(spark, f"{root.rstrip('/')}/epoch=*", schema,
                         [T.StructField("epoch", T.LongType())],
                         keep=lambda seg: _number(seg, "epoch") > after)


def _latest_base(spark: SparkSession, root: str) -> int:
    bases = committed_segments(spark, f"{root.rstrip('/')}/base=*")
    return max((_number(seg, "base") for seg in bases), default=-1)


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str],
                   schema: T.StructType) -> DataFrame:
    """The newest published row of every key of an update-mode sink: the newest compacted
    base (if any) plus the epochs published after it."""
    base = _latest_base(spark, root)
    rows = read_epochs(spark, root, schema, after=base)
    if base >= 0:
        folded = read_segments(spark, f"{root.rstrip('/')}/base={base}",
                               T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())]),
                               [T.StructField("base", T.LongType())]).drop("base")
        rows = folded.unionByName(rows)
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    return one_per_key(rows, list(keys), ["epoch"], carry=values).drop("epoch")


def compact_updates(spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType) -> int:
    """Fold every published epoch into a base segment with one row per key, so readers stop
    re-reading old epochs. Returns the last epoch folded in (-1 when there is none). Nothing
    is deleted; the base is write-once like the epochs."""
    epochs = committed_segments(spark, f"{root.rstrip('/')}/epoch=*")
    last = max((_number(seg, "epoch") for seg in epochs), default=-1)
    if last > _latest_base(spark, root):
        current = latest_per_key(spark, root, keys, schema)
        write_segment(current.withColumn("epoch", F.lit(last).cast("bigint")),
                      f"{root.rstrip('/')}/base={last}")
    return last


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handle_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "append", timeout_s: float | None = None) -> None:
    """Process everything delivered so far, in micro-batches, then stop.

    Progress is kept in ``checkpoint``; running again later processes only what arrived
    since. ``handle_batch(batch_df, batch_id)`` must be idempotent per batch id.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle_batch)
             .trigger(availableNow=True)
             .start())
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def publish_updates(root: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that writes the rows an update-mode aggregation changed."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, root, epoch_id)
    return handle
