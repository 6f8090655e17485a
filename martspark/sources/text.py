"""Text-file sources: lines of every file in a folder, with file names and line numbers."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.operators.joins import sized_broadcast
from martspark.sources.filesystem import folder_path, glob, move


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Every line of every file under ``paths`` (sub-folders included) as column ``value``;
    lines end at LF only, so a CR inside a line is kept."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(paths if isinstance(paths, str) else list(paths)))


def _decoded_path(uri):
    """Path part of a file URI, percent-decoded ('+' stays '+')."""
    path = F.regexp_replace(uri, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_by_source(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Lines of the files under ``folder`` whose path relative to it is exactly one of
    ``names``, as ``(file_name, line)``. The filter on the files' base names is applied to the
    file listing, so other files are never opened."""
    names = list(names)
    prefix = folder_path(spark, folder)
    base_names = sorted({n.rsplit("/", 1)[-1] for n in names})
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
             .where(F.col("_metadata.file_name").isin(base_names)))
    path = _decoded_path(F.col("_metadata.file_path"))
    rel = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    labelled = lines.select(rel.alias("file_name"), F.col("value").alias("line"))
    return labelled.where(F.col("file_name").isin(names))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder tree of text files into ``(file_name, line_no, line)``.

    ``file_name`` is the path relative to ``folder``; ``line_no`` is the 1-based position of
    the line in its file; ``line`` is kept exactly, white space and empty lines included
    (lines end at LF).

    Line numbers are derived without collecting a file into one task: within a scan split the
    rows keep their file order, so a row's number is its index within the split plus the
    number of lines in the earlier splits of the same file. The split table (one row per
    split) is small and broadcast once its size is checked.
    """
    prefix = folder_path(spark, folder)
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_idx")))
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_idx").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_start", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    splits = sized_broadcast(splits)
    numbered = raw.join(splits, ["_path", "_start"], "inner")
    path = _decoded_path(F.col("_path"))
    rel = F.substring(path, len(prefix) + 1, 1 << 30)
    return numbered.select(
        F.when(path.startswith(prefix), rel).otherwise(path).alias("file_name"),
        (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("bigint").alias("line_no"),
        "line")


def write_text_files(lines: DataFrame, folder: str) -> str:
    """Write ``(file_name, line_no, line)`` as text files under a new folder, which :func:`read_text_files` reads back.

    Spark writes each file in one task, with its lines in order and ended by LF. As it names files itself, they then
    get their own names, which moves no data.
    """
    spark = lines.sparkSession
    written = f"{folder.rstrip('/')}/_written"
    # Many small files are as much work as a few large ones, so small partitions are not merged.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lines.select("file_name", "line_no", F.col("line").alias("value")).repartition(n_tasks, "file_name")
     .sortWithinPartitions("file_name", "line_no").select("file_name", "value")
     .write.mode("errorifexists").option("lineSep", "\n").partitionBy("file_name").text(written))

    def rename(part: str) -> None:
        name = unquote(part.rsplit("/", 2)[1].removeprefix("file_name="))
        move(spark, part, f"{folder.rstrip('/')}/{name}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename, glob(spark, f"{written}/file_name=*/part-*")))
    return folder
