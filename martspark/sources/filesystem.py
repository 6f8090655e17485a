"""File-system queries on the driver (listing, globbing, qualifying paths), through the
Hadoop FileSystem API that Spark itself uses, so any storage Spark can read works here too.
Only metadata is touched; no data passes through the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_path(spark: SparkSession, folder: str) -> str:
    """The path part (no scheme or authority) of the fully qualified folder, ending in '/'."""
    jpath, fs = _path_and_fs(spark, folder)
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/") + "/"


def is_directory(spark: SparkSession, path: str) -> bool:
    jpath, fs = _path_and_fs(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Qualified paths matching a glob pattern (empty when nothing matches)."""
    jpath, fs = _path_and_fs(spark, pattern)
    found = fs.globStatus(jpath)
    return [] if found is None else sorted(str(s.getPath().toString()) for s in found)


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Qualified paths of the folders directly inside ``path`` whose name starts with ``prefix``."""
    jpath, fs = _path_and_fs(spark, path)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file another path in the same file system, making the folders above it."""
    old, fs = _path_and_fs(spark, source)
    new, _ = _path_and_fs(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")
