"""Comma-delimited deliveries: files with a header, ``NULL`` for nulls, and quoted text.

An unquoted ``NULL`` is a null, ``"NULL"`` is that text and ``""`` is the empty text, which a general reader of
comma-separated values does not tell apart. So lines are read as they are, by as many tasks as the files have
splits, and cut into fields here. Reading is strict: a file with another header, a line with too few or too many
fields, or a value that is not of its column's type fails the job, also in columns that a report doesn't use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martspark.sources.text import read_lines, read_text_files

NULL_MARK = "NULL"
# A comma and its field. The possessive repeats never go back, so long values need no deep stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def _field_text(column: Column) -> Column:
    """A value as it stands in a file: quoted if it could be taken for something else."""
    text = column.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]') | text.isin("", NULL_MARK), quoted).otherwise(text), F.lit(NULL_MARK))


def write_delivered(df: DataFrame, path: str, header: Sequence[str]) -> str:
    """Write ``df`` into a new folder of files that :func:`read_delivered` reads back, one per partition."""
    line = F.concat_ws(",", *(_field_text(F.col(f"`{c}`")) for c in df.columns))
    # The ids count from 0 in the low bits of each partition, so the row with 0 there is its file's first.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    df.select(F.when(first, F.concat(F.lit(",".join(header) + "\n"), line)).otherwise(line).alias("value")) \
        .write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def _n_quotes(line: str) -> Column:
    return F.length(line) - F.length(F.replace(F.col(line), F.lit('"'), F.lit("")))


def _joined_records(lines: DataFrame) -> DataFrame:
    """Records whose quoted values may hold line ends: lines are joined while a quote is open.

    The lines of a file are put in order by one task, so this is for files that need it.
    """
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.sum(_n_quotes("line")).over(before), F.lit(0)) % 2 == 0
    numbered = lines.withColumn("_starts", starts.cast("int")).withColumn("_record", F.sum("_starts").over(in_file))
    return numbered.groupBy("file_name", "_record").agg(
        F.min("line_no").alias("line_no"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines")) \
        .select("line_no", F.array_join(F.col("_lines.line"), "\n").alias("record"))


def _records(spark: SparkSession, path: str, header: str, may_hold_line_ends: bool) -> DataFrame:
    """The records of all files as text, without headers. A file that starts with another header fails the job."""
    if may_hold_line_ends and read_lines(spark, path).where(_n_quotes("value") % 2 == 1).limit(1).count():
        records = _joined_records(read_text_files(spark, path))
        wrong = F.raise_error(F.concat(F.lit("a file starts with another header: "), F.col("record")))
        return records.where(F.when(F.col("line_no") > 1, True).when(F.col("record") == header, False).otherwise(wrong)) \
            .select("record")
    # The whole line is one column named like the header, which the reader compares with each file's first line.
    column = T.StructType([T.StructField(header, T.StringType())])
    return (spark.read.schema(column).option("header", True).option("enforceSchema", False)
            .option("sep", "\u0001").option("quote", "\u0000").option("escape", "\u0000").option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("recursiveFileLookup", True).option("mode", "FAILFAST").csv(path).toDF("record"))


def _value(field: Column) -> Column:
    """The text that a field stands for."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field != NULL_MARK, F.when(field.startswith('"'), inner).otherwise(field))


def read_delivered(spark: SparkSession, path: str, schema: T.StructType, header: Sequence[str]) -> DataFrame:
    """Read the files under ``path``, whose columns have the names ``header``, into ``schema``.

    White space is kept; header lines repeated inside a file and blank lines give no row. Files with line ends
    inside quoted values are put together first, each by one task.
    """
    if len(header) != len(schema):
        raise ValueError("one header name per column is required")
    has_text = any(f.dataType == T.StringType() for f in schema)
    records = _records(spark, path, ",".join(header), may_hold_line_ends=has_text)
    records = records.where((F.col("record") != "") & (F.col("record") != ",".join(header)))
    cut = F.when(F.col("record").contains('"'), F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(_FIELD))) \
        .otherwise(F.split("record", ",", -1))
    # A generator's output is computed once per line; a plain column would be computed for each field that uses it.
    fields = records.select("record", F.inline(F.array(F.struct(cut.alias("fields")))))
    values = [_value(F.get("fields", F.lit(i))) for i in range(len(schema))]
    well_formed = (F.size("fields") == len(schema)) & (F.array_join("fields", ",") == F.col("record"))
    for value, column in zip(values, schema):
        if column.dataType != T.StringType():
            well_formed &= value.isNull() | value.try_cast(column.dataType).isNotNull()
    malformed = F.raise_error(F.concat(F.lit("malformed line: "), F.col("record")))
    return fields.where(F.when(well_formed, True).otherwise(malformed)).select(
        *(value.try_cast(c.dataType).alias(c.name) for value, c in zip(values, schema)))
