"""Delimited text tables: comma files with or without a header, and pipe-terminated files.

Values are read as text and then cast to the declared types, so that header lines repeated in
the middle of a file can be recognised and dropped before any typed parsing, and so that a
malformed value in a column the query reads fails the job (ANSI casts raise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martspark.schemas import renamed

# RFC 4180 quoting: a field holding the delimiter, a quote or surrounding spaces is quoted,
# and a quote inside a quoted field is doubled.
_CSV_WRITE = {
    "quote": '"', "escape": '"', "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n",
}
_CSV_READ = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}
# Files with line ends inside quotes are each read by one task. Exports have no larger files.
_ROWS_PER_FILE = 1_000_000
# A line whose last field opens a quote and doesn't close it. The possessive repeats never go back.
_OPEN_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def write_records(df: DataFrame, path: str, null_value: str | None = None,
                  header: bool = False) -> str:
    """Export rows as comma-delimited text (RFC 4180 quoting) into a new folder.

    By default a null is written as an empty unquoted field and an empty string as ``""``,
    so nulls and empty strings survive a round trip through :func:`read_csv_table`, as do line
    ends inside a value.
    """
    writer = df.write.mode("errorifexists").options(**_CSV_WRITE).option("header", header) \
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
    return path


def holds_line_ends(spark: SparkSession, path: str, line_sep: str = "\n") -> bool:
    """Whether any quoted value of the comma-delimited files goes on after a line end. Reads the files once,
    up to the first such line."""
    lines = spark.read.option("lineSep", line_sep).text(path)
    return lines.where(F.col("value").contains('"') & F.col("value").rlike(_OPEN_QUOTE)).limit(1).count() > 0


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   header_names: Sequence[str] | None = None, null_value: str | None = None,
                   line_sep: str = "\n") -> DataFrame:
    """Read comma-delimited files into ``schema``.

    Without ``header_names`` the files are headerless. With them, every file must start with
    exactly that header (Spark checks each file's header against the names and fails on a
    difference); header lines repeated later in a file and blank lines give no row. Columns
    come out under the names of ``schema``. A malformed value in a column that is read fails
    the job. Rows end at ``line_sep`` outside quotes. Large files are read by several tasks, unless
    quoted values hold line ends, which the files are searched for first.
    """
    has_header = header_names is not None
    file_names = list(header_names) if has_header else [f.name for f in schema.fields]
    text_schema = _as_text_schema(renamed(schema, file_names))
    reader = (spark.read.options(**_CSV_READ).schema(text_schema)
              .option("header", has_header).option("enforceSchema", not has_header)
              .option("mode", "FAILFAST").option("lineSep", line_sep)
              .option("multiLine", holds_line_ends(spark, path, line_sep)))
    # Without a null marker only an unquoted empty field is null and a quoted empty field is
    # the empty string; the reader's marker is then a NUL character, which never occurs alone.
    reader = reader.option("nullValue", null_value if null_value is not None else "\u0000")
    raw = reader.csv(path)
    if has_header:
        is_header = None
        for name in file_names:
            cond = F.col(f"`{name}`") == F.lit(name)
            is_header = cond if is_header is None else is_header & cond
        raw = raw.where(~F.coalesce(is_header, F.lit(False)))
    return raw.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                        for src, f in zip(file_names, schema.fields)])


def read_pipe_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless pipe-delimited files whose lines end in a pipe, with no quoting.

    Only the last column may hold pipes: it reaches to the line's last pipe. Every field is kept as written
    (commas, leading spaces, carriage returns). The format has no null, so an empty text is an empty string; an
    empty number or date is null. A malformed value, or a line without its pipes, fails the job.
    """
    n = len(schema.fields)
    lines = (spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "")
             .select("value", F.split("value", r"\|", n).alias("_fields")))
    fields = [F.get("_fields", F.lit(i)) for i in range(n)]
    malformed = F.raise_error(F.concat(F.lit("a line lacks pipes: "), F.col("value")))
    lines = lines.where(F.when(fields[-1].endswith("|"), True).otherwise(malformed))
    fields[-1] = F.substring(fields[-1], F.lit(1), F.length(fields[-1]) - 1)
    return lines.select(*[(text if f.dataType == T.StringType() else F.when(text != "", text).cast(f.dataType)).alias(f.name)
                          for text, f in zip(fields, schema.fields)])


def write_pipe_records(df: DataFrame, path: str) -> str:
    """Write rows as pipe-terminated lines (``v1|v2|...|vn|``) with numbers in plain text and nulls as nothing.

    The format has no quoting: a line feed, or a pipe before the last column, fails the job.
    """
    def text(name):
        value = F.coalesce(F.col(name).cast("string"), F.lit(""))
        unfit = r"\n" if name == df.columns[-1] else r"[|\n]"
        return F.when(value.rlike(unfit), F.raise_error(F.concat(
            F.lit(f"column {name} has a pipe or line feed, which pipe-delimited text cannot hold: "), value))).otherwise(value)

    parts = [text(c) for c in df.columns]
    df.select(F.concat(*[x for p in parts for x in (p, F.lit("|"))]).alias("value")) \
      .write.mode("errorifexists").text(path)
    return path
