"""Validation and ingestion of the delivered daily consumption CSV files.

Raw lines arrive as ``feed_lines`` (file_name, line_no, line) or as text files. A line is
cleaned (one leading byte-order mark removed, then characters U+0000..U+0020 trimmed at both
ends); empty lines and header lines are skipped wherever they occur. The rest is split at
commas outside double quotes and validated field by field with built-in expressions, so the
whole check runs inside Spark's generated code. Each non-skipped line ends up either as one
typed snapshot row or as one quarantine row with the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.text import strip_bom, trim_controls
from martspark.schemas import CONSUMPTION_FEED_HEADER
from martspark.sources.tables import read_table

HEADER_LINE = ",".join(CONSUMPTION_FEED_HEADER)
_INTEGER = r"\A[+-]?[0-9]+\z"
_AMOUNT = r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"
N_FIELDS = len(CONSUMPTION_FEED_HEADER)

# A comma outside double quotes: followed by an even number of quotes up to the end of line.
# The possessive repeats never go back, so a line with any number of quotes needs no deep stack.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# Output columns with their validation: (name, kind, required); kinds are bigint, int, amount.
_FIELDS = [
    ("contract_id", "bigint", True),
    ("config_id", "bigint", False),
    ("client_id", "bigint", False),
    ("date_id", "bigint", False),
    ("billed_amount", "amount", False),
    ("consumption", "int", False),
    ("cumulative_consumption", "bigint", False),
    ("days_to_contract_end", "bigint", False),
]


def cleaned_line(line) -> Column:
    return trim_controls(strip_bom(line))


def data_lines(lines: DataFrame) -> DataFrame:
    """Rows whose cleaned line is neither empty nor the header (anywhere in a file); the
    columns are returned as given."""
    clean = cleaned_line("line")
    return lines.where((clean != "") & (clean != HEADER_LINE))


def _parsed(lines: DataFrame, keep_skipped: bool = False) -> DataFrame:
    clean = cleaned_line("line")
    staged = lines.select("file_name", "line_no", "line", clean.alias("_clean"))
    skipped = F.when(F.col("_clean") == "", F.lit("blank")).when(F.col("_clean") == HEADER_LINE, F.lit("header"))
    staged = staged.withColumn("_skip", skipped)
    if not keep_skipped:
        staged = staged.where(F.col("_skip").isNull())
    # Split at commas outside double quotes (most lines hold no quote and take the plain split),
    # drop the quotes around a wholly quoted field and read NULL as null. The per-field step
    # is one array transform, which keeps the generated code small.
    def unquoted(f):
        whole = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        return F.nullif(F.when(whole, f.substr(F.lit(2), F.length(f) - 2)).otherwise(f), F.lit("NULL"))

    has_quote = F.instr(F.col("_clean"), '"') > 0
    fields = F.when(has_quote, F.transform(F.split("_clean", _SPLIT_OUTSIDE_QUOTES, -1), unquoted)) \
              .otherwise(F.transform(F.split("_clean", ",", -1), lambda f: F.nullif(f, F.lit("NULL"))))
    staged = staged.select("file_name", "line_no", "line", "_skip", fields.alias("_fields"))
    texts = [F.get(F.col("_fields"), i).alias(f"_t_{name}") for i, (name, _, _) in enumerate(_FIELDS)]
    return staged.select("file_name", "line_no", "line", "_skip", F.size("_fields").alias("_n"), *texts)


def _typed_value(text: Column, kind: str) -> Column:
    """The field's typed value, or null unless the whole text is an optionally signed decimal
    integer (for ``amount``: with at most two digits after a '.') within the target type.
    The text is referenced twice only, which keeps the generated code of the eight fields small."""
    if kind == "amount":
        return F.when(text.rlike(_AMOUNT), text.try_cast("decimal(18,2)"))
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def _validated(lines: DataFrame, keep_skipped: bool = False) -> DataFrame:
    parsed = _parsed(lines, keep_skipped)
    texts = {name: F.col(f"_t_{name}") for name, _, _ in _FIELDS}
    typed = parsed.select("file_name", "line_no", "line", "_skip", "_n", *texts.values(),
                          *[_typed_value(texts[name], kind).alias(name) for name, kind, _ in _FIELDS])
    reason = F.when(F.col("_n") != N_FIELDS,
                    F.concat(F.lit("wrong field count: "), F.col("_n").cast("string"),
                             F.lit(f" instead of {N_FIELDS}")))
    for name, _, required in _FIELDS:
        if required:
            reason = reason.when(texts[name].isNull(), F.lit(f"missing {name}"))
    for name, kind, _ in _FIELDS:
        what = {"bigint": "64-bit integer", "int": "32-bit integer",
                "amount": "decimal with at most two fraction digits"}[kind]
        reason = reason.when(texts[name].isNotNull() & F.col(name).isNull(),
                             F.lit(f"malformed {name}: not a {what}"))
    return typed.withColumn("reason", reason).drop("_n", *[f"_t_{n}" for n, _, _ in _FIELDS])


def line_status(lines: DataFrame) -> DataFrame:
    """Every delivered line with its status: blank, header, valid or rejected."""
    checked = _validated(lines, keep_skipped=True)
    status = F.coalesce(F.col("_skip"), F.when(F.col("reason").isNull(), F.lit("valid"))
                        .otherwise(F.lit("rejected")))
    return checked.select("file_name", "line_no", "line", status.alias("status"), "reason")


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: its rows, blank, header, valid and rejected lines, and how many
    rows repeat an earlier (file, line number), which reveals files delivered twice."""
    status = line_status(read_table(spark, tables_dir, "feed_lines"))

    def n(value):
        return F.sum(F.when(F.col("status") == value, 1).otherwise(0)).cast("bigint")

    return (status.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), n("blank").alias("n_blank"),
                 n("header").alias("n_headers"), n("valid").alias("n_valid"),
                 n("rejected").alias("n_rejected"),
                 (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("n_repeated")))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Typed snapshot rows of the valid lines plus a ``reason`` column (null when valid)."""
    return _validated(lines).select("file_name", "line_no", "line",
                                    *[n for n, _, _ in _FIELDS], "reason")


def valid_rows(lines: DataFrame) -> DataFrame:
    return parse_feed(lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[n for n, _, _ in _FIELDS])


def rejected_rows(lines: DataFrame) -> DataFrame:
    return parse_feed(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def ingest_consumption_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot rows of every valid delivered line (repeated lines included)."""
    return valid_rows(read_table(spark, tables_dir, "feed_lines"))


def consumption_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that fail validation, with the first rule each breaks."""
    return rejected_rows(read_table(spark, tables_dir, "feed_lines"))


def feed_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines without blank lines and header lines, as given."""
    return data_lines(read_table(spark, tables_dir, "feed_lines"))


def lines_of_files(lines: DataFrame, names) -> DataFrame:
    """Rows of the files whose name is exactly one of ``names``."""
    names = list(names)
    if not names:
        return lines.where(F.lit(False))
    return lines.where(F.col("file_name").isin(names))


# The deliveries of the first three days of 2023 and one name that matches no file.
DEFAULT_SOURCE_FILES = ("conso_reel/2023-01-01/p00.csv", "conso_reel/2023-01-02/p00.csv",
                        "conso_reel/2023-01-03/p00.csv", "conso_reel/missing.csv")


def feed_lines_by_source(spark: SparkSession, tables_dir: str,
                         names=DEFAULT_SOURCE_FILES) -> DataFrame:
    """Lines of the named delivered files only; the file-name filter is pushed into the
    Parquet scan, so row groups of other files are skipped by their statistics."""
    return lines_of_files(read_table(spark, tables_dir, "feed_lines"), names)


class FeedLoader:
    """Loads delivered feed lines into a store with a typed snapshot and a quarantine table.

    Each load is one write-once segment with all its lines, so both tables always show
    the same loads. A line is known by its file, its number and its text: loading a file again
    adds only lines that are new in it, and no earlier line is lost. A line that one load holds
    several times stays as often.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def load(self, lines: DataFrame, load_id: str | None = None) -> str:
        import time
        import uuid
        from martspark.sources.segments import write_segment
        load_id = load_id or f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        counted = lines.groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))
        write_segment(counted, f"{self.root}/load={load_id}")
        return load_id

    def _lines(self) -> DataFrame:
        from pyspark.sql import types as T
        from martspark.sources.segments import read_segments
        schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                               T.StructField("line", T.StringType()), T.StructField("copies", T.LongType())])
        loads = read_segments(self.spark, f"{self.root}/load=*", schema, [T.StructField("load", T.StringType())])
        return (loads.groupBy("file_name", "line_no", "line").agg(F.max("copies").cast("int").alias("copies"))
                .select("file_name", "line_no", "line", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
                .drop("copy"))

    def snapshot(self) -> DataFrame:
        return valid_rows(self._lines())

    def quarantine(self) -> DataFrame:
        return rejected_rows(self._lines())


FEED_DATA_LINES_SQL = """
SELECT file_name, line_no, line FROM feed_lines
WHERE regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') NOT IN
      ('', 'ID_CONTRACT,ID_CONF,ID_CLIENT,ID_DATE,MONTANT_FACTURÉ,CONSOMMATION,CONSOMMATION_CUMULÉE,JOURS_AVANT_FIN_CONTRAT')
"""

FEED_LINES_BY_SOURCE_SQL = """
SELECT file_name, line_no, line FROM feed_lines
WHERE file_name IN ('conso_reel/2023-01-01/p00.csv', 'conso_reel/2023-01-02/p00.csv',
                    'conso_reel/2023-01-03/p00.csv', 'conso_reel/missing.csv')
"""
