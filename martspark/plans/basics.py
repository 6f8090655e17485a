"""Single building blocks applied to the tables.

Each function applies one operator or expression of the library to real tables, so every
building block can be run, timed and checked on its own. Larger reports compose the same
blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions import expressions as ex
from martspark.functions import text as tx
from martspark.functions.tariff import UNCLASSIFIED
from martspark.operators import aggregates, joins, relational
from martspark.plans.consumption import profiles_of
from martspark.plans.feed import HEADER_LINE
from martspark.plans.purchasing import dated, producer_types
from martspark.sources.tables import read_table


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines reduced to order, customer and profit, renamed."""
    lines = read_table(spark, tables_dir, "retail_lines")
    return relational.project_fields(lines, {"order_id": "order", "customer_id": "customer", "profit": "profit"})


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines without the empty ones."""
    return relational.drop_blank_lines(read_table(spark, tables_dir, "corpus_lines"))


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered feed lines without the header lines, wherever they occur (blank lines kept)."""
    from martspark.plans.feed import cleaned_line
    lines = read_table(spark, tables_dir, "feed_lines")
    return relational.drop_header_rows(lines, [HEADER_LINE], cleaned=cleaned_line("line"))


def exclude_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified configurations only (the unclassified code left out)."""
    profiles = profiles_of(read_table(spark, tables_dir, "meter_configs"))
    return relational.exclude_value(profiles, "profile", UNCLASSIFIED)


def having(spark: SparkSession, tables_dir: str, min_count: int = 10) -> DataFrame:
    """Raw words occurring at least ``min_count`` times."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    counts = lines.select(F.explode(tx.tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    return relational.having(counts, F.col("n") >= min_count)


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (order, customer row) pair with equal keys: a customer key delivered twice gives
    each of its orders twice; orders without a customer vanish."""
    orders = read_table(spark, tables_dir, "shopper_orders").select("o_orderkey", "o_custkey")
    customers = read_table(spark, tables_dir, "shoppers").select("c_custkey", "c_name")
    joined = joins.inner_join(orders, customers, orders["o_custkey"] == customers["c_custkey"])
    return joined.select("o_orderkey", "c_custkey", "c_name")


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the tariff profile of its configuration (one per config_id)."""
    readings = read_table(spark, tables_dir, "meter_readings").select(
        "contract_id", "config_id", "date_id", "consumption")
    configs = read_table(spark, tables_dir, "meter_configs")
    return joins.lookup_join(readings, profiles_of(configs), "config_id", "config_id", ["profile"],
                  size_source=configs)


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase contract with its producer type and its start and end dates; a contract
    must match all three."""
    contracts = read_table(spark, tables_dir, "purchase_contracts").select(
        "contract_id", "producer_id", "start_date_id", "end_date_id")
    producers = read_table(spark, tables_dir, "producers")
    days = dated(read_table(spark, tables_dir, "purchase_days"))
    out = joins.star_join(contracts, [(producer_types(producers), "producer_id", "producer_id", ["producer_type"], ""),
                            (days, "start_date_id", "date_id", ["calendar_date"], "start_"),
                            (days, "end_date_id", "date_id", ["calendar_date"], "end_")])
    return out.select("contract_id", "producer_type", F.col("start_calendar_date").alias("start_date"),
                      F.col("end_calendar_date").alias("end_date"))


def distinct_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (configuration, contract) pairs of the readings."""
    return aggregates.distinct_within(read_table(spark, tables_dir, "meter_readings"), ["config_id", "contract_id"])


def total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of reading rows, as a one-row table."""
    return aggregates.total_count(read_table(spark, tables_dir, "meter_readings"), "n")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every text line."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return lines.select("file_name", "line_no", F.explode(tx.tokens("line")).alias("word"))


def _distinct_words(spark, tables_dir):
    lines = read_table(spark, tables_dir, "corpus_lines")
    return lines.select(F.explode(tx.tokens("line")).alias("word")).distinct()


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw word and its lower-case form (Unicode default rules)."""
    return _distinct_words(spark, tables_dir).select("word", F.lower("word").alias("lower"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw word without '.', ',', '!' and '?'."""
    return _distinct_words(spark, tables_dir).select("word", tx.strip_punctuation("word").alias("stripped"))


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw word and its length in code points."""
    return _distinct_words(spark, tables_dir).select("word", F.length("word").alias("length"))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client names with characters U+0000..U+0020 removed at both ends."""
    clients = read_table(spark, tables_dir, "energy_clients")
    return clients.select("client_id", "name", tx.trim_controls("name").alias("trimmed"))


def split_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order priorities split at the hyphen into level and label."""
    orders = read_table(spark, tables_dir, "shopper_orders")
    return orders.select("o_orderkey", ex.prefix_before("o_orderpriority", "-").alias("level"),
                         ex.split_field("o_orderpriority", "-", 1).alias("label"))


def parse_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer phone country codes (the text before the first hyphen) as integers; text that
    is not a number gives null."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    code = ex.prefix_before("c_phone", "-")
    return shoppers.select("c_custkey", "c_phone",
                           F.when(code.rlike("^[0-9]{1,9}$"), ex.parse_number(code, "int", strict=False))
                           .alias("country_code"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates written as ISO text and parsed back."""
    orders = read_table(spark, tables_dir, "shopper_orders")
    text = F.date_format("o_orderdate", "yyyy-MM-dd")
    return orders.select("o_orderkey", text.alias("text"), ex.parse_date(text).alias("parsed"))


def date_from_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase calendar rows with the date built from year, month and day."""
    days = read_table(spark, tables_dir, "purchase_days")
    return days.select("date_id", ex.date_from_parts("year", "month", "day").alias("calendar_date"))


PROJECT_FIELDS_SQL = "SELECT order_id AS \"order\", customer_id AS customer, profit FROM retail_lines"
DROP_BLANK_LINES_SQL = "SELECT * FROM corpus_lines WHERE line <> ''"
DROP_HEADER_ROWS_SQL = """
SELECT * FROM feed_lines
WHERE regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <>
      'ID_CONTRACT,ID_CONF,ID_CLIENT,ID_DATE,MONTANT_FACTURÉ,CONSOMMATION,CONSOMMATION_CUMULÉE,JOURS_AVANT_FIN_CONTRAT'
"""
HAVING_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) AS word FROM corpus_lines) t
GROUP BY word HAVING count(*) >= 10
"""
INNER_JOIN_SQL = """
SELECT o_orderkey, c_custkey, c_name FROM shopper_orders JOIN shoppers ON o_custkey = c_custkey
"""
DISTINCT_WITHIN_SQL = "SELECT DISTINCT config_id, contract_id FROM meter_readings"
TOTAL_COUNT_SQL = "SELECT count(*) AS n FROM meter_readings"
TOKENIZE_SQL = """
SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) AS word FROM corpus_lines
"""
_WORDS_SQL = "(SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) AS word FROM corpus_lines) w"
LOWERCASE_SQL = f"SELECT word, lower(replace(word, chr(304), 'i' || chr(775))) AS lower FROM {_WORDS_SQL}"
STRIP_PUNCTUATION_SQL = f"""
SELECT word, replace(replace(replace(replace(word, '.', ''), ',', ''), '!', ''), '?', '') AS stripped FROM {_WORDS_SQL}
"""
TEXT_LENGTH_SQL = f"SELECT word, CAST(length(word) AS INT) AS length FROM {_WORDS_SQL}"
TRIM_TEXT_SQL = """
SELECT client_id, name, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed FROM energy_clients
"""
SPLIT_FIELD_SQL = """
SELECT o_orderkey, split_part(o_orderpriority, '-', 1) AS level,
       CASE WHEN len(string_split(o_orderpriority, '-')) >= 2 THEN string_split(o_orderpriority, '-')[2] END AS label
FROM shopper_orders
"""
PARSE_NUMBER_SQL = """
SELECT c_custkey, c_phone,
       CASE WHEN regexp_full_match(split_part(c_phone, '-', 1), '[0-9]{1,9}') THEN CAST(split_part(c_phone, '-', 1) AS INT) END AS country_code
FROM shoppers
"""
PARSE_DATE_SQL = "SELECT o_orderkey, strftime(o_orderdate, '%Y-%m-%d') AS text, o_orderdate AS parsed FROM shopper_orders"
DATE_FROM_PARTS_SQL = "SELECT date_id, make_date(year, month, day) AS calendar_date FROM purchase_days"
