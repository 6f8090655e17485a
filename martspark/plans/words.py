"""Word-frequency reports over text lines (``corpus_lines``: file_name, line_no, line).

A token is a maximal run of characters other than ASCII white space within one line. Every
row counts, so a file delivered twice counts twice. Tokenising and counting stay inside
Spark's generated code: ``regexp_extract_all`` + ``explode`` feed a hash aggregate that
combines counts per task before its shuffle, so only (word, partial count) pairs move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.functions.text import (rtrim_ascii_space, token_count, tokens, tokens_keep_empty,
                                      word_label)
from martspark.operators.ordering import normalize_k, top_k
from martspark.operators.sketches import heavy_hitters
from martspark.sources.tables import read_table


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "corpus_lines")


def raw_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(*keep, F.explode(tokens("line")).alias("word"))


def count_words(words: DataFrame, *keys: str) -> DataFrame:
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


# Each report exists twice: ``<report>_of(lines, ...)`` works on any DataFrame with a ``line``
# column (and ``file_name`` where needed), for example the output of
# ``sources.text.read_text_files``; ``<report>(spark, tables_dir, ...)`` reads the
# ``corpus_lines`` table.

def word_counts_of(lines: DataFrame) -> DataFrame:
    return count_words(raw_tokens(lines))


def top_words_of(lines: DataFrame, k: int = 10) -> DataFrame:
    return top_k(word_counts_of(lines), [F.col("n").desc(), F.col("word").asc()], k)


def frequent_words_of(lines: DataFrame, min_count: int = 10, min_length: int = 4) -> DataFrame:
    counts = word_counts_of(lines).where(F.col("n") >= min_count)
    labelled = counts.select(word_label("word").alias("word"), "n")
    return labelled.where(F.length("word") > min_length)


def normalized_counts(lines: DataFrame) -> DataFrame:
    labels = raw_tokens(lines).select(word_label("word").alias("word")).where(F.col("word") != "")
    return count_words(labels)


def frequent_words_normalized_of(lines: DataFrame, min_count: int = 10, min_length: int = 4) -> DataFrame:
    counts = normalized_counts(lines)
    return counts.where((F.col("n") >= min_count) & (F.length("word") > min_length))


def top_words_normalized_of(lines: DataFrame, k: int = 10) -> DataFrame:
    return top_k(normalized_counts(lines), [F.col("n").desc(), F.col("word").asc()], k)


def top_words_keep_empty_of(lines: DataFrame, k: int = 10) -> DataFrame:
    trimmed = lines.select(rtrim_ascii_space("line").alias("line"))
    words = trimmed.where(F.col("line") != "").select(F.explode(tokens_keep_empty("line")).alias("word"))
    return top_k(count_words(words), [F.col("n").desc(), F.col("word").asc()], k)


def word_counts_by_file_of(lines: DataFrame) -> DataFrame:
    return count_words(raw_tokens(lines, "file_name"), "file_name")


def token_length_histogram_of(lines: DataFrame) -> DataFrame:
    return (word_counts_of(lines).groupBy(F.length("word").alias("length"))
            .agg(F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_distinct")))


def corpus_file_stats_of(lines: DataFrame) -> DataFrame:
    measured = lines.select("file_name", token_count("line").alias("_t"), F.length("line").alias("_c"))
    return (measured.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.when(F.col("_t") == 0, 1).otherwise(0)).cast("bigint").alias("n_blank"),
                 F.sum("_t").cast("bigint").alias("n_tokens"),
                 F.sum("_c").cast("bigint").alias("n_chars")))


def approx_top_words_of(lines: DataFrame, k: int = 10) -> DataFrame:
    return heavy_hitters(raw_tokens(lines), "word", normalize_k(k), 0.0005)


def file_keywords_of(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per file, the k words that best tell it from the others: frequent there, but in few files.

    A word is a run of letters and combining marks, lower-cased. Its score is its count in the file times the
    logarithm of (files / files with the word); words of every file are left out. Ties go to the smaller word.
    Rows that repeat a file name and line number count once.
    """
    lines = lines.dropDuplicates(["file_name", "line_no"])
    words = lines.select("file_name", F.explode(F.regexp_extract_all("line", F.lit(r"([\p{L}\p{M}]+)"))).alias("word"))
    counts = words.groupBy("file_name", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    n_files = lines.agg(F.count_distinct("file_name")).scalar()
    rarity = (counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") < n_files)
              .select("word", F.log(n_files / F.col("_files")).alias("_rarity")))
    scored = counts.join(rarity, "word").select("file_name", "word", "n", F.round(F.col("n") * F.col("_rarity"), 9).alias("score"))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= normalize_k(k))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct raw token."""
    return word_counts_of(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent raw tokens; ties to the smaller token in binary order."""
    return top_words_of(_lines(spark, tables_dir), k)


def frequent_words(spark: SparkSession, tables_dir: str, min_count: int = 10,
                   min_length: int = 4) -> DataFrame:
    """Raw tokens seen at least ``min_count`` times whose cleaned label (lower-cased, without
    . , ! ?) has more than ``min_length`` code points. Tokens are counted before cleaning,
    so two raw tokens can give two rows with the same label."""
    return frequent_words_of(_lines(spark, tables_dir), min_count, min_length)


def frequent_words_normalized(spark: SparkSession, tables_dir: str, min_count: int = 10,
                              min_length: int = 4) -> DataFrame:
    """Cleaned words (lower-cased, without . , ! ?) counted after cleaning, thresholded."""
    return frequent_words_normalized_of(_lines(spark, tables_dir), min_count, min_length)


def top_words_normalized(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words."""
    return top_words_normalized_of(_lines(spark, tables_dir), k)


def top_words_keep_empty(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k with the original splitting: lines are right-trimmed, empty ones skipped, and an
    indented line yields one empty token before its words."""
    return top_words_keep_empty_of(_lines(spark, tables_dir), k)


def word_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each raw token within each file."""
    return word_counts_by_file_of(_lines(spark, tables_dir))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and distinct tokens per token length in code points."""
    return token_length_histogram_of(_lines(spark, tables_dir))


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines (no token), tokens and characters (code points)."""
    return corpus_file_stats_of(_lines(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words that best tell each text file from the others, with their counts and scores."""
    return file_keywords_of(_lines(spark, tables_dir), k)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate top-k raw tokens from mergeable frequency summaries; each count is within
    0.0005 N of the truth, so words far enough above (below) the k-th count are always
    (never) returned."""
    return approx_top_words_of(_lines(spark, tables_dir), k)


_TOKENS_SQL = "toks AS (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) AS word, file_name FROM corpus_lines)"

WORD_COUNTS_SQL = f"WITH {_TOKENS_SQL} SELECT word, count(*) AS n FROM toks GROUP BY word"

TOP_WORDS_SQL = f"""
WITH {_TOKENS_SQL}, c AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank FROM c
ORDER BY n DESC, word LIMIT 10
"""

WORD_COUNTS_BY_FILE_SQL = f"WITH {_TOKENS_SQL} SELECT file_name, word, count(*) AS n FROM toks GROUP BY ALL"

TOKEN_LENGTH_HISTOGRAM_SQL = f"""
WITH {_TOKENS_SQL}, c AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT CAST(length(word) AS INT) AS length, CAST(sum(n) AS BIGINT) AS n_tokens, count(*) AS n_distinct
FROM c GROUP BY 1
"""

CORPUS_FILE_STATS_SQL = """
WITH t AS (SELECT file_name, len(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) AS n_tok,
                  length(line) AS n_ch FROM corpus_lines)
SELECT file_name, count(*) AS n_lines, CAST(sum(CASE WHEN n_tok = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_blank,
       CAST(sum(n_tok) AS BIGINT) AS n_tokens, CAST(sum(n_ch) AS BIGINT) AS n_chars
FROM t GROUP BY file_name
"""

# DuckDB lower-cases U+0130 to a plain 'i'; the Unicode default mapping (used by Spark) is
# 'i' followed by U+0307, so that letter is mapped explicitly first.
_LABEL_SQL = ("replace(replace(replace(replace(lower(replace(word, chr(304), 'i' || chr(775))), "
              "'.', ''), ',', ''), '!', ''), '?', '')")

FREQUENT_WORDS_SQL = f"""
WITH {_TOKENS_SQL}, c AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT {_LABEL_SQL} AS word, n FROM c WHERE n >= 10 AND length({_LABEL_SQL}) > 4
"""

FREQUENT_WORDS_NORMALIZED_SQL = f"""
WITH {_TOKENS_SQL}, l AS (SELECT {_LABEL_SQL} AS word FROM toks)
SELECT word, count(*) AS n FROM l WHERE word <> '' GROUP BY word HAVING count(*) >= 10 AND length(word) > 4
"""

TOP_WORDS_NORMALIZED_SQL = f"""
WITH {_TOKENS_SQL}, l AS (SELECT {_LABEL_SQL} AS word FROM toks),
c AS (SELECT word, count(*) AS n FROM l WHERE word <> '' GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank FROM c
ORDER BY n DESC, word LIMIT 10
"""

TOP_WORDS_KEEP_EMPTY_SQL = """
WITH t AS (SELECT regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') AS line FROM corpus_lines),
w AS (SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM t WHERE line <> ''),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank FROM c
ORDER BY n DESC, word LIMIT 10
"""

FILE_KEYWORDS_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines),
counts AS (
  SELECT file_name, lower(word) AS word, count(*) AS n
  FROM (SELECT file_name, unnest(regexp_extract_all(line, '[\\p{L}\\p{M}]+')) AS word FROM lines) GROUP BY ALL),
rarity AS (
  SELECT word, ln((SELECT count(DISTINCT file_name) FROM lines) / count(*)) AS r FROM counts GROUP BY word
  HAVING count(*) < (SELECT count(DISTINCT file_name) FROM lines)),
scored AS (SELECT file_name, word, n, round(n * r, 9) AS score FROM counts JOIN rarity USING (word))
SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INT) AS rank FROM scored QUALIFY rank <= 10
"""
