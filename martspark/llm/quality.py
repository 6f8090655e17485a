"""Quality rules: plain text measures, and how much a document's wording resembles trusted text.

Words and neighbouring word pairs are hashed into a fixed number of buckets. Two multinomials over
the buckets, one of the trusted documents and one of the whole corpus, give each bucket a
log-likelihood ratio. A document's score is its mean ratio, so long and short texts compare, and
a fixed threshold decides for every document. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import WHITE_SPACE, load, stored
from martspark.operators.joins import sized_broadcast

BUCKETS = 1 << 16
#: Trusted documents that the target wording is learned from, at most. Their ids are broadcast.
TRUSTED_SAMPLE = 10_000
#: Share of the trusted documents that may score below the threshold.
TRUSTED_LOSS = 0.005

#: Weight of the corpus in the target multinomial, in counts per bucket, so that rare words say little.
PRIOR = 5
MIN_WORDS = 50

_SYMBOLS = "#*$%&|<>"
_WORD_BREAK = r"[\x20\x09-\x0D]+"


def _buckets(hashes: str) -> Column:
    """Buckets of all words, then of all pairs of neighbours, from the words' hashes."""
    return F.expr(f"concat(transform({hashes}, h -> cast(h & {BUCKETS - 1} as int)), "
                  f"transform(slice({hashes}, 2, size({hashes})), "
                  f"(h, i) -> cast(xxhash64(get({hashes}, i), h) & {BUCKETS - 1} as int)))")


def _covered_words(windows: str) -> str:
    """SQL for the number of words inside 3-word windows that the text has twice or more.

    The windows' hashes are sorted next to their copies; then the positions of the repeated ones
    are laid over each other. Most texts have no repeated window and skip this.
    """
    by_hash = f"array_sort(transform({windows}, (h, i) -> named_struct('h', h, 'i', i)))"
    repeated = ("transform(filter(s, (x, j) -> get(s, j - 1).h <=> x.h or get(s, j + 1).h <=> x.h), x -> x.i)")
    return (f"case when size(array_distinct({windows})) = size({windows}) then 0L else aggregate("
            f"array_sort(flatten(transform(array({by_hash}), s -> {repeated}))), "
            "named_struct('n', 0L, 'end', 0), (a, i) -> named_struct("
            "'n', a.n + i + 3 - greatest(i, a.end), 'end', i + 3), a -> a.n) end")


def with_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_text`` (never null), its ``_words`` and their ``_hashes``."""
    bare = F.btrim("_text", F.lit(WHITE_SPACE))
    return (documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
            .withColumn("_words", F.when(bare == "", F.array().cast("array<string>"))
                        .otherwise(F.split(bare, _WORD_BREAK)))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the plain measures to a frame that has the columns of ``with_words``."""
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    windows = F.expr("transform(slice(_hashes, 3, size(_hashes)), "
                     "(h, i) -> xxhash64(get(_hashes, i), get(_hashes, i + 1), h))")
    return (documents.withColumns({"_lines": lines, "_windows": windows})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.expr("aggregate(_words, 0L, (n, w) -> n + length(w))"),
                "n_symbols": F.when(F.rlike("_text", F.lit(f"[{_SYMBOLS}]")),  # most texts have none
                                    F.length("_text") - F.length(F.translate("_text", _SYMBOLS, "")))
                .otherwise(0).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.expr(_covered_words("_windows")),
            }).drop("_lines", "_windows"))


def learn_ratios(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row, one column ``ratios``: the log-likelihood ratio of every bucket.

    ``documents`` has doc_id and ``_hashes``; all of it is counted. ``trusted_ids`` (doc_id) must be
    small enough to broadcast.
    """
    marked = documents.join(F.broadcast(trusted_ids.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    counts = (marked.select(F.coalesce("_trusted", F.lit(0)).alias("trusted"),
                            F.explode(_buckets("_hashes")).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.sum("trusted").alias("target")))
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(counts, "bucket", "left").select(
        "bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("corpus", "target")))
    prior = PRIOR * BUCKETS
    return full.agg(F.sum("corpus").alias("n_corpus"), F.sum("target").alias("n_target"),
                    F.array_sort(F.collect_list(F.struct("bucket", "corpus", "target"))).alias("b")).select(
        F.expr("transform(b, x -> case when x.corpus = 0 then 0D else "
               f"ln((x.target * n_corpus / x.corpus + {prior}D) / (n_target + {prior}D)) end)").alias("ratios"))


def with_score(documents: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add ``score``, the mean ratio of the buckets of ``_words``; 0 for a text without words."""
    total = F.aggregate("_buckets", F.lit(0.0), lambda a, b: a + F.get("_ratios", b))
    # The ratios get a projection of their own: it is merged into the next one, so that they stay
    # one shared array and are never copied into the rows.
    return (documents.withColumn("_buckets", _buckets("_hashes")).withColumn("_ratios", ratios.scalar())
            .withColumn("score", F.when(F.size("_buckets") == 0, 0.0).otherwise(total / F.size("_buckets")))
            .drop("_buckets", "_ratios"))


def judge_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add the measures, ``score``, ``base_failed`` and ``kept`` to every document.

    ``trusted`` (doc_id) names documents of the wanted quality. The wording is learned from one half of them, of
    which at most ``TRUSTED_SAMPLE`` are used, picked by a hash of the id, and from all of ``documents``. The base
    rule rejects texts of under 50 words and those with more than half of their words in repeated
    3-word windows. Of the others, those that score at least as high as all but ``TRUSTED_LOSS`` of
    the trusted documents are kept; without trusted documents all are. The threshold is that of the other half of
    the trusted documents, all of them, which the model hasn't seen. A null or blank text has zero words and fails
    the base rule. Repeated rows are judged alike.
    """
    ids = stored(trusted.select("doc_id").where("doc_id is not null").distinct(), "trusted")
    held_out = F.xxhash64("doc_id", F.lit("held out")) % 2 == 0
    learned_from = ids.where(~held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_SAMPLE)
    words = with_words(documents)
    ratios = stored(learn_ratios(words.select("doc_id", "_hashes"), stored(learned_from, "learned-from")), "ratios")
    known = with_score(words.join(sized_broadcast(ids.where(held_out)), "doc_id", "left_semi"), ratios)
    threshold = known.agg(F.percentile_approx(F.when(F.size("_hashes") >= MIN_WORDS, F.col("score")),
                                              TRUSTED_LOSS, 100_000)).collect()[0][0]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = F.col("score") >= threshold if threshold is not None else F.lit(True)
    return (with_score(with_measures(words), ratios).drop("_text", "_words", "_hashes")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    trusted = load(spark, sf_dir, "labels").where("quality = 1 and toxic = 0")
    return judge_quality(load(spark, sf_dir, "documents").select("doc_id", "text"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "score")
