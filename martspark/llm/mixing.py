"""Mixing a corpus to target weights per domain, with soft membership.

A document need not belong to one domain: a classifier, learned from labelled documents, gives the
probability of each. Every document then gets a rate, the number of times it should be seen, such that the
expected number of words per domain matches the targets. The rates are a nonnegative least-squares fit by
projected gradient, starting from 1 everywhere, so they stay near 1 where the targets allow.

Documents with the same probabilities, to the nearest 1/``STEPS``, get the same rate. So the fit works on one
row per such profile, whose number doesn't grow with the corpus. A profile's words per domain are added up before
rounding, so that the targets hold for the probabilities as they are. All of it is Spark SQL expressions.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import WHITE_SPACE, ascii_lower, fresh_name, load, stored

#: Labelled documents that the classifier learns from, at most. Their ids are broadcast.
LABELLED_SAMPLE = 20_000
#: Words are hashed into this many buckets.
BUCKETS = 1 << 15
#: A longer text counts as strong evidence as one of so many words; neighbouring words aren't independent.
EVIDENCE_WORDS = 20
STEPS = 50
#: The fit ends when a step moves no domain by more than this share of its words.
TOLERANCE = 1e-4
MOST_ROUNDS = 200

#: Shares of the words that each language should have.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def _words(documents: DataFrame, *keys: Column | str) -> DataFrame:
    """One row per word with its ``bucket``; a text without words gives one row with a null bucket."""
    bare = F.btrim(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WHITE_SPACE))
    # The keys are computed once per text, before there is a row for each word.
    texts = documents.select(*keys, F.when(bare != "", F.split(bare, r"[\x20\x09-\x0D]+")).alias("_words"))
    return texts.select("*", F.explode_outer("_words").alias("word")).withColumn(
        "bucket", F.when(F.col("word").isNotNull(), F.xxhash64("word").bitwiseAND(BUCKETS - 1).cast("int"))).drop("word", "_words")


def learn_domains(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """One row, one column ``logs``: the log-likelihood of each bucket in each domain, domain by domain."""
    known = stored(labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
                   .groupBy("doc_id").agg(F.min("domain").alias("domain"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE), "labelled")
    counts = (_words(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "domain")
              .where("bucket is not null").groupBy("domain", "bucket").count())
    names = F.array(*map(F.lit, domains))
    every = documents.sparkSession.range(BUCKETS * len(domains)).select(
        "id", F.get(names, F.expr(f"cast(id div {BUCKETS} as int)")).alias("domain"),
        F.expr(f"cast(id % {BUCKETS} as int)").alias("bucket"))
    full = every.join(counts, ["domain", "bucket"], "left").select(
        "domain", "id", (F.coalesce("count", F.lit(0)) + F.lit(0.5)).alias("n"))
    logs = full.join(full.groupBy("domain").agg(F.sum("n").alias("total")), "domain").select(
        "id", F.log(F.col("n") / F.col("total")).alias("log"))
    return logs.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "log"))), lambda x: x["log"]).alias("logs"))


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Per doc_id and text hash the number of words (``tokens``) and ``posterior``, in order of ``domains``.

    Rows with equal id and text are one row here, with the words of all. A text without words has equal
    probabilities.
    """
    logs = stored(learn_domains(documents, labelled, domains), "domain-words")
    words = _words(documents, "doc_id", F.xxhash64("text").alias("text_hash")).withColumn("_logs", logs.scalar())
    # A document's words are in one task, so one row per document is shuffled.
    scores = words.groupBy("doc_id", "text_hash").agg(
        F.count("bucket").alias("tokens"),
        *(F.avg(F.get("_logs", F.col("bucket") + i * BUCKETS)).alias(f"s{i}") for i in range(len(domains))))
    evidence = F.least("tokens", F.lit(EVIDENCE_WORDS))
    best = F.array_max(F.array(*(f"s{i}" for i in range(len(domains)))))
    odds = [F.coalesce(F.exp(evidence * (F.col(f"s{i}") - best)), F.lit(1.0)) for i in range(len(domains))]
    return (scores.withColumn("_odds", F.array(*odds))
            .withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b))
            .select("doc_id", "text_hash", "tokens", F.transform("_odds", lambda x: x / F.col("_sum")).alias("posterior")))


def _rate(steps: list[list[float]], least: float) -> Column:
    """The rate of a ``profile`` after the given gradient steps, each projected to at least ``least``."""
    rate = F.lit(max(1.0, least))
    if not steps:
        return rate
    gradient = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    return F.aggregate(gradient, rate, lambda r, g: F.greatest(F.lit(least), r - F.aggregate(
        F.zip_with("profile", g, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(posteriors: DataFrame, targets: list[float], least: float = 0.0) -> Column:
    """The rate as an expression of ``profile``, such that the words per domain come near ``targets``.

    With ``least`` 0, as many words as now are dealt out. With a higher one no rate is lower than that, and
    there are as many words as the domain with the largest surplus needs. Targets that no rates can meet are
    approached for ``MOST_ROUNDS`` rounds, with a warning if the words still move then.
    """
    profiles = stored(posteriors.groupBy("profile").agg(
        *(F.sum(F.get("posterior", F.lit(i)) * F.col("tokens")).alias(f"w{i}") for i in range(len(targets)))), "profiles")
    rates: list[list[float]] = []

    def words(rate: Column) -> list[float]:
        row = profiles.agg(*(F.sum(F.col(f"w{i}") * rate) for i in range(len(targets)))).first()
        return [x or 0.0 for x in row]

    now = words(F.lit(1.0))
    if not sum(now):
        return _rate([], least)
    total = sum(now)
    if least:
        total = least * max(total, *(n / t for n, t in zip(now, targets) if t))
    wanted = [total * t for t in targets]
    have = [n * max(1.0, least) for n in now]
    for _ in range(MOST_ROUNDS):
        # Divided by the words of the domain, the gradient has a Lipschitz constant of 1.
        rates.append([(h - w) / n if n else 0.0 for h, w, n in zip(have, wanted, now)])
        after = words(_rate(rates, least))
        settled = all(abs(a - h) <= TOLERANCE * n for a, h, n in zip(after, have, now))
        have = after
        if settled:
            break
    else:
        warnings.warn(f"the rates have not settled after {MOST_ROUNDS} rounds: {have} words for {wanted}", stacklevel=2)
    return _rate(rates, least)


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Per doc_id and text hash: ``tokens``, ``posterior``, its rounded ``profile`` and ``rate``.

    ``documents`` has doc_id and text, ``labelled`` has doc_id and domain; other columns are ignored, as are
    labels of domains without a target. ``targets`` are relative weights. Null texts are empty ones. Repeated
    rows count as often as they occur and have one rate. Without labelled documents all domains are equally
    likely, and every rate is the same.
    """
    domains, weight = sorted(targets), sum(targets.values())
    posteriors = stored(domain_posteriors(documents, labelled, domains).withColumn(
        "profile", F.transform("posterior", lambda x: F.round(x * STEPS) / STEPS)), "posteriors")
    return posteriors.withColumn("rate", fit_rates(posteriors, [targets[d] / weight for d in domains], least))


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Repeat every row of ``documents`` as often as its rate says; the columns stay as they are.

    A rate of 2.3 gives two rows, and a third for three documents in ten, chosen by a hash. With ``least`` 1
    no document is lost.
    """
    doc_id, text_hash, rate = (fresh_name(documents, name) for name in ("_id", "_hash", "_rate"))
    rates = mixing_rates(documents, labelled, targets, least).select(
        F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("rate").alias(rate))
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    copies = F.explode(F.array_repeat(F.lit(0), F.floor(F.col(rate) + chance).cast("int")))
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash))
    return documents.join(rates, same).select(*documents.columns, copies.alias(rate)).drop(rate)


def language_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to see every document for the wanted weights of the languages."""
    documents = load(spark, sf_dir, "documents")
    rates = mixing_rates(documents, documents.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)
    return rates.select("doc_id", "tokens", *(F.get("posterior", F.lit(i)).alias(f"p_{d}")
                                              for i, d in enumerate(sorted(LANGUAGE_TARGETS))), "rate")
