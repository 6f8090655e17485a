"""Drawing documents that resemble a target: importance resampling over hashed words and word pairs.

A word or pair that is more frequent in the target texts than in the corpus has a positive gain. A document's
weight is the mean gain of all its words and pairs. With Gumbel noise added to the weights, the documents with the
highest scores are a random draw without replacement, in which those with a high weight are likelier.

Texts are cut into words by the pre-tokenizer of the ``tokenizers`` library, which needs no vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.operators.ordering import with_position

#: Words are runs of letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@cache
def _splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(WORD), behavior="removed", invert=True)


def feature_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each word and of each pair of neighbours joined by a space."""
    from tokenizers import PreTokenizedString

    data = (text or "").encode().translate(_LOWER)
    split = PreTokenizedString(data.decode())
    _splitter().pre_tokenize(split)
    spans = [span for _, span, _ in split.get_splits("original", "byte")]
    words = [data[start:end] for start, end in spans]
    single = [crc32(word) for word in words]
    # The checksum of a pair goes on from that of its first word.
    pairs = [crc32(b" " + word, before) for before, word in zip(single, words[1:])]
    return len(words), np.array(single + pairs, dtype=np.int64) % buckets


def text_features(texts: DataFrame, buckets: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per text the columns ``keys``, n_words, and its features' buckets as 32-bit numbers."""
    kept = texts.select(*keys).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(text.as_py(), buckets) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept.names), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([b.astype(np.uint32).tobytes() for _, b in found], pa.binary())], [*kept.names, "n_words", "features"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_words long", "features binary"]
    return texts.select(*keys, "text").mapInArrow(cut, ", ".join(fields))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall to each bucket. Each task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(np.frombuffer(text.as_py(), dtype=np.uint32), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = (features.select("features").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies in the target and in the corpus."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, buckets: int = 10_000, seed: int = 7,
             least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the ``target`` texts.

    ``documents`` has doc_id and text, ``target`` has text. Returns doc_id, n_features, weight, score and rank for
    every row. Rank 1 has the highest score; ties go to the smaller doc_id, and rows that aren't drawn have no rank.
    A null text has no words and so a weight of 0. The noise depends on seed and doc_id only: rows that repeat both
    id and text have equal scores and ranks of their own. A null doc_id counts as the text ``null`` for the noise
    and comes first in ties. Without documents or target texts every gain follows from the smoothing alone.
    """
    features = stored(text_features(documents, buckets, ("doc_id",)), "word-features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(text_features(target, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(text.as_py(), dtype=np.uint32) for text in batch.column("features")]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(f) for f in found], pa.int64()),
                 pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "scored-documents")
    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = with_position(scored.where(enough).select(*columns), [F.desc("score"), F.asc("doc_id")], "rank")
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resample(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))
