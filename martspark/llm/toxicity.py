"""Toxicity: a factorization machine over hashed terms.

A text's terms are its words and the beginnings of its words, hashed. The machine gives each term a
weight and a short vector; the product of two terms' vectors is the weight of both occurring in one
text. So it learns pairs, such as an insult together with the group it is aimed at, which a sum of
single weights misses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.llm.text_arrays import Texts, chunks

#: Labelled documents that the machine is fitted on, at most; the driver holds their terms.
TRAINING_SAMPLE = 10_000
_TERM_BITS = 20
#: Hashed terms with a weight: those that tell the two labels apart best.
_TERMS = 4096
_FACTORS = 4
#: Bytes of a word's beginning that count as a term, besides the whole word.
_STEMS = (4, 5)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms and the text each stands in."""
    starts, ends, text = texts.words()
    salted = [texts.hash_spans(starts, ends)]
    for n in _STEMS:
        long = np.minimum(ends, starts + n)
        salted.append(texts.hash_spans(starts, long) + np.uint64(n))
    return (np.concatenate(salted) >> np.uint64(64 - _TERM_BITS)).astype(np.int64), np.tile(text, len(salted))


class FactorizationMachine:
    """``terms`` maps a hashed term to its row in ``weights`` and ``vectors``, or to -1."""

    def __init__(self, terms: np.ndarray, bias: float):
        self.terms, self.bias = terms, bias
        n = int(terms.max()) + 1
        self.weights = np.zeros(n)
        self.vectors = np.random.Generator(np.random.PCG64(8)).normal(0, 0.01, (n, _FACTORS))

    def margins(self, rows: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of ``n`` texts, and the sum of the vectors of each."""
        sums = np.stack([np.bincount(text, v, n) for v in self.vectors[rows].T], axis=1)
        squares = np.bincount(text, (self.vectors[rows] ** 2).sum(axis=1), n)
        return (self.bias + np.bincount(text, self.weights[rows], n)
                + 0.5 * ((sums ** 2).sum(axis=1) - squares)), sums

    def known(self, hashed: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weighted terms, once per text."""
        rows = self.terms[hashed]
        use = rows >= 0
        pairs = np.unique(text[use] * np.int64(1 << 32) + rows[use])
        return pairs & 0xFFFFFFFF, pairs >> 32

    def fit(self, hashed: np.ndarray, text: np.ndarray, labels: np.ndarray,
            steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Full-batch Adagrad on the logistic loss, the two labels weighing the same."""
        rows, text = self.known(hashed, text)
        n, used = len(labels), len(self.weights)
        share = labels.mean()
        cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / n
        seen_w, seen_v, seen_b = np.full(used, 1e-8), np.full(self.vectors.shape, 1e-8), 1e-8
        for _ in range(steps):
            margin, sums = self.margins(rows, text, n)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * cost
            by_term = error[text]
            grad_w = np.bincount(rows, by_term, used) + decay * self.weights
            grad_v = np.stack([np.bincount(rows, by_term * (sums[text, f] - self.vectors[rows, f]), used)
                               for f in range(_FACTORS)], axis=1) + decay * self.vectors
            seen_w += grad_w ** 2
            seen_v += grad_v ** 2
            seen_b += error.sum() ** 2
            self.weights -= rate * grad_w / np.sqrt(seen_w)
            self.vectors -= 0.1 * rate * grad_v / np.sqrt(seen_v)
            self.bias -= rate * error.sum() / np.sqrt(seen_b)


def _blocks(terms: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of some hundred texts at a time, and the text of each."""
    for i in range(0, len(terms), 500):
        part = terms[i:i + 500]
        yield np.concatenate(part), np.repeat(np.arange(i, i + len(part)), [len(x) for x in part])


def _telling_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Map from hashed term to row for the terms whose presence differs most between the labels.

    ``terms`` has the distinct hashed terms of each text.
    """
    size = 1 << _TERM_BITS
    toxic, n = labels.sum(), len(labels)
    has, has_toxic = np.zeros(size), np.zeros(size)
    for hashed, text in _blocks(terms):
        has += np.bincount(hashed, minlength=size)
        has_toxic += np.bincount(hashed, labels[text], size)
    share = (has + 1) / (n + 2)
    gap = has_toxic / toxic - (has - has_toxic) / (n - toxic)
    strength = np.abs(gap) / np.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic)))
    strength[has < 2] = 0
    best = np.argsort(-strength, kind="stable")[:_TERMS]
    best = best[strength[best] > 3]
    found = np.full(size, -1, dtype=np.int32)
    found[best] = np.arange(len(best))
    return found


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text") -> FactorizationMachine | None:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``documents``.

    At most ``TRAINING_SAMPLE`` labelled documents are used, picked by a hash of their id. Returns
    None if they don't hold both labels or no term tells them apart.
    """
    known = stored(labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
                   .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id")
                   .limit(TRAINING_SAMPLE), "toxic-labels")

    def hashed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic")
            for part in chunks(batch.column("text")):
                terms, doc = _terms(part)
                pairs = np.unique(doc * np.int64(1 << _TERM_BITS) + terms)
                ends = np.searchsorted(pairs >> _TERM_BITS, np.arange(len(part) + 1))
                values = (pairs & ((1 << _TERM_BITS) - 1)).astype("<i4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [toxic.slice(part.first, len(part)).cast(pa.int32()),
                     pa.array([values[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["toxic", "terms"])

    rows = (documents.join(F.broadcast(known), "doc_id").select("toxic", F.col(text).alias("text"))
            .mapInArrow(hashed_terms, "toxic int, terms binary").toArrow())
    labels_of = rows.column("toxic").to_numpy().astype(float)
    if len(set(labels_of)) < 2:
        return None
    terms = [np.frombuffer(x, dtype="<i4") for x in rows.column("terms").to_pylist()]
    telling = _telling_terms(terms, labels_of)
    if telling.max() < 0:
        return None
    machine = FactorizationMachine(telling, -1.0)
    known = [(hashed[use], text[use]) for hashed, text in _blocks(terms) for use in [telling[hashed] >= 0]]
    machine.fit(*(np.concatenate(x) for x in zip(*known)), labels_of)
    return machine


def score_toxicity(documents: DataFrame, machine: FactorizationMachine | None, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic), replacing a column of that name.

    The whole text is read. A null text scores as an empty one; without a machine every score is 0.
    """
    if machine is None:
        return documents.withColumn("score", F.lit(0.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in chunks(texts):
            margin, _ = machine.margins(*machine.known(*_terms(part)), len(part))
            found.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(found))

    return documents.withColumn("score", score(text))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    documents = load(spark, sf_dir, "documents")
    machine = fit_toxicity(documents, load(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(documents, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
