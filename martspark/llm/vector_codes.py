"""Short codes for vectors: each part of a vector is replaced by the number of the nearest codebook entry.

The codebooks are learned in a few rounds that assign every part to its nearest entry and move the entries to
the mean of their parts. All of it is integer arithmetic, so the codes don't depend on how rows are dealt out.

Most entries are ruled out without looking at them. For each part position there are a few fixed pivots, and
each part's distances to them are computed once and stored. As a detour is never shorter, a part and an entry
are at least as far apart as their distances to any pivot differ. Entries are tried in the order of that bound,
until no other entry's bound is below the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.llm.vectors import integer_rows, usable

#: Pivots of each part position.
PIVOTS = 4
#: A group's total is joined to its rows in so many portions, so that a very large group is spread out.
_PORTIONS = 32


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` to each row of ``y``."""
    return np.sqrt(((x[:, None, :] - y[None, :, :]) ** 2).sum(axis=2).astype(np.float64))


def _pivots(entries: np.ndarray) -> np.ndarray:
    """Some ``entries`` that are far from each other."""
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray,
                    ) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each part's nearest entry, the lower number if equally near.

    ``to_pivots`` has the distance of each part to each pivot. The last value is how many distances between
    parts and entries were computed.
    """
    to_entries = _distances(pivots, entries)
    bound = np.zeros((len(parts), len(entries)))
    for i in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, i, None] - to_entries[i]), out=bound)
    # Stored distances are rounded to 24 bits.
    bound -= 1e-6 * (to_pivots.max(axis=1)[:, None] + to_entries.max(axis=0) + 1)
    np.square(bound.clip(0, out=bound), out=bound)
    number = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    open_parts, computed = np.arange(len(parts)), 0
    while len(open_parts):
        entry = bound[open_parts].argmin(axis=1)
        may_win = bound[open_parts, entry] <= best[open_parts]
        open_parts, entry = open_parts[may_win], entry[may_win]
        squared = ((parts[open_parts] - entries[entry]) ** 2).sum(axis=1)
        computed += len(entry)
        old, old_number = best[open_parts], number[open_parts]
        wins = (squared < old) | ((squared == old) & (entry < old_number))
        best[open_parts], number[open_parts] = np.where(wins, squared, old), np.where(wins, entry, old_number)
        bound[open_parts, entry] = np.inf
    return number, best, computed


class _Parts:
    """A batch of stored vectors, cut into parts."""

    def __init__(self, batch: pa.RecordBatch, width: int, parts: int):
        n = batch.num_rows
        self.x = np.frombuffer(b"".join(batch.column("components").to_pylist()), dtype=np.int32) \
            .reshape(n, parts, width // parts).astype(np.int64)
        self.to_pivots = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), dtype=np.float32) \
            .reshape(n, parts, -1).astype(np.float64)

    def assign(self, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance for each vector and part."""
        found = [nearest_entries(self.x[:, p], self.to_pivots[:, p], codebooks[p], pivots[p])[:2]
                 for p in range(len(codebooks))]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(rows: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round. Each task sends one sum per number of the codebooks."""
    parts, entries, size = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, parts * entries), dtype=np.int64)
        for batch in batches:
            part = _Parts(batch, parts * size, parts)
            at = (part.assign(codebooks, pivots)[0] + np.arange(parts) * entries).ravel()
            np.add.at(sums[size], at, 1)
            for i in range(size):
                np.add.at(sums[i], at, part.x[:, :, i].ravel())
        used = np.flatnonzero(sums[size])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(s[used]) for s in sums)],
                                         ["entry", *(f"s{i}" for i in range(size)), "n"])

    fields = [f"s{i}" for i in range(size)]
    found = (rows.mapInArrow(total, ", ".join(f"{c} long" for c in ["entry", *fields, "n"]))
             .groupBy("entry").agg(*(F.sum(c).alias(c) for c in [*fields, "n"])).toArrow())
    moved = codebooks.reshape(parts * entries, size).copy()
    count = found["n"].to_numpy()
    for i, c in enumerate(fields):
        moved[found["entry"].to_numpy(), i] = found[c].to_numpy() // count
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """The code of each vector, and the codebooks as an array of part, entry and position within the part.

    ``vectors`` has vec_id and embedding; component x counts as ``floor(scale * x)``. The codebooks start as the
    parts of the ``entries`` vectors with the smallest ids (of one id, the smaller vector first). The returned
    rows have vec_id, ``code`` (entry numbers of two hex digits, so at most 256 entries), ``error`` (the squared
    distance between vector and code) and the columns ``keep``. Left out are rows without vec_id and vectors that
    are null or empty or hold a null or non-finite component. Repeated rows each count. All vectors need the same
    length, a multiple of ``parts``. A table without vectors gives no rows and codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vectors = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    kept = vectors.select("vec_id", *keep).schema
    result = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    spark = vectors.sparkSession
    if not first.num_rows:
        return spark.createDataFrame([], result + ", code string, error long"), np.zeros((parts, 0, 0), dtype=np.int64)
    start = integer_rows(first["embedding"].combine_chunks(), scale)
    width = start.shape[1]
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    pivots = [_pivots(book) for book in codebooks]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integer_rows(batch.column("embedding"), scale)
            if x.shape[1:] != (width,) and len(x):
                raise ValueError("the vectors differ in length")
            cut = x.reshape(len(x), parts, width // parts)
            away = np.stack([_distances(cut[:, p], pivots[p]) for p in range(parts)], axis=1).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array([row.tobytes() for row in x.astype(np.int32)], pa.binary()),
                 pa.array([row.tobytes() for row in away], pa.binary())], [*kept.names, "components", "to_pivots"])

    rows = stored(vectors.select("vec_id", *keep, "embedding")
                  .mapInArrow(measure, result + ", components binary, to_pivots binary"), "pivot-distances")
    for _ in range(rounds):
        codebooks = _moved(rows.select("components", "to_pivots"), codebooks, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, squared = _Parts(batch, width, parts).assign(codebooks, pivots)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array([n.tobytes().hex() for n in numbers.astype(np.uint8)], pa.string()),
                 pa.array(squared.sum(axis=1))], [*kept.names, "code", "error"])

    return stored(rows.mapInArrow(encode, result + ", code string, error long"), "vector-codes"), codebooks


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with the same ``group`` (nulls are one group)."""
    totals = (rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total))
              .withColumn("_portion", F.explode(F.sequence(F.lit(0), F.lit(_PORTIONS - 1)))))
    dealt = rows.withColumn("_portion", F.pmod(F.xxhash64("vec_id"), F.lit(_PORTIONS)).cast("int"))
    same = dealt[group].eqNullSafe(totals["_group"]) & (dealt["_portion"] == totals["_portion"])
    return dealt.join(totals, same).select(*(dealt[c] for c in rows.columns), total)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every vector, its error beside that of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(load(spark, sf_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_total(codes, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
