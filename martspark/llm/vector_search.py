"""Exact search for the k vectors with the highest inner product, by a bit-sliced index.

The index holds blocks of vectors. For each component, a block has the highest bits of that component as
slices: bitmaps with one bit per vector. Multiplying by a query's component means adding its slices at each
set bit of that number, so the scores of a whole block are added up by bitmap arithmetic, 64 vectors at a time.
The score's slices are then read from the most significant one downward to find the k-th highest score.

The low bits that the slices leave out can change a score by a known amount at most. Only vectors that this
could bring among the first k are scored from their whole components, so the result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.llm.vectors import integer_rows, usable

#: Bits of each component that the index holds as slices.
SLICED_BITS = 6
#: Queries sent to all tasks at a time; more are searched for in several passes over the index.
_QUERIES_AT_ONCE = 20_000
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_INDEX = ("vec_ids array<long>, components binary, width int, slices binary, lowest long, dropped_bits int, "
          "most_dropped double")


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Booleans (the last axis has one per vector) as 64-bit words."""
    spare = -rows.shape[-1] % 64
    padded = np.pad(rows, [(0, 0)] * (rows.ndim - 1) + [(0, spare)])
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def build_index(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per block of vectors: ids, integer components, and the slices of their highest bits.

    ``vectors`` has vec_id and embedding. A block is what Spark hands over at once, some thousand vectors.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for width in np.unique(lengths):
                of_width = batch.filter(pa.array(lengths == width))
                x = integer_rows(of_width.column(1), scale)
                lowest = int(x.min())
                dropped_bits = max(0, int(x.max() - lowest).bit_length() - SLICED_BITS)
                high = (x - lowest) >> dropped_bits
                # Slice b of component d: bit b of that component, for every vector.
                slices = _bitmap(high.T[:, None, :] >> np.arange(SLICED_BITS)[:, None] & 1 == 1)
                dropped = x - lowest - (high << dropped_bits) - ((1 << dropped_bits) - 1) / 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array([of_width.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([x.astype(np.int32).tobytes()]), pa.array([int(width)], pa.int32()),
                     pa.array([slices.tobytes()]), pa.array([lowest]), pa.array([dropped_bits], pa.int32()),
                     pa.array([float(np.sqrt((dropped ** 2).sum(axis=1).max()))])],
                    ["vec_ids", "components", "width", "slices", "lowest", "dropped_bits", "most_dropped"])

    return stored(vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
                  .select(F.col("vec_id").cast("long"), "embedding").mapInArrow(build, _INDEX), "bit-slices")


def _added(bitmaps: dict[int, list[np.ndarray]], words: int) -> np.ndarray:
    """The slices, lowest first, of the sum of bitmaps; those under key p count 2**p for each set bit."""
    out = []
    place = 0
    while bitmaps:
        here = bitmaps.pop(place, [])
        stack = np.concatenate(here) if here else np.zeros((0, words), dtype=np.uint64)
        while len(stack) > 1:
            if len(stack) == 2:
                carry, stack = stack[:1] & stack[1:], stack[:1] ^ stack[1:]
            else:
                # Full adders: three bitmaps of one place become one of it and one of the next.
                n = len(stack) // 3
                a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
                half = a ^ b
                carry = (a & b) | (half & c)
                stack = np.concatenate((half ^ c, stack[3 * n:]))
            bitmaps.setdefault(place + 1, []).append(carry)
        out.append(stack[0] if len(stack) else np.zeros(words, dtype=np.uint64))
        place += 1
    return np.array(out, dtype=np.uint64).reshape(-1, words)


def _kth_highest(score: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The k-th highest score among the vectors of bitmap ``rows``, decided slice by slice from the top."""
    value, tied = 0, rows
    for place in range(len(score) - 1, -1, -1):
        ones = tied & score[place]
        n = int(np.bitwise_count(ones).sum())
        if n >= k:
            value, tied = value | 1 << place, ones
        else:
            k, tied = k - n, tied & ~score[place]
    return value


def _at_least(score: np.ndarray, rows: np.ndarray, value: int) -> np.ndarray:
    """The vectors of bitmap ``rows`` whose score is ``value`` or more."""
    if value >> len(score):
        return np.zeros_like(rows)
    above, tied = np.zeros_like(rows), rows
    for place in range(len(score) - 1, -1, -1):
        if value >> place & 1:
            tied = tied & score[place]
        else:
            above, tied = above | (tied & score[place]), tied & ~score[place]
    return above | tied


class _Block:
    """One row of the index."""

    def __init__(self, row: dict):
        self.ids = np.array(row["vec_ids"], dtype=np.int64)
        self.width, self.lowest, self.dropped_bits = row["width"], row["lowest"], row["dropped_bits"]
        self.x = np.frombuffer(row["components"], dtype=np.int32).reshape(-1, self.width)
        self.slices = np.frombuffer(row["slices"], dtype=np.uint64).reshape(self.width, SLICED_BITS, -1)
        self.most_dropped = row["most_dropped"]

    def best(self, query_id: int, query: np.ndarray, k: int, known: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors that may be among the k best; ``known`` is a score that k others have."""
        rows = _bitmap(self.ids != query_id)
        n = int(np.bitwise_count(rows).sum())
        # A negative factor takes the complement of the slices, which makes all summands positive.
        flipped = np.where((query < 0)[:, None, None], self.slices ^ _ALL, self.slices)
        factor = np.abs(query)
        summands = defaultdict(list)
        for bit in range(int(factor.max()).bit_length()):
            chosen = flipped[factor >> bit & 1 == 1]
            for place in range(SLICED_BITS):
                summands[bit + place].append(chosen[:, place])
        score = _added(summands, rows.size)
        # Exact score = (slices' score << dropped_bits) + offset, give or take what the dropped bits add.
        unit = 1 << self.dropped_bits
        offset = int(query.sum()) * self.lowest + (unit - 1) / 2 * int(query.sum()) \
            - unit * ((1 << SLICED_BITS) - 1) * int(factor[query < 0].sum())
        slack = float(np.sqrt((query.astype(float) ** 2).sum())) * self.most_dropped * (1 + 1e-9) + 1
        least = 0
        if n > k:
            least = _kth_highest(score, rows, k) - int(2 * slack / unit) - 1
        if known is not None:
            least = max(least, int((known - offset - slack) // unit))
        at = np.flatnonzero(np.unpackbits(_at_least(score, rows, max(0, least)).view(np.uint8), bitorder="little"))
        return self.ids[at], self.x[at].astype(np.int64) @ query


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query the ``k`` vectors with the highest integer inner product.

    Both frames have vec_id and embedding; component x counts as ``floor(scale * x)``. A query isn't compared
    with vectors of its own vec_id, nor with vectors of another length. Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id. There are fewer rows where fewer vectors exist. Rows take no part
    if their vec_id or vector is null, or the vector is empty or holds a null or non-finite component. Repeated
    vectors each count; of several queries with one vec_id the smallest vector is used.
    """
    index = build_index(vectors, scale)
    number = F.monotonically_increasing_id()
    queries = stored(queries.where(usable("embedding") & F.col("vec_id").isNotNull())
                     .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
                     .withColumn("number", number), "queries")
    passes = -(-queries.count() // _QUERIES_AT_ONCE)
    found = [_search(index, queries.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == i), k, scale)
             for i in range(passes)] or [_search(index, queries, k, scale)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, queries: DataFrame, k: int, scale: int) -> DataFrame:
    """The ``k`` best vectors that each task finds for each query: query_id, vec_id, score."""
    rows = queries.select("vec_id", "embedding").toArrow()
    wanted = [(i, integer_rows(pa.array([v]), scale)[0])
              for i, v in zip(rows["vec_id"].to_pylist(), rows["embedding"].to_pylist())]
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch.slice(row, 1).to_pylist()[0])
                for query_id, query in shared.value:
                    if len(query) != block.width:
                        continue
                    ids, scores = best.get(query_id, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    more = block.best(query_id, query, k, int(scores[-1]) if len(scores) == k else None)
                    best[query_id] = _first(np.concatenate((ids, more[0])), np.concatenate((scores, more[1])), k)
        for query_id, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)],
                                             ["query_id", "vec_id", "score"])

    return index.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = load(spark, sf_dir, "embeddings")
    return top_k_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
