"""Packing documents into training sequences of a fixed number of tokens.

Pieces go in by falling length. Among the open sequences with room, a piece takes the kind of gap
that leaves the sum of squared counts of open sequences per gap smallest, which keeps many different
gaps on offer; a sequence is opened only when nothing has room.

Pieces of one length are interchangeable, so the packing is worked out on the number of pieces of
each length alone: a table no longer than a sequence, whatever the size of the corpus. For a large
corpus a plan for a bounded number of pieces is used many times over, and the rest is planned anew.
Spark then numbers the pieces of each length and gives every piece the place with its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.llm.text_arrays import chunks
from martspark.llm.tokens import default_tokenizer, worker_encoder

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Pieces planned one by one.
PLANNED_PIECES = 200_000


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut into pieces that fit a sequence.

    Returns doc_id, piece (from 0), start, length, and ids as little-endian 32-bit integers. Only
    documents of more than ``capacity`` tokens are cut: into full pieces, of which the first may be
    shorter. A null text is an empty one and gives one piece with the end id.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            for part in chunks(batch.column(1), lower=False):
                ids, bounds = encoder.encode(part)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                total = np.diff(bounds)
                count = -(-total // capacity)
                doc = np.repeat(np.arange(len(part)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                end = total[doc] - (count[doc] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                cuts = np.append(bounds[doc] + start, bounds[-1]) * ids.itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + part.first)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(end - start),
                     pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts.astype(np.int32)),
                                                                   pa.py_buffer(ids.astype("<i4"))])],
                    ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of each length n: length, rank in the length, sequence, offset."""
    capacity = len(counts) - 1
    open_with = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    lengths = np.repeat(np.arange(capacity, -1, -1), counts[::-1])
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, n in enumerate(lengths.tolist()):
        # Filling a gap g changes the sum of squares by 2 * (open_with[g - n] - open_with[g]) + 2;
        # full sequences aren't open, so filling one up changes it by 1 - 2 * open_with[n].
        change = 2 * (open_with[:capacity + 1 - n] - open_with[n:]) + 2
        change[0] = 1 - 2 * open_with[n]
        change[open_with[n:] == 0] = never
        left = int(change.argmin())
        if change[left] == never:
            at, left = opened, capacity - n
            opened += 1
        else:
            at = waiting[left + n].pop()
            open_with[left + n] -= 1
        sequence[i], offset[i] = at, capacity - left - n
        if left:
            waiting[left].append(at)
            open_with[left] += 1
    rank = np.arange(len(lengths)) - np.searchsorted(-lengths, -lengths)
    return pd.DataFrame({"length": lengths, "slot": rank, "sequence": sequence, "offset": offset})


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, using as few sequences as possible.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); other columns are carried along, so
    leave out what isn't needed. The pieces of a sequence lie in it without gaps from offset 0.
    Repeated rows are packed one by one. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    groups = int(16 + counts.sum() // 1_000_000)

    plans, rounds, base, taken = [], [], 0, np.zeros(capacity + 1, dtype=np.int64)
    while (rest := counts - taken).any():
        copies = int(-(-rest.sum() // PLANNED_PIECES))
        plan = plan_sequences(rest // copies)
        rounds += [(n, int(taken[n]), copies, base, len(plans)) for n in np.flatnonzero(rest // copies).tolist()]
        plans.append(plan.assign(round=len(plans)))
        base += (int(plan["sequence"].max()) + 1) * copies
        taken = taken + rest // copies * copies
    places = spark.createDataFrame(pd.concat(plans) if plans else [],
                                   "length long, slot long, sequence long, offset long, round int")
    # One row per length: from which number on which round's plan holds.
    by_length = (spark.createDataFrame(rounds, "length long, taken long, copies long, base long, round int")
                 .groupBy("length").agg(F.array_sort(F.collect_list(
                     F.struct("taken", "copies", "base", "round"))).alias("_rounds")))

    # Number the pieces of each length: within groups of bounded size, then across the groups.
    numbered = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    number = F.col("_before") + F.row_number().over(within) - 1
    placed = (numbered.join(sizes, ["length", "_group"]).withColumn("_number", number)
              .join(F.broadcast(by_length), "length")
              .withColumn("_round", F.element_at(F.filter("_rounds", lambda x: x["taken"] <= F.col("_number")), -1))
              .withColumn("_at", F.col("_number") - F.col("_round.taken"))
              .withColumns({"slot": F.expr("_at div _round.copies"), "round": F.col("_round.round")})
              .join(places, ["round", "length", "slot"]))
    sequence = F.col("_round.base") + F.col("sequence") * F.col("_round.copies") + F.col("_at") % F.col("_round.copies")
    return placed.select(*pieces.columns, sequence.alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the texts of ``documents``: per piece its document, span of tokens, sequence and offset.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers, to check a
    later encoding against.
    """
    pieces = token_pieces(documents, tokenizer_file or default_tokenizer())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1024 tokens."""
    return pack_documents(load(spark, sf_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
