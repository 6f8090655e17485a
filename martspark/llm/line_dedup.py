"""Line dedup: drop lines that many documents share, keeping one copy of each.

Most lines of a corpus occur once, and shuffling them all to find that out would be wasteful. Two
Bloom filters are filled in one pass: keys seen once, and keys seen again. Only lines that the second
filter knows can be repeated; those few are shuffled, as 128-bit hashes, to be counted exactly and
to choose the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.llm.text_arrays import SPACE, Texts, chunks

#: Positions in each filter. The filters never grow: in a corpus with far more lines, more lines
#: are suspected and counted, and the result is the same.
FILTER_BITS = 1 << 26
_BLOCK = 1 << 16


def _line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number and two hashes of every line whose key has ``min_chars`` code points.

    A key is the line without the white space at its ends, A-Z lower-cased.
    """
    data, offsets = texts.data, texts.offsets
    breaks = np.flatnonzero(data == 10)
    text = np.concatenate((np.arange(len(texts)), np.searchsorted(offsets, breaks, side="right") - 1))
    starts, order = np.concatenate((offsets[:-1], breaks + 1)), None
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    last = np.append(text[1:] != text[:-1], True)
    ends = np.where(last, offsets[text + 1], np.append(starts[1:], 1) - 1)
    number = np.arange(len(text)) - np.searchsorted(text, text)
    solid = np.flatnonzero(~SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    use = np.flatnonzero(b > a)
    starts, ends = solid[a[use]], solid[b[use] - 1] + 1
    points = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    long = points[ends] - points[starts] >= min_chars
    use, starts, ends = use[long], starts[long], ends[long]
    # The second hash reads the key without its first byte, and knows that byte from the first.
    first = texts.hash_spans(starts, ends)
    second = texts.hash_spans(starts + 1, ends) ^ (first << np.uint64(1))
    return text[use], number[use], first, second


def _positions(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64(FILTER_BITS - 1)
    return (first & low).astype(np.int64), ((first >> np.uint64(32)) & low).astype(np.int64)


def seen_again(documents: DataFrame, text: str, min_chars: int) -> np.ndarray:
    """The filter of the line keys that may occur more than once, as packed bits."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Bit 0 of a position is the filter of keys seen once, bit 1 that of keys seen again.
        seen = np.zeros(FILTER_BITS, dtype=np.uint8)
        for batch in batches:
            for part in chunks(batch.column(0)):
                keys, n = np.unique(_line_keys(part, min_chars)[2], return_counts=True)
                a, b = _positions(keys)
                repeated = (n > 1) | (seen[a] & seen[b] & 1 == 1)
                for at in (a, b):
                    seen[at] |= 1
                    seen[at[repeated]] |= 2
        for i, block in enumerate(seen.reshape(-1, 8 * _BLOCK)):
            if block.any():
                once, again = (np.packbits(block & bit, bitorder="little").tobytes() for bit in (1, 2))
                yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "once": [once], "again": [again]})

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        once, again = np.zeros(_BLOCK, dtype=np.uint8), np.zeros(_BLOCK, dtype=np.uint8)
        for x, y in zip(blocks["once"], blocks["again"]):
            x = np.frombuffer(x, dtype=np.uint8)
            again |= np.frombuffer(y, dtype=np.uint8) | (once & x)
            once |= x
        return pd.DataFrame({"block": blocks["block"][:1], "again": [again.tobytes()]})

    # One pair of filters for each core, however many files there are.
    cores = documents.sparkSession.sparkContext.defaultParallelism
    rows = (documents.select(text).coalesce(cores)
            .mapInArrow(fill, "block int, once binary, again binary")
            .groupBy("block").applyInPandas(merge, "block int, again binary").collect())
    found = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in rows:
        found[row["block"] * _BLOCK:(row["block"] + 1) * _BLOCK] = np.frombuffer(row["again"], dtype=np.uint8)
    return found


def suspected_lines(documents: DataFrame, again: np.ndarray, text: str, min_chars: int) -> DataFrame:
    """The lines in the filter ``again``: doc_id, text hash, line number, key hashes, and whether it is
    the key's first line in the document."""
    shared = documents.sparkSession.sparkContext.broadcast(again)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for part in chunks(batch.column(2)):
                row, number, first, second = _line_keys(part, min_chars)
                a, b = _positions(first)
                known = (bits[a >> 3] >> (a & 7)) & (bits[b >> 3] >> (b & 7)) & 1 == 1
                row, number, first, second = row[known], number[known], first[known], second[known]
                _, leading = np.unique(np.stack((row.astype(np.uint64), first, second), axis=1), axis=0,
                                       return_index=True) if len(row) else (None, np.zeros(0, dtype=np.int64))
                is_first = np.zeros(len(row), dtype=bool)
                is_first[leading] = True
                at = pa.array(row + part.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(number.astype(np.int32)),
                     pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(is_first)],
                    ["doc_id", "text_hash", "line", "key1", "key2", "is_first"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64(text), text).mapInArrow(
        suspects, f"doc_id {kind}, text_hash long, line int, key1 long, key2 long, is_first boolean")


def drop_shared_lines(documents: DataFrame, text: str = "text", min_chars: int = 20,
                      min_docs: int = 3) -> DataFrame:
    """Remove the lines that at least ``min_docs`` documents share from all but one of them.

    Lines are compared without the white space at their ends and with A-Z lower-cased; those with
    under ``min_chars`` characters stay. The document with the largest doc_id keeps all its copies of
    the line. ``text`` is rewritten; ``n_lines`` (before) and ``n_dropped`` are added and replace
    columns of these names. A null text is one empty line and becomes an empty text, as does a text
    that loses all its lines; no document is dropped. Repeated rows count as documents of their own,
    and all rows with the largest doc_id keep the line. Documents without an id keep a line only if
    no document with an id has it.
    """
    documents = documents.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    suspects = stored(suspected_lines(documents, seen_again(documents, text, min_chars), text, min_chars),
                      "suspected-lines")
    keepers = (suspects.groupBy("key1", "key2")
               .agg(F.sum(F.col("is_first").cast("long")).alias("docs"), F.max("doc_id").alias("keeper"))
               .where(F.col("docs") >= min_docs).drop("docs"))
    drops = (suspects.join(keepers, ["key1", "key2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_set("line").alias("_drops")))
    joined = documents.join(drops, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                            & (F.xxhash64(text) == F.col("_hash")), "left").drop("_doc_id", "_hash")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drops")
    return (joined.withColumn("_lines", F.split(text, "\n"))
            .withColumns({
                text: F.when(F.col("_drops").isNull(), F.col(text)).otherwise(
                    F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")),
                "n_lines": F.size("_lines").cast("long"),
                "n_dropped": F.coalesce(F.size("_drops"), F.lit(0)).cast("long")})
            .drop("_lines", "_drops"))


def shared_lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its lines, how many went because others hold them, and a digest of the rest."""
    return drop_shared_lines(load(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
