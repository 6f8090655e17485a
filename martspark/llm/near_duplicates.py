"""Near duplicates: documents whose word shingles have a high Jaccard similarity, joined exactly.

Every document has its shingles in one order, rare ones first. Two similar documents must share a shingle
among the first few, and more of them if these prefixes are longer. A document that is costly to compare,
as it is long or its prefix would meet many others, gets a longer one and has to share correspondingly more
of it, which costs a few rows and saves many comparisons.

Documents with equal sets are one from the start. In large groups of near copies, all are first compared
with the most typical one. Most of the group is then known to belong together, and only pairs that could
still connect different components are looked at. A 256-bit parity of each set rules out most of those
without reading the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import fresh_name, load, stored
from martspark.llm.text_arrays import Texts, chunks

#: Counters for estimating how many documents share a shingle, one byte each: one for so many bytes of text, within
#: these bounds. They are sent to all tasks.
_LEAST_COUNTERS, _MOST_COUNTERS, _TEXT_PER_COUNTER = 1 << 16, 1 << 25, 64
#: Bytes of text that one task counts.
_TEXT_PER_TASK = 1 << 28
#: For so many shingles of a document, it has to share one more of its prefix.
_PER_MATCH = 50
#: Rows of two or three numbers that are sent to all tasks; more are joined by a shuffle.
_BROADCAST_ROWS = 1_000_000


def _sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text."""
    shingles, text = texts.shingles(width)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(bounds, bounds[1:]):
        yield np.unique(shingles[a:b])


def shingle_frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """Per counter, how many shingles of all documents fall to it, or 255 if there are more.

    There are about as many counters as different shingles, up to ``_MOST_COUNTERS``, so that a shingle that only one
    document has is told from one that several share. Each task counts some hundred megabytes of text, and the counts
    are added up block by block.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(max(_LEAST_COUNTERS, 1 << (size // _TEXT_PER_COUNTER).bit_length()), _MOST_COUNTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, dtype=np.uint8)
        for batch in batches:
            for part in chunks(batch.column(0)):
                at, n = np.unique(part.shingles(width)[0] & np.uint64(counters - 1), return_counts=True)
                at = at.astype(np.int64)
                total[at] = np.minimum(total[at] + n, 255)
        for i, block in enumerate(total.reshape(-1, _LEAST_COUNTERS)):
            if block.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "counts": [block.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a block come one after another.
        at, total = None, np.zeros(_LEAST_COUNTERS, dtype=np.uint8)
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if block != at:
                    if at is not None:
                        yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "counts": [total.tobytes()]})
                    at, total = block, np.zeros(_LEAST_COUNTERS, dtype=np.uint8)
                more = np.frombuffer(counts.as_buffer(), dtype=np.uint8)
                total = np.where(total > 255 - more, 255, total + more).astype(np.uint8)
        if at is not None:
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "counts": [total.tobytes()]})

    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, size // _TEXT_PER_TASK)
    rows = (documents.select("text").coalesce(tasks).mapInArrow(count, "block int, counts binary")
            .repartition("block").sortWithinPartitions("block").mapInArrow(add, "block int, counts binary").toLocalIterator())
    out = np.zeros(counters, dtype=np.uint8)
    for row in rows:
        out[row["block"] * _LEAST_COUNTERS:(row["block"] + 1) * _LEAST_COUNTERS] = np.frombuffer(row["counts"], dtype=np.uint8)
    return out


def _prefix(shingles: np.ndarray, frequency: np.ndarray, even: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The rarest shingles that a similar document must share some of, how many, and how common all are."""
    n = len(shingles)
    often = frequency[(shingles & np.uint64(len(frequency) - 1)).astype(np.int64)].astype(np.int64)
    order = np.lexsort((shingles, often))
    least = -(-percent * n // 100)
    # What the prefix would meet beyond an even share of the counters, in documents per shingle.
    met = (often[order[:n - least + 1]] - even).clip(0).mean()
    matches = min(1 + int(np.log10(1 + met)) + n // _PER_MATCH, least)
    return shingles[order[:n - least + matches]], matches, int(often.mean())


def describe_sets(documents: DataFrame, frequency: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document: size, 128-bit hash and parity of its shingle set, and its prefix."""
    shared, even = documents.sparkSession.sparkContext.broadcast(frequency), float(frequency.mean())
    names = ["doc_id", "n", "set1", "set2", "parity", "prefix", "matches", "common"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in batches:
            for part in chunks(batch.column(1)):
                rows = []
                for s in _sets(part, width):
                    prefix, matches, common = _prefix(s, often, even, percent) if len(s) else (s, 0, 0)
                    parity = np.packbits(np.bincount((s >> np.uint64(20) & np.uint64(255)).astype(np.int64),
                                                     minlength=256) & 1).view(np.int64)
                    mix = (s ^ (s >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
                    rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                                 int((mix ^ (mix >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64)),
                                 parity, prefix.view(np.int64), matches, common))
                n, set1, set2, parity, prefix, matches, common = zip(*rows)
                lists, longs = pa.list_(pa.int64()), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array(n, longs), pa.array(set1, longs),
                     pa.array(set2, longs), pa.array(parity, lists), pa.array(prefix, lists),
                     pa.array(matches, pa.int32()), pa.array(common, longs)], names)

    return documents.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, set1 long, set2 long, parity array<long>, prefix array<long>, "
                  "matches int, common long")


def _small(table: DataFrame) -> DataFrame:
    """A stored table, to be broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose whole sets are similar; b should have fewer different ids."""
    pairs = _small(stored(pairs, "candidates"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)),
                     pa.array([s.view(np.int64) for s in _sets(part, width)], pa.list_(pa.int64()))],
                    ["id", "shingles"])

    one, other = (documents.select("doc_id", "text").join(pairs.select(F.col(side).alias("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(sets, "id long, shingles array<long>").toDF(side, f"set_{side}") for side in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return stored(one.join(pairs, "a").join(other, "b").where(100 * common >= percent * union)
                  .select("a", "b"), "links")


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) is connected with: id, component."""
    edges = stored(links.union(links.select("b", "a")).toDF("id", "near").distinct(), "edges")
    labels = stored(edges.groupBy("id").agg(F.least("id", F.min("near")).alias("component")), "components")
    while True:
        near = edges.join(labels.toDF("near", "label"), "near").groupBy("id").agg(F.min("label").alias("label"))
        lower = labels.join(near, "id").select("id", F.least("component", "label").alias("component"))
        # Take over the component of the own component, which halves long chains.
        jumped = stored(lower.join(labels.toDF("component", "next"), "component")
                        .select("id", F.least("component", "next").alias("component")), "components")
        if not jumped.join(labels.toDF("id", "old"), "id").where("component != old").limit(1).count():
            return jumped
        labels = jumped


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct shingles of ``width`` words and its component.

    ``documents`` has doc_id and text. Words are separated by white space, with A-Z lower-cased; a text of
    fewer words is one shingle. Two documents are linked when the shingles they share are at least
    ``percent`` of all that either has, and ``component_id`` is the smallest doc_id reachable by links.
    Texts without words, also null ones, are linked with nothing. Rows without doc_id are left out.
    Rows that repeat a doc_id with another text are one document with several sets.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(describe_sets(documents, shingle_frequencies(documents, width), width, percent), "sets")
    filled = sets.where("n > 0")
    # One document stands for all with the same set.
    same_set = ["n", "set1", "set2"]
    first = stored(filled.groupBy(*same_set).agg(F.min("doc_id").alias("id")), "first-copies")
    copies = _small(stored(filled.select("doc_id", *same_set).join(first, same_set).where("doc_id != id")
                           .select("doc_id", "set1").distinct(), "copies"))
    posts = filled.join(copies, ["doc_id", "set1"], "left_anti").select(
        F.explode("prefix").alias("shingle"), F.col("doc_id").alias("id"), "common")
    facts = filled.groupBy(F.col("doc_id").alias("id")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("matches").alias("matches"),
        F.min_by("parity", "set1").alias("parity"), F.count("*").alias("rows"))
    # The document with the most common shingles stands for all that share a prefix shingle.
    lists = stored(posts.groupBy("shingle").agg(F.count("*").alias("docs"), F.max(F.struct("common", "id")).alias("hub"))
                   .where("docs > 1").select("shingle", F.col("hub.id").alias("hub")), "shared-shingles")
    met = stored(posts.drop("common").join(_small(lists), "shingle"), "met-prefixes")

    def may_link(x: str, y: str) -> str:
        """SQL: the sizes allow a link, and so does the number of shingles that only one set has."""
        differ = " + ".join(f"bit_count({x}.parity[{i}] ^ {y}.parity[{i}])" for i in range(4))
        return (f"100 * least({x}.most, {y}.most) >= {percent} * greatest({x}.least, {y}.least) and "
                f"({x}.rows > 1 or {y}.rows > 1 or "
                f"({differ}) * {100 + percent} <= ({x}.most + {y}.most) * {100 - percent})")

    to_hub = (met.where("id != hub").groupBy("id", "hub").agg(F.count("*").alias("shared")).alias("p")
              .join(facts.alias("x"), F.expr("p.id = x.id")).join(facts.alias("y"), F.expr("p.hub = y.id"))
              .where("shared >= least(x.matches, y.matches) and " + may_link("x", "y"))
              .select(F.col("p.id").alias("a"), F.col("p.hub").alias("b")))
    links = _verified(to_hub, documents, width, percent)
    # What is left are links between different components that share a prefix shingle.
    marked = stored(met.drop("hub").join(connected(links), "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "marked-prefixes")
    open_lists = stored(marked.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low != high").select("shingle"), "open-shingles")
    rest = marked.join(_small(open_lists), "shingle", "left_semi").join(facts, "id")
    x, y = rest.alias("x"), rest.alias("y")
    across = (x.join(y, F.expr("x.shingle = y.shingle and x.id < y.id and x.component != y.component and "
                               + may_link("x", "y")))
              .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
              .agg(F.count("*").alias("shared"), F.min(F.least("x.matches", "y.matches")).alias("needed"))
              .where("shared >= needed").select("a", "b"))
    parts = connected(links.union(_verified(across, documents, width, percent)))
    groups = first.join(parts, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", *same_set).join(groups, same_set, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` without near copies: the smallest doc_id of each component stays.

    See ``near_duplicates`` for what is compared, but different texts of one doc_id are documents of their own
    here. Texts without words and rows without doc_id all stay; of rows with equal doc_id and text, one stays.
    """
    columns, key = documents.columns, "doc_id"
    known = documents.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").limit(1).count():
        # Numbers in the order of the ids stand for the texts.
        key = fresh_name(documents, "_number")
        order = [F.col("doc_id").cast("long"), F.xxhash64("text")]
        numbered = (known.dropDuplicates(["doc_id", "text"]).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(key, F.monotonically_increasing_id()))
        documents = stored(numbered.unionByName(documents.where("doc_id is null").withColumn(key, F.lit(None).cast("long"))),
                           "numbered-texts")
    found = near_duplicates(documents.select(F.col(key).alias("doc_id"), "text"), width, percent)
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    return documents.join(copies, key, "left_anti").select(*columns)


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their 3-word shingles."""
    return near_duplicates(load(spark, sf_dir, "documents"), width=3, percent=90)
