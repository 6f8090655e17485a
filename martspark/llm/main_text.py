"""The main text of web pages, without what a host repeats around it.

The markup settles part of a page: menus, footers, forms and the like are furniture. For the rest, each
host has a suffix array: the token streams of its pages, with every position standing for the text that
follows it. Suffixes that begin with the same long run of tokens on distinct pages are next to each other
in it, so that run is boilerplate. Blocks that such runs cover go; unique ones stay.

In text that the markup says nothing about, a run on two pages is enough. Articles also quote and repeat
each other, so inside an article or main element a run has to stand on most pages of the host.

Suffixes are compared on their first tokens only, as a longer run is a row of such matches. Spark groups
them by host and run, so that a host of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.common import load, stored
from martspark.llm.html_blocks import Block, blocks_of
from martspark.llm.text_arrays import chunks, mixed
from martspark.llm.url_filters import with_host_and_path

#: Tokens that a run repeated on several pages of a host has at least.
RUN_TOKENS = 6
#: The share of a block's tokens that repeated runs cover if the block is boilerplate.
COVERED = 0.9
#: Different pages of a host that a run inside articles stands on at least, besides being on most of its pages.
ARTICLE_PAGES = 3
#: Rows of two numbers that are sent to all tasks; more are joined by a shuffle.
_BROADCAST_ROWS = 1_000_000
_RUNS = "_page long, host long, run long, at int, content long"


def _runs(batch: pa.RecordBatch, pages: list[list[Block]], place: str) -> pa.RecordBatch:
    """The run of tokens at every position of the pages' text in one kind of place.

    A text of fewer tokens is one run. ``content`` is equal for pages with the same text, which are copies.
    """
    page, at, run, content = ([np.zeros(0, t)] for t in (np.int64, np.int32, np.uint64, np.uint64))
    for part in chunks(pa.array([" ".join(b.text for b in blocks if b.place == place) for blocks in pages], pa.string())):
        runs, text = part.shingles(RUN_TOKENS)
        if len(runs):
            starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            size = np.diff(np.append(starts, len(text)))
            position = np.arange(len(text)) - np.repeat(starts, size)
            whole = np.bitwise_xor.reduceat(mixed(runs + position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts)
            page.append(text + part.first)
            at.append(position.astype(np.int32))
            run.append(runs)
            content.append(np.repeat(whole, size))
    page = pa.array(np.concatenate(page))
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(page), batch.column(1).take(page), pa.array(np.concatenate(run).view(np.int64)),
         pa.array(np.concatenate(at)), pa.array(np.concatenate(content).view(np.int64))],
        ["_page", "host", "run", "at", "content"])


def _on_most_pages(runs: pa.RecordBatch, hosts: np.ndarray) -> pa.RecordBatch:
    """One row, with -1 for ``at``, for each run on more than half of its host's pages; ``hosts`` has that of every page.

    A run on most pages of a host is on most of them in at least one batch, however the pages are dealt.
    """
    host, run = (runs.column(k).to_numpy() for k in (1, 2))
    page = np.cumsum(runs.column(3).to_numpy() == 0)
    order = np.lexsort((page, run, host))
    host, run, page = host[order], run[order], page[order]
    new_run = np.ones(len(run), dtype=bool)
    new_run[1:] = (run[1:] != run[:-1]) | (host[1:] != host[:-1])
    new_page = new_run.copy()
    new_page[1:] |= page[1:] != page[:-1]
    starts = np.flatnonzero(new_run)
    on = np.add.reduceat(new_page.astype(np.int64), starts) if len(starts) else starts
    names, pages = np.unique(hosts, return_counts=True)
    often = starts[2 * on > pages[np.searchsorted(names, host[starts])]] if len(starts) else starts
    return runs.take(pa.array(order[often])).set_column(3, "at", pa.array(np.full(len(often), -1, np.int32)))


def _repeated_runs(pages: DataFrame) -> DataFrame:
    """Per page (``_page``), where repeated runs of its host begin in its open text and in its articles."""
    pages = pages.select("_page", F.xxhash64("host").alias("host"), "html")

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [blocks_of(html or "") for html in batch.column(2).to_pylist()]
            yield _runs(batch, blocks, "open")
            yield _on_most_pages(_runs(batch, blocks, "content"), batch.column(1).to_numpy())

    def articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _runs(batch, [blocks_of(html or "") for html in batch.column(2).to_pylist()], "content")

    found = stored(pages.mapInArrow(first_look, _RUNS), "page-runs")
    open_runs = found.where("at >= 0")
    repeated = (open_runs.groupBy("host", "run").agg(F.min("content").alias("a"), F.max("content").alias("b"))
                .where("a != b").select("host", "run"))
    places = open_runs.join(repeated, ["host", "run"]).select("_page", F.col("at").alias("open"), F.lit(None).cast("int").alias("main"))

    sizes = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= ARTICLE_PAGES)
    likely = stored(found.where("at < 0").select("host", "run").distinct().join(sizes, "host"), "likely-runs")
    n = likely.count()
    if n:
        small = F.broadcast if n <= _BROADCAST_ROWS else lambda table: table
        hosts = small(likely.select("host").distinct())
        inside = stored(pages.join(hosts, "host", "left_semi").select("_page", "host", "html").mapInArrow(articles, _RUNS)
                        .join(small(likely), ["host", "run"]), "article-runs")
        # Repeated rows count as pages of their own here, as they do in the size of the host.
        text = ["host", "run", "pages", "content"]
        most = (inside.groupBy(*text, "_page", "at").agg(F.count("*").alias("rows"))
                .groupBy(*text, "_page").agg(F.max("rows").alias("rows"))
                .groupBy(*text).agg(F.sum("rows").alias("rows"))
                .groupBy("host", "run", "pages").agg(F.sum("rows").alias("rows"), F.count("*").alias("texts"))
                .where(f"2 * rows > pages and texts >= {ARTICLE_PAGES}").select("host", "run"))
        places = places.union(inside.join(most, ["host", "run"]).select("_page", F.lit(None).cast("int"), "at"))
    return places.groupBy(F.col("_page").alias("_found")).agg(
        F.collect_set("open").alias("_open"), F.collect_set("main").alias("_main"))


def _boilerplate(blocks: list[tuple[int, Block]], runs: list[int] | None) -> set[int]:
    """The numbers of those blocks that the runs beginning at the given tokens cover."""
    if not runs:
        return set()
    ends = np.cumsum([b.text.count(" ") + 1 for _, b in blocks])
    covered = np.zeros(ends[-1] + RUN_TOKENS, dtype=bool)
    for k in range(RUN_TOKENS):
        covered[np.array(runs) + k] = True
    sums = np.append(0, np.cumsum(covered))
    starts = np.append(0, ends[:-1])
    full = sums[ends] - sums[starts] >= COVERED * (ends - starts)
    return {number for (number, _), gone in zip(blocks, full) if gone}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the blocks of the main text joined by empty lines, and its length ``n_chars``.

    ``pages`` has page_id, url and html. Marked furniture is left out, and so are blocks that consist of text
    repeated on pages of the host with other text: on any two pages, or for blocks inside an article or main
    element, on most pages of the host. Should that leave nothing of a page, its repeated blocks stay. A null
    html is an empty page with an empty text; no page is dropped, and repeated rows get the same text.
    """
    pages = with_host_and_path(pages).withColumn("_page", F.xxhash64("page_id", "url", "html"))
    marked = pages.drop("path", "host", "text", "n_chars").join(
        _repeated_runs(pages), F.col("_page") == F.col("_found"), "left").drop("_page", "_found")

    @F.arrow_udf("string")
    def main_text(html: pa.Array, open_runs: pa.Array, article_runs: pa.Array) -> pa.Array:
        texts = []
        for page, *runs in zip(html.to_pylist(), open_runs.to_pylist(), article_runs.to_pylist()):
            blocks = [(k, b) for k, b in enumerate(blocks_of(page or "")) if b.place != "furniture"]
            gone = set()
            for place, at in zip(("open", "content"), runs):
                gone |= _boilerplate([(k, b) for k, b in blocks if b.place == place], at)
            texts.append("\n\n".join([b.text for k, b in blocks if k not in gone] or [b.text for _, b in blocks]))
        return pa.array(texts, pa.string())

    return (marked.withColumn("text", main_text("html", "_open", "_main")).drop("_open", "_main")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(load(spark, sf_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", "n_chars")
