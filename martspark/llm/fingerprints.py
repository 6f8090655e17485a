"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by a rule that looks only at a few neighbouring symbols: deterministic coin
tossing turns the symbols into labels from 0 to 5 that differ between neighbours, and a phrase begins
where a label is higher than those beside it. Each phrase gets a name, and the names are parsed again
in the same way. So equal passages get equal phrase names away from their ends, wherever they stand
and whatever surrounds them. The fingerprint samples the names of phrases some thirty bytes long, and a few
of those some ten bytes long, which tell more about short texts; the share of equal samples estimates how
much of two texts is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.llm.text_arrays import Texts, chunks, mixed

#: Samples in a fingerprint; each is one byte, two hexadecimal digits.
SAMPLES = 128
#: After each parsing, how many of the samples its phrases give; the same for texts of every size.
_LEVEL_SAMPLES = (0, 16, 112)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _toss(before: np.ndarray, here: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which two symbols differ, plus that bit of the second one."""
    differ = before ^ here
    low = differ & (~differ + differ.dtype.type(1))
    place = np.bitwise_count(low - low.dtype.type(1))
    return (2 * place + ((here & low) != 0)).astype(np.uint8)


def _toss_table(n: int) -> np.ndarray:
    """``_toss`` for all pairs of symbols under n; equal symbols, which don't meet, give 0."""
    before, here = np.divmod(np.arange(n * n, dtype=np.uint16), np.uint16(n))
    return np.where(before == here, 0, _toss(before, here)).astype(np.uint8).reshape(n, n)


_TOSS_AGAIN = _toss_table(128)


def parse_phrases(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every text, and the text of each. Texts stand one after another."""
    if not len(symbols):
        return symbols, text
    # A run of one symbol becomes a symbol of its own, so that neighbours differ.
    head = np.ones(len(symbols), dtype=bool)
    head[1:] = (symbols[1:] != symbols[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(head)
    run = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    symbols, text = symbols[at], text[at]
    symbols = np.where(run > 1, mixed(symbols + run * _STEP), symbols)

    first = np.ones(len(symbols), dtype=bool)
    first[1:] = text[1:] != text[:-1]
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    label = _toss(before, symbols)
    for _ in range(3):
        left = np.concatenate((label[:1], label[:-1]))
        label = _TOSS_AGAIN[np.where(first, label ^ 1, left), label]

    rises = first.copy()
    rises[1:] |= label[1:] > label[:-1]
    falls = np.ones(len(label), dtype=bool)
    falls[:-1] = (label[1:] <= label[:-1]) | first[1:]
    starts = np.flatnonzero(first | (rises & falls))
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    return mixed(np.add.reduceat(mixed(symbols + (place.astype(np.uint64) + np.uint64(1)) * _STEP), starts)), text[starts]


def _samples(texts: Texts) -> np.ndarray:
    """One row of ``SAMPLES`` bytes per text; 0 marks a sample without a phrase."""
    size = np.diff(texts.offsets)
    names, text = texts.data.astype(np.uint64) + np.uint64(1), np.repeat(np.arange(len(texts)), size)
    taken, cells, first = [], [], 0
    for samples in _LEVEL_SAMPLES:
        names, text = parse_phrases(names, text)
        if samples:
            taken.append(mixed(names))
            cells.append(text * SAMPLES + first + (taken[-1] % np.uint64(samples)).astype(np.int64))
            first += samples
    # Each sample is the phrase with the lowest name among those that fall to it.
    names, cell = np.concatenate(taken), np.concatenate(cells)
    order = np.lexsort((names, cell))
    cell, names = cell[order], names[order]
    lowest = np.ones(len(cell), dtype=bool)
    lowest[1:] = cell[1:] != cell[:-1]
    out = np.zeros(len(texts) * SAMPLES, dtype=np.uint8)
    out[cell[lowest]] = (names[lowest] >> np.uint64(20)) % np.uint64(255) + np.uint64(1)
    return out.reshape(-1, SAMPLES)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as hexadecimal digits; equal texts have equal ones.

    A null text has the fingerprint of an empty one, which is all zeros.
    """

    @F.arrow_udf("string")
    def of_texts(column: pa.Array) -> pa.Array:
        rows = [s.tobytes().hex() for part in chunks(column, lower=False) for s in _samples(part)]
        return pa.array(rows, pa.string())

    return of_texts(text)


def likeness(one: Column, other: Column) -> Column:
    """The share of samples that two fingerprints have in common, from 0 to 1; two empty texts give 1."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.array([bytes.fromhex(x) for x in column.to_pylist()], dtype=f"V{SAMPLES}")
                .view(np.uint8).reshape(-1, SAMPLES) for column in (a, b))
        filled = ((a > 0) | (b > 0)).sum(axis=1)
        return pa.array(np.where(filled == 0, 1.0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(filled, 1)))

    return compare(one, other)


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited_text``, and compare the first with the second and ``next_text``.

    Adds fingerprint, edited_fingerprint, near_edited and near_next, and drops the three texts.
    """
    marked = documents.withColumns({
        "fingerprint": fingerprint(F.col("text")),
        "edited_fingerprint": fingerprint(F.col("edited_text")),
        "_next": fingerprint(F.col("next_text"))}).drop("text", "edited_text", "next_text")
    return marked.withColumns({
        "near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
        "near_next": likeness(F.col("fingerprint"), F.col("_next"))}).drop("_next")
