"""Shared lines against a plain count in Python."""

import random
from collections import defaultdict

from martspark.llm.line_dedup import drop_shared_lines
from tests.llm.texts import DOCUMENT, prose

SPACES = " \t\n\x0b\x0c\r"


def _expected(rows):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_equals_plain_count(spark):
    rng = random.Random(6)
    lines = [prose(rng, n) for n in (1, 3, 4, 5, 6, 7, 8, 9) * 3] + ["", " ", "é" * 19, "é" * 20, "\x0b" + "x" * 20]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(lines)) + rng.choice(["", "\r"])
                       for _ in range(rng.randrange(12))) for _ in range(60)]
    rows = list(enumerate(texts + [None, "", "\n", "\n\n", "x" * 20 + "\n" + "x" * 20]))
    found = drop_shared_lines(spark.createDataFrame(rows, DOCUMENT).repartition(3))
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == _expected(rows)


def test_repeated_rows_missing_ids_and_own_columns(spark):
    line = "a line of more than twenty characters"
    rows = [(1, line, "a"), (2, line, "b"), (2, line, "b"), (None, line, "c"), (1, line + "!", "d")]
    found = drop_shared_lines(spark.createDataFrame(rows, DOCUMENT + ", n_lines string"))
    assert sorted((r["doc_id"] or 0, r["text"], r["n_lines"]) for r in found.collect()) == [
        (0, "", 1), (1, "", 1), (1, line + "!", 1), (2, line, 1), (2, line, 1)]
    assert drop_shared_lines(spark.createDataFrame([], DOCUMENT)).count() == 0
