"""The plain measures against Python, and the verdict on wording."""

import random
import re

from martspark.llm import quality
from martspark.llm.quality import judge_quality
from tests.llm.texts import DOCUMENT, prose


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_measures(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "a", "a a a a a", "a b c a b c", "x\nx\n x\n\nx", "é & #1\x0b<b>\u00a0c", prose(rng, 60),
             "\n".join([prose(rng, 12)] * 3 + [prose(rng, 40)]), prose(rng, 3000)]
    rows = list(enumerate(texts))
    found = judge_quality(spark.createDataFrame(rows, DOCUMENT), spark.createDataFrame([], "doc_id long"))
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in found.collect()}
    assert got == {d: _measures(t) for d, t in rows}
    assert found.where("kept = base_failed").count() == 0


def test_foreign_wording_is_rejected(spark):
    rng = random.Random(5)
    good = [(i, prose(rng, 100), "own") for i in range(300)]
    bad = [(1000 + i, " ".join(f"zq{rng.randrange(40)}" for _ in range(100)), "own") for i in range(60)]
    documents = spark.createDataFrame(good + bad + bad[:1], DOCUMENT + ", score string")
    judged = judge_quality(documents, spark.createDataFrame([(i,) for i in range(0, 300, 2)] + [(None,)], "doc_id long"))
    assert judged.where("doc_id >= 1000 and kept").count() == 0
    assert judged.where("doc_id < 1000 and kept").count() >= 290
    assert judge_quality(documents.limit(0), documents.select("doc_id").limit(0)).count() == 0


def test_threshold_comes_from_all_trusted_documents(spark, monkeypatch):
    # The wording is learned from a few documents only; of all others hardly any may be rejected.
    monkeypatch.setattr(quality, "TRUSTED_SAMPLE", 5)
    rng = random.Random(15)
    documents = spark.createDataFrame([(i, prose(rng, rng.choice([55, 70, 400]))) for i in range(600)], DOCUMENT)
    judged = judge_quality(documents, documents.select("doc_id")).selectExpr("kept", "xxhash64(doc_id, 'held out') % 2 = 0 as held_out")
    held_out = judged.where("held_out")
    assert held_out.count() > 200
    assert held_out.where("not kept").count() <= quality.TRUSTED_LOSS * held_out.count()
