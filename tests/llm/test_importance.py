"""Features, weights, scores and ranks equal those of a plain version without Spark."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from martspark.llm.importance import feature_buckets, resample
from tests.llm.texts import prose

ROW = "doc_id long, text string, rank string"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _plain(rows, target, percent):
    corpus, wanted = (Counter(b for t in texts for b in _features(t)[1]) for texts in ([t for _, t, _ in rows], target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
            for b in range(10_000)]
    out = []
    for doc_id, text, _ in rows:
        n_words, found = _features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    enough = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[:percent * len(enough) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


def _run(spark, rows, target, percent):
    got = resample(spark.createDataFrame(rows, ROW).repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    return sorted((tuple(r) for r in got.collect()), key=repr)


def test_same_as_plain_version(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(1, 80)), None) for i in range(300)]
    rows += [(1000 + i, t, "x") for i, t in enumerate([
        None, "", " \n", "one", "Ünïcode ÀÉ École 中文 \U0001f600 ok " * 9, "a\x00b\x7fc d-e_f'g 12 3.4 " * 5, "  x " * 30,
        prose(rng, 40_000), "same " * 50, "same " * 50])]
    target = [prose(rng, 50), None, "", "École 12 same"]
    assert _run(spark, rows, target, 25) == _plain(rows, target, 25)
    assert _run(spark, rows, [], 100) == _plain(rows, [], 100)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "word and another " * 10
    rows = [(5, text, None)] * 3 + [(None, text, None), (6, "short", None)]
    got = resample(spark.createDataFrame(rows, ROW), spark.createDataFrame([("word",)], "text string"), 100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4] and len(got) == 5
    assert _run(spark, [], ["word"], 25) == []


def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(9)
    rows = [(i, ("rain wind storm cloud " if i < 50 else "bread flour oven salt ") * 8 + prose(rng, 10), None) for i in range(500)]
    got = _run(spark, rows, ["storm cloud rain wind storm cloud"] * 20, 10)
    # 50 documents are drawn; by chance, five of them would be like the target.
    assert sum(1 for r in got if r[4] and r[0] < 50) >= 25


def test_words_have_the_places_of_the_text():
    assert feature_buckets("Ab-ab", 1 << 32)[1].tolist() == [crc32(b"ab"), crc32(b"ab"), crc32(b"ab ab")]
