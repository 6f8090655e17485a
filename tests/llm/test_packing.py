"""Every token lies in one sequence, and there are few sequences."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from martspark.llm.packing import pack_documents, pack_pieces
from martspark.llm.tokens import default_tokenizer
from tests.llm.texts import DOCUMENT, prose


def _assert_gapless(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_few_sequences(spark):
    rng = random.Random(2)
    rows = [(i, 0, rng.choice([rng.randrange(1, 101), rng.randrange(1, 30)])) for i in range(3000)] + [(7, 0, 50)] * 100
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long"), capacity=100).collect()
    assert len(packed) == len(rows)
    assert _assert_gapless(packed, 100) <= -(-sum(r[2] for r in rows) // 100) + 1


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "  two  spaces\n\n\tand\u00a0more \u3000x ", "<|endoftext|> ok", "\U0001f600 d'été's 12 345",
             prose(rng, 3000), prose(rng, 500)]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).collect()
    _assert_gapless(rows, 1024)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        n = -(-len(ids) // 1024)
        assert sum(d == doc for d, _ in pieces) == n
        at = 0
        for k in range(n):
            r = pieces[doc, k]
            assert r["start"] == at and (k == 0 or r["length"] == 1024)
            at += r["length"]
            assert r["ids_crc32"] == crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], DOCUMENT)).count() == 0
