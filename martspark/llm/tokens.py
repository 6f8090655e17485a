"""Token ids of whole columns of text, by a stored byte-level tokenizer.

Encoding a word costs far more than looking it up, and most words of a corpus repeat. So texts are
cut where the tokenizer certainly starts a new piece, each distinct cut is encoded once per worker,
and the ids are put together from there.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from martspark.llm.text_arrays import SPACE, Texts

#: Distinct cuts that an encoder remembers before it starts afresh.
_REMEMBERED = 1_000_000


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _cuts(texts: Texts) -> np.ndarray:
    """Where texts start, and each single space between two characters that aren't white space.

    A byte-level tokenizer that keeps one space with the word behind it always begins a piece there.
    White space beyond ASCII starts with one of four bytes; next to those no cut is made.
    """
    data = texts.data
    odd = np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
    after_odd = np.zeros(len(data) + 3, dtype=bool)
    for k in (1, 2, 3):
        after_odd[k:k + len(data)] |= odd
    loose = SPACE[data] | odd
    at = np.flatnonzero(data == 32)
    at = at[(at > 0) & (at < len(data) - 1)]
    starts = np.zeros(len(data), dtype=bool)
    starts[at[~loose[at + 1] & ~SPACE[data[at - 1]] & ~after_odd[at]]] = True
    starts[texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]] = True
    return np.flatnonzero(starts)


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    ``plain`` makes the strings of the tokenizer's own special tokens ordinary text. ``size`` is the
    size of the vocabulary.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = plain
        self.size = self._tokenizer.get_vocab_size()
        self._forget()

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _forget(self) -> None:
        """Empty the memory: sorted hashes of cuts, where the ids of each begin and how many there are, and all ids."""
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._begin, self._length = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode ``words``, whose sorted ``hashes`` aren't known yet."""
        found = [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self._hashes, hashes)
        self._begin = np.insert(self._begin, at, len(self._ids) + np.cumsum(length) - length)
        self._length = np.insert(self._length, at, length)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(found), np.int32, length.sum())))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the bounds of each text's ids."""
        starts = _cuts(texts)
        if not len(starts):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        ends = np.append(starts[1:], len(texts.data))
        hashes, first, which = np.unique(texts.hash_spans(starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > _REMEMBERED:
            self._forget()
        new = ~np.isin(hashes, self._hashes, assume_unique=True)
        if new.any():
            data = texts.data.tobytes()
            self._learn(hashes[new], [data[a:b].decode("utf-8", "replace") for a, b in
                                      zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        word = np.searchsorted(self._hashes, hashes)[which]
        begin, length = self._begin[word], self._length[word]
        out = np.concatenate(([0], np.cumsum(length)))
        ids = self._ids[np.arange(out[-1]) + np.repeat(begin - out[:-1], length)]
        return ids, out[np.searchsorted(starts, texts.offsets)]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> Encoder:
    """An encoder that later tasks of the same worker use again, with all it remembers."""
    return Encoder(tokenizer_file)
