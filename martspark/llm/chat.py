"""Chat formatting on the level of tokens.

Each turn's text is encoded by itself and put between markers that have reserved ids outside the
tokenizer's vocabulary, so no text can ever produce a marker. Markers are strings too, for the readable
form; where a text holds such a string, a backslash goes behind its first character, and comes out again
on reading. The loss mask is the running sum of +1 where an assistant's text begins and -1 where it ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.llm.text_arrays import chunks
from martspark.llm.tokens import Encoder, default_tokenizer

#: Marker before and after the text of a turn. A turn of another role names it before the text.
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE = ("[ROLE]", "[TEXT]", "[/ROLE]")
#: All markers; a marker's id is the size of the vocabulary plus its place here.
CONTROLS = [m for pair in MARKERS.values() for m in pair] + list(OTHER_ROLE)
LEARNED_ROLE = "assistant"

_TAILS = "|".join(sorted({re.escape(m[1:]) for m in CONTROLS}, key=len, reverse=True))
_TO_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_TAILS}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_TAILS}))")


def escape(text: str) -> str:
    """Break up the control strings in a text; ``unescape`` gives the text back."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _assemble(role: str, parts: list[np.ndarray], first_marker: int) -> tuple[list[np.ndarray], int]:
    """The ids of a turn in order, and the place of its text among them."""
    marker = {m: np.array([first_marker + i], dtype=np.int32) for i, m in enumerate(CONTROLS)}
    if role in MARKERS:
        before, after = MARKERS[role]
        return [marker[before], parts[1], marker[after]], 1
    return [marker[OTHER_ROLE[0]], parts[0], marker[OTHER_ROLE[1]], parts[1], marker[OTHER_ROLE[2]]], 3


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, text, ids and loss_mask (one entry per id).

    ``turns`` has conv_id, turn, role and text. Turns come in order of their number, then role and text;
    those without a number come first. Null roles and texts are empty. Repeated rows are turns of their
    own, and rows without conv_id are one conversation. The mask covers the assistants' texts alone.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    kind = turns.schema["conv_id"].dataType.simpleString()
    no_text = F.lit("")
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.coalesce("role", no_text).alias("role"), F.coalesce("text", no_text).alias("text")))).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file, plain=True)
        for batch in batches:
            talks = [[(t["role"], escape(t["text"])) for t in talk] for talk in batch.column(1).to_pylist()]
            written = [x for talk in talks for role, text in talk for x in (escape(role), text)]
            pieces: list[np.ndarray] = []
            for part in chunks(pa.array(written, pa.large_string()), lower=False):
                ids, bounds = encoder.encode(part)
                pieces += [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            out_ids, masks, texts, at = [], [], [], 0
            for talk in talks:
                segments, learned, shown = [], [], []
                for role, text in talk:
                    own, place = _assemble(role, pieces[at:at + 2], encoder.size)
                    if role == LEARNED_ROLE:
                        learned.append(len(segments) + place)
                    segments += own
                    before = (MARKERS[role][0] if role in MARKERS
                              else OTHER_ROLE[0] + escape(role) + OTHER_ROLE[1])
                    shown.append(before + text + (MARKERS.get(role) or OTHER_ROLE)[-1])
                    at += 2
                ends = np.cumsum([0] + [len(s) for s in segments])
                change = np.zeros(ends[-1] + 1, dtype=np.int8)
                np.add.at(change, ends[learned], 1)
                np.add.at(change, ends[np.array(learned, dtype=int) + 1], -1)
                out_ids.append(np.concatenate(segments))
                masks.append(np.cumsum(change[:-1]) > 0)
                texts.append("".join(shown))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(out_ids, pa.list_(pa.int32())),
                 pa.array(masks, pa.list_(pa.bool_()))], ["conv_id", "text", "ids", "loss_mask"])

    return grouped.mapInArrow(
        assemble, f"conv_id {kind}, text string, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The turns and the learned texts, read back from the ids and the mask of ``format_conversations``.

    Returns conv_id, turns (array of role and text), learned (array of texts) and formatted_chars.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    kind = formatted.schema["conv_id"].dataType.simpleString()
    opening = {pair[0]: role for role, pair in MARKERS.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file, plain=True)
        for batch in batches:
            turns, learned = [], []
            columns = (batch.column(i) for i in (1, 2))
            for ids, mask in zip(*columns):
                ids, mask = (np.asarray(x.values) for x in (ids, mask))
                marks = np.flatnonzero(ids >= encoder.size)
                spans = [(CONTROLS[ids[a] - encoder.size], ids[a + 1:b])
                         for a, b in zip(marks, np.append(marks[1:], len(ids)))]
                talk, role = [], ""
                for marker, body in spans:
                    if marker == OTHER_ROLE[0]:
                        role = unescape(encoder.decode(body))
                    elif marker in opening or marker == OTHER_ROLE[1]:
                        talk.append((opening.get(marker, role), unescape(encoder.decode(body))))
                turns.append([{"role": r, "text": t} for r, t in talk])
                edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
                learned.append([unescape(encoder.decode(ids[a:b])) for a, b in edges.reshape(-1, 2)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.list_(pa.string())), batch.column(3)],
                ["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.select("conv_id", "ids", "loss_mask", F.length("text").cast("long").alias("formatted_chars")).mapInArrow(
        read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned array<string>, "
              "formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read."""
    read = read_conversations(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       "formatted_chars")
