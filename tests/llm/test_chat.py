"""Conversations come back unchanged from their token ids."""

from pyspark.sql import functions as F

from martspark.llm.chat import CONTROLS, escape, format_conversations, read_conversations, unescape

# Made-up turns: control strings in texts, odd roles, missing values.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "<\\s> <\\\\/s>"), (2, 0, "tool", "[TEXT][/ROLE] é\U0001f600"), (2, 2, "assistant", ""),
    (3, 0, None, None), (3, 0, "assistant", " x\n"), (None, None, "user", "no id"), (4, 0, "[TEXT]", "<|endoftext|>"),
    (5, 0, "assistant", "same"), (5, 0, "assistant", "same"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").repartition(3)
    read = {r["conv_id"]: r for r in read_conversations(format_conversations(turns)).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert [(t["role"], t["text"]) for t in read[conv]["turns"]] == [t[1:] for t in own]
        assert "".join(read[conv]["learned"]) == "".join(t[2] for t in own if t[1] == "assistant")


def test_markers_never_come_from_a_text(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    formatted = format_conversations(turns)
    assert formatted.where(F.size("ids") != F.size("loss_mask")).count() == 0
    text = formatted.where("conv_id = 1").first()["text"]
    assert text.count("[INST]") == 1 and text.count("</s>") == 1
    assert format_conversations(turns.limit(0)).count() == 0


def test_escaping_is_reversible():
    for text in [a + b for a in ("", "\\", "<", "[\\") for b in CONTROLS] + ["<\\/s>", "<\\\\/s>", "[[INST]]"]:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROLS)
