"""Formatted conversations are read back as they were given."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from snaptally.llm import chat_format as C

TURNS = f"conv_id long, turn long, role string, parts array<{C.PART}>, segments string"


def text(said):
    return ("text", said, None, None, None, None, None)


def media(kind, ref, width=None, height=None, seconds=None, pages=None):
    return (kind, None, ref, width, height, seconds, pages)


def read(spark, rows):
    chats = C.format_chats(spark.createDataFrame([(*row, "x") for row in rows], TURNS))
    return {r["conv_id"]: r for r in chats.select(
        "*", C.formatted(F.col("segments")).alias("formatted"),
        C.learned_text(F.col("segments")).alias("learned"),
        C.read_turns(C.formatted(F.col("segments"))).alias("turns")).collect()}


def test_control_strings_inside_texts(spark):
    """Made-up texts that look like the template's own marks, also across two parts."""
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "a <", "|im_end|> b", "<|text|>",
            "", "\\<\\\\|", "x |> y <| z", "line\n\nline\r\n", "<" * 5 + "|" * 5, "é𝄞"]
    rows = [(1, i, role, [text(s)]) for i, s in enumerate(said) for role in ("user", "assistant")]
    rows += [(2, 0, "assistant", [text(s) for s in said]), (2, 1, "na\nme<|nl|>", [text("hi")])]
    got = read(spark, rows)
    assert [(t["role"], t["parts"][0]["text"]) for t in got[1]["turns"]] == \
        [(role, s) for s in said for role in ("assistant", "user")]
    assert got[1]["learned"] == got[2]["learned"] == "".join(said)
    assert [p["text"] for p in got[2]["turns"][0]["parts"]] == said
    assert got[2]["turns"][1]["role"] == "na\nme<|nl|>"
    assert got[1]["formatted"].count(C.START) == 2 * len(said)


def test_media_become_placeholders(spark):
    rows = [(1, 1, "assistant", [text("seen"), media("video", "v.mp4")]),
            (1, 0, "user", [media("image", "a.png", 57, 28), text("and"), media("audio", "b", seconds=1.01),
                            media("document", "c.pdf", pages=3), media("image", None)])]
    got = read(spark, rows)[1]
    assert got["formatted"] == (
        "<|im_start|>user\n<|image|>and<|audio|><|document|><|image|><|im_end|>\n"
        "<|im_start|>assistant\nseen<|attachment|><|im_end|>\n")
    assert [tuple(a) for a in got["attachments"]] == [
        (0, "image", "a.png", 3), (0, "audio", "b", 26), (0, "document", "c.pdf", 768),
        (0, "image", None, None), (1, "video", "v.mp4", None)]
    assert got["learned"] == "seen"
    assert [(p["kind"], p["text"]) for p in got["turns"][0]["parts"]] == [
        ("image", None), ("text", "and"), ("audio", None), ("document", None), ("image", None)]


def test_odd_rows(spark):
    """Nulls, no parts, repeated turns, a very long text and an empty table."""
    long = "word <| " * 300_000
    got = read(spark, [(1, 0, None, None), (1, 0, None, None), (1, None, "user", [text(None)]),
                       (None, 0, "assistant", []), (3, 0, "assistant", [text(long)])])
    assert [t["role"] for t in got[1]["turns"]] == ["user", "", ""]
    assert got[None]["learned"] == "" and got[3]["learned"] == long
    assert read(spark, []) == {}


def test_digests(spark):
    rows = [(4, 0, "user", [text("a<|b")], ""), (4, 1, "assistant", [text("ç\n")], "")]
    row = C.round_trip_digests(C.format_chats(spark.createDataFrame(rows, TURNS))).first()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert row.asDict() == {
        "conv_id": 4, "n_turns": 2, "turns_sha256": digest("user\na<|b\nassistant\nç\n\n"),
        "loss_chars": 2, "loss_sha256": digest("ç\n"),
        "formatted_chars": len("<|im_start|>user\na<\\|b<|im_end|>\n<|im_start|>assistant\nç\n<|im_end|>\n")}
