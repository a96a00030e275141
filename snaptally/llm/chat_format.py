"""Format conversations of typed parts for training, and read them back.

A turn is a list of parts: text, images, audio and documents.  A visitor
turns every part into a stretch of the formatted text, a placeholder for
anything but text, and records what the placeholder stands for and how many
tokens a model puts in its place.  All of it is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A part; fields that its kind has no use for stay null.
PART = ("struct<kind: string, text: string, ref: string, width: int, height: int, "
        "seconds: double, pages: int>")

START, END = "<|im_start|>", "<|im_end|>\n"
#: Stands between two texts that follow each other, and for a line break in a role.
NEXT_TEXT, ROLE_BREAK = "<|text|>", "<|nl|>"

#: Tokens that a model puts in the place of each kind of part: one for every patch of
#: 28 x 28 pixels, 25 a second of audio, 256 a page.
EXPANSIONS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28),
    "audio": lambda part: F.ceil(part["seconds"] * 25),
    "document": lambda part: part["pages"].cast("long") * 256,
}


def escape(text: Column) -> Column:
    r"""Text in which no control string begins: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a turn that only says ``text``."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[
        empty.alias(name) for name in ("ref", "width", "height", "seconds", "pages")]).cast(PART))


def visit(part: Column, before: Column, expansions: dict[str, Callable[[Column], Column]]) -> Column:
    """What one part becomes: (mark, shown, is_text, kind, ref, tokens).

    ``before`` is the part it follows, null for the first.  A kind without an
    expansion gets a placeholder too, with null tokens.
    """
    kind = F.coalesce(part["kind"], F.lit("text"))
    tokens = F.lit(None).cast("long")
    named = F.lit("attachment")
    for name, expansion in expansions.items():
        tokens = F.when(kind == name, expansion(part).cast("long")).otherwise(tokens)
        named = F.when(kind == name, name).otherwise(named)
    is_text = kind == "text"
    follows = before.isNotNull() & (F.coalesce(before["kind"], F.lit("text")) == "text")
    return F.struct(
        F.when(is_text & follows, NEXT_TEXT).otherwise("").alias("mark"),
        F.when(is_text, escape(F.coalesce(part["text"], F.lit(""))))
        .otherwise(F.concat(F.lit("<|"), named, F.lit("|>"))).alias("shown"),
        is_text.alias("is_text"), kind.alias("kind"), part["ref"].alias("ref"),
        tokens.alias("tokens"))


def format_chats(turns: DataFrame, learned: str = "assistant",
                 expansions: dict[str, Callable[[Column], Column]] = EXPANSIONS) -> DataFrame:
    """One training example for each conversation of (conv_id, turn, role, parts).

    Returns conv_id, ``segments``: the stretches of the formatted text in
    order, with ``loss`` true for those to learn from, the texts of the role
    ``learned``; and ``attachments``: the turn's place, kind, reference and
    expanded tokens of every placeholder, in order.  The stretches joined are
    the text (:func:`formatted`).

    Turns go by their number, repeated ones by role and parts; all of them
    stay.  A null role counts as an empty one, null parts as none, and turns
    without conv_id form a conversation.  A conversation is one value and has to fit into a task.
    """
    shown = F.transform(
        F.coalesce("parts", F.array().cast(f"array<{PART}>")),
        lambda part, i: visit(part, F.when(i > 0, F.get("parts", i - 1)), expansions))
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    rows = (turns.select("conv_id", F.struct("turn", role.alias("role"), shown.alias("parts"),
                                             F.coalesce(F.col("role") == learned, F.lit(False))
                                             .alias("learned")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda turn: F.concat(
        F.array(segment(F.concat(F.lit(START), turn["role"], F.lit("\n")), no)),
        F.flatten(F.transform(turn["parts"], lambda part: F.array(
            segment(part["mark"], no),
            segment(part["shown"], turn["learned"] & part["is_text"])))),
        F.array(segment(F.lit(END), no)))))
    attachments = F.flatten(F.transform("turns", lambda turn, i: F.transform(
        F.filter(turn["parts"], lambda part: ~part["is_text"]),
        lambda part: F.struct(i.alias("turn"), part["kind"].alias("kind"), part["ref"].alias("ref"),
                              part["tokens"].alias("tokens")))))
    return rows.select("conv_id",
                       F.filter(segments, lambda s: s["text"] != "").alias("segments"),
                       attachments.alias("attachments"))


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: (role, parts), each part (kind, text).

    Every text comes back as it was given, but for empty ones beside parts of
    other kinds; of those parts the kind is left.
    """
    quoted = lambda control: r"\Q" + control + r"\E"

    def part(piece: Column) -> Column:
        kind = F.regexp_extract(piece, r"^<\|(\w+)\|>$", 1)
        return F.struct(F.when(kind == "", "text").otherwise(kind).alias("kind"),
                        F.when(kind == "", unescape(piece)).alias("text"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        said = F.get(F.split(F.substr(piece, F.length(role) + 2), quoted(END)), F.lit(0))
        # two texts are parted by a mark; other parts are cut out before and after their placeholder
        pieces = F.flatten(F.transform(
            F.split(said, quoted(NEXT_TEXT)),
            lambda run: F.when(run == "", F.array(F.lit(""))).otherwise(
                F.filter(F.split(run, r"(?=<\|)|(?<=<\|\w{1,40}\|>)"), lambda s: s != ""))))
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
                        F.transform(pieces, part).alias("parts"))

    return F.transform(F.filter(F.split(text, quoted(START)), lambda _, i: i > 0), turn)


def round_trip_digests(chats: DataFrame) -> DataFrame:
    """Read every formatted conversation back, and digest what was said and what is learned.

    Takes the result of :func:`format_chats`.  ``turns_sha256`` covers role,
    line break, text, line break of every turn, ``loss_sha256`` all text to
    learn from; lengths count characters.
    """
    text = formatted(F.col("segments"))
    said = lambda turn: F.array_join(F.transform(turn["parts"], lambda part: part["text"]), "")
    turn = lambda t: F.concat(t["role"], F.lit("\n"), said(t), F.lit("\n"))
    read = chats.select("conv_id", text.alias("formatted"),
                        learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), "").cast("binary"), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
