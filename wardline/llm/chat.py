"""Conversations as training text, with Spark expressions only.

The template writes ``<turn ROLE>TEXT</turn>``; neighbouring turns of one role
share a mark and are parted by ``<turn+>``.  Every mark begins with ``<turn`` or
``</turn``.  In texts and roles a backslash is doubled and those two strings
get a backslash after the ``<``, so a text can neither open nor close a turn
and reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn"), F.lit("<\\/turn"))
    return F.replace(text, F.lit("<turn"), F.lit("<\\turn"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if it has the same role, else as a block of its own."""
    last = F.element_at(blocks, -1)
    own = F.array(F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")))
    longer = F.array(F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts")))
    same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), longer)).otherwise(F.concat(blocks, own))


def _pieces(block: Column) -> Column:
    """The strings a block is written as, and which of them are trained on."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = F.replace(escape(block["role"]), F.lit(">"), F.lit("\\>"))
    texts = F.transform(
        block["texts"],
        lambda t, i: F.array(
            piece(F.when(i == 0, F.concat(F.lit("<turn "), role, F.lit(">"))).otherwise("<turn+>"), F.lit(False)),
            piece(escape(t), block["role"] == TRAINED_ROLE),
        ),
    )
    return F.concat(F.flatten(texts), F.array(piece(F.lit("</turn>"), F.lit(False))))


def _span(state: Column, piece: Column) -> Column:
    """Move past a piece, noting where it lies if it is trained on."""
    size = F.length(piece["text"])
    here = F.array(F.struct(state["at"].alias("start"), size.alias("length")))
    return F.struct(
        (state["at"] + size).alias("at"),
        F.when(piece["loss"], F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for every conversation in ``turns(conv_id, turn, role, text)``.

    ``loss_spans`` lists start (from 0) and length, in characters of
    ``formatted``, of every assistant text.  Turns are ordered by number, null
    first, then role and text; repeated rows stay.  Null roles and texts
    become empty.  Rows with a null ``conv_id`` form one conversation.
    """
    rows = turns.select(
        "conv_id", F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).alias("row")
    )
    collected = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    merged = collected.select("conv_id", F.aggregate("rows", none, _merge).alias("blocks"))
    pieces = merged.select("conv_id", F.flatten(F.transform("blocks", _pieces)).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return pieces.select(
        "conv_id",
        F.array_join("pieces.text", "").alias("formatted"),
        F.aggregate("pieces", start, _span)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of role and text."""

    def block_turns(block: Column) -> Column:
        role = F.regexp_extract(block, r"(?s)^<turn ((?:[^\\>]|\\.)*+)>", 1)
        body = F.substr(block, F.length(role) + 8)
        texts = F.split(body, r"<turn\+>", -1)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, "</turn>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block_turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from formatted conversations, to check that nothing was lost."""
    masked = F.transform(
        "loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))
    )
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
