"""Chat formatting: typed content parts, control strings and the loss mask.

A turn's content is a list of parts.  Text is written as it is, with every
control string in it escaped reversibly; an image, audio clip or document
becomes a placeholder, and its reference and the tokens it expands to are
recorded in the same order.  All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"
# Tokens that one unit of an attachment expands to: a tile, a second, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
# A part is text, or an attachment with a reference and a number of units.
PARTS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType()), T.StructField("ref", T.StringType()), T.StructField("units", T.LongType())]))
# What opens a control string of this template or of other common ones, and its
# stand-in.  At the end of a text the next part could complete the string.
OPENERS = ((r"<(?=\||/?s>|</?SYS>|[</SYs]{0,5}\z)", "<", "&lt;"), (r"\[(?=/?INST\]|[/INST]{0,5}\z)", "[", "&lsq;"))


def escape(text: Column) -> Column:
    """Break every control string in a text; :func:`unescape` restores it."""
    text = F.regexp_replace(text, r"&(?=(?:amp|lt|lsq|nl);|[a-z]{0,3}\z)", "&amp;")
    for pattern, _, stand_in in OPENERS:
        text = F.regexp_replace(text, pattern, stand_in)
    return text


def unescape(text: Column) -> Column:
    for _, opener, stand_in in OPENERS:
        text = F.replace(text, F.lit(stand_in), F.lit(opener))
    return F.replace(F.replace(text, F.lit("&nl;"), F.lit("\n")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("units"))).cast(PARTS)


def flatten(parts: Column) -> Column:
    """Visit the parts in order and write each as text or placeholder.

    A part of an unknown kind is treated as text.
    """
    attached = lambda part: part["kind"].isin(*UNIT_TOKENS)
    visit = lambda part: F.when(attached(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escape(F.coalesce(part["text"], F.lit(""))))
    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(PARTS)), visit), "")


def attachments(parts: Column) -> Column:
    """Kind, reference and expanded tokens of each attachment, in order."""
    tokens = lambda part: F.create_map(*(F.lit(x) for pair in UNIT_TOKENS.items() for x in pair))[part["kind"]] * F.coalesce(part["units"], F.lit(1))
    found = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda part: part["kind"].isin(*UNIT_TOKENS))
    return F.transform(found, lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens(part).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", parts_column: str = "parts", trained_role: str = "assistant") -> DataFrame:
    """Write each conversation as one text, one row per conversation.

    ``turns`` has one row per turn with its content parts (:data:`PARTS`).
    Returns the id, ``formatted``, ``loss_spans`` (start, from 1, and length
    in characters of each content of ``trained_role``), ``attachments`` in the
    order of their placeholders and ``expanded_tokens``, their sum.  Turns are
    ordered by number, NULL first, ties by role and content; repeated rows are
    turns of their own.  A NULL role or content is written as empty.
    """
    role = F.coalesce(F.col(role_column), F.lit(""))
    rows = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("&nl;")), F.lit("\n")).alias("head"),
        flatten(F.col(parts_column)).alias("content"),
        attachments(F.col(parts_column)).alias("attached"),
        (role == trained_role).alias("trained"),
    )
    rows = rows.withColumn("written", F.concat("head", "content", F.lit(END + "\n")))
    order = Window.partitionBy("id").orderBy("turn", "head", "content")
    before = F.sum(F.length("written").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.length("written")
    span = F.struct((before + F.length("head") + 1).alias("start"), F.length("content").cast("long").alias("length"))
    placed = rows.select("id", "trained", F.struct(F.row_number().over(order).alias("place"), "written", "attached", span.alias("span"), "trained").alias("turn"))
    return (
        placed.groupBy("id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            F.col("id").alias(id_column),
            F.array_join(F.transform("turns", lambda turn: turn["written"]), "").alias("formatted"),
            F.transform(F.filter("turns", lambda turn: turn["trained"]), lambda turn: turn["span"]).alias("loss_spans"),
            F.flatten(F.transform("turns", lambda turn: turn["attached"])).alias("attachments"),
        )
        .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, part: total + part["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn, read back from a formatted conversation."""
    written = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, place: place > 0)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 2 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(written, read)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, joined in order, as they were given."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(F.substr(formatted, span["start"].cast("int"), span["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Describe formatted conversations by what can be read back from them.

    Returns the id, ``n_turns``, ``turns_sha256`` (role and text of every
    turn, each followed by a newline), ``loss_chars`` and ``loss_sha256`` (the
    text under the loss mask), ``formatted_chars`` and ``expanded_tokens``.
    """
    read = formatted.withColumns({"turns": read_turns(F.col("formatted")), "loss": read_loss_text(F.col("formatted"), F.col("loss_spans"))})
    spoken = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "expanded_tokens",
    )
