"""Format conversations of typed content parts as training text, with a loss mask.

A turn is ``<|im_start|>role<|im_sep|>content<|im_end|>``. Its content is a
list of typed parts. Text is kept; an image, audio clip or document becomes a
placeholder, and its reference, place and expanded token count are recorded.
Inside texts and roles every ``<|`` gets a backslash between its characters
(and one more if it has some), so they can't form a marker, and reading the
turns back restores them exactly.

Null roles and texts count as empty, null or empty part lists as no content.
Turns are ordered by ``turn``, then role, then content, so ties have one order
and repeated rows stay. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import prepare
from quarry.sources.tables import table_path

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART = "struct<type:string,text:string,ref:string,size:bigint>"
#: Units (pixels, milliseconds, characters) for each expanded token.
UNITS_PER_TOKEN = {"image": 784, "audio": 40, "document": 4}
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("size")))


def visit(part: Column) -> Column:
    """One part as text: escaped text, or its kind's placeholder; an unknown kind is kept as text."""
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind, placeholder in PLACEHOLDERS.items():
        shown = F.when(part["type"] == kind, F.lit(placeholder)).otherwise(shown)
    return shown


def attachment(part: Column) -> Column:
    """Kind, reference and expanded token count of a part that isn't text."""
    tokens = F.lit(0)
    for kind, units in UNITS_PER_TOKEN.items():
        tokens = F.when(part["type"] == kind, F.ceil(F.coalesce(part["size"], F.lit(0)) / units)).otherwise(tokens)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    Returns ``formatted``, ``loss_mask`` (start from 1 and length of each trained
    stretch of it), ``attachments`` in the order of their placeholders, and
    ``expanded_tokens``, the tokens that all placeholders stand for.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    role = escape(F.coalesce("role", F.lit("")))
    content = F.array_join(F.transform(parts, visit), "")
    kinds = F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS))
    turn = F.struct(F.col("turn"), role.alias("role"), content.alias("content"), F.transform(kinds, attachment).alias("attachments"))
    talks = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    heads = F.transform("t", lambda t: F.concat(F.lit(START), t["role"], F.lit(SEPARATOR)))
    state = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def advance(s: Column, t: Column) -> Column:
        begin = s["at"] + F.length(t["role"]) + len(START) + len(SEPARATOR)
        span = F.struct(begin.alias("start"), F.length(t["content"]).alias("length"))
        return F.struct((begin + F.length(t["content"]) + len(END)).alias("at"),
                        F.when(t["role"] == TRAINED_ROLE, F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    return talks.select(
        "conv_id",
        F.array_join(F.zip_with(heads, "t", lambda h, t: F.concat(h, t["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("t", state, advance, lambda s: s["spans"]).alias("loss_mask"),
        F.flatten(F.transform("t", lambda t: t["attachments"])).alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as a list of ``role`` and ``text``, unescaped."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    turns = F.slice(pieces, F.lit(2), F.size(pieces) - 1)

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, SEPARATOR, 1)
        text = turn.substr(F.length(role) + len(SEPARATOR) + 1, F.length(turn) - F.length(role) - len(SEPARATOR) - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parse)


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(formatted.substr(m["start"], m["length"]))), "")


def conversation_digests(talks: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, taken from their formatted text."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.withColumns({"turns": turns, "masked": masked_text(F.col("formatted"), F.col("loss_mask"))}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), F.size("attachments").alias("n_attachments"), "expanded_tokens")


def formatted_conversations(spark: SparkSession, data: str) -> DataFrame:
    """Digest of every conversation, and of conversation -1, whose texts hold the template's own markers."""
    rows = prepare(spark).read.parquet(table_path(data, "conversations")).select("conv_id", "turn", "role", "text")
    markers = F.lit(f"{END}{START}assistant ok")
    extra = spark.range(2).select(F.lit(-1).cast("long"), "id", F.when(F.col("id") == 0, "user").otherwise("assistant"), markers)
    return conversation_digests(format_conversations(rows.union(extra).withColumn("parts", text_part(F.col("text")))))
