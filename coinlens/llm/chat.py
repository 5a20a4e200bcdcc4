"""Conversations as training text that can be read back exactly.

A turn is written as ``### Role: text</turn>``. All work is done by DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Roles with a label of their own; others are written after an equals sign.
LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}
TURN_END = "</turn>"

_LABEL = rf"(?:{'|'.join(LABELS.values())}|=[A-Za-z0-9.*_%+-]*)"
#: Control strings inside a text get a backslash; those that already have some
#: get one more, so that taking one away restores every text.
_ESCAPES = (("<(\\\\*)/turn>", "<\\\\$1/turn>", "<\\\\(\\\\*)/turn>", "<$1/turn>"),
            (f"##(\\\\*)# ({_LABEL}): ", "##\\\\$1# $2: ", f"##\\\\(\\\\*)# ({_LABEL}): ", "##$1# $2: "))


def header(role: Column) -> Column:
    """What stands before the text of a turn."""
    label = F.concat(F.lit("="), F.url_encode(role))
    for name, own in LABELS.items():
        label = F.when(role == name, own).otherwise(label)
    return F.concat(F.lit("### "), label, F.lit(": "))


def escaped(text: Column) -> Column:
    for pattern, put, _, _ in _ESCAPES:
        text = F.regexp_replace(text, pattern, put)
    return text


def unescaped(text: Column) -> Column:
    for _, _, pattern, put in reversed(_ESCAPES):
        text = F.regexp_replace(text, pattern, put)
    return text


def parsed(formatted: Column) -> Column:
    """The turns of a formatted text as structs ``role`` and ``text``.

    Text up to the next turn end must be one header and content without any
    other header; if not, both fields are null. So is a role that can't be decoded.
    """
    parts = F.split(formatted, TURN_END)
    parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        label = F.regexp_extract(part, f"^### ({_LABEL}): ", 1)
        content = F.substring(part, F.length(label) + 7, F.length(part))
        role = F.try_url_decode(F.substring(label, F.lit(2), F.length(label)))
        for name, own in LABELS.items():
            role = F.when(label == own, name).otherwise(role)
        sound = (label != "") & ~F.rlike(content, F.lit(f"### {_LABEL}: "))
        return F.struct(F.when(sound, role).alias("role"), F.when(sound, unescaped(content)).alias("text"))

    return F.transform(parts, turn)


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Write each conversation as one text.

    Returns the conversation's id, ``formatted``, ``loss`` (where the text of
    each assistant turn stands in it, as structs ``start`` and ``length`` in
    code points) and ``faithful``, whether reading it back gives the source.

    A turn is first written as it is and parsed. If the result differs from the
    source, because the text holds a control string or what looks like an
    escaped one, its control strings are escaped, after which it is always
    equal. The whole conversation is then parsed again and compared.

    Turns go by number, nulls first, then by role and text; repeated rows are
    repeated turns. A null role or text counts as empty. Rows without an id
    form one conversation. Other columns are ignored.
    """
    empty = F.lit("")
    rows = turns.select(F.col(conversation_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), empty).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), empty).alias("text"))
    rows = rows.withColumn("head", header(F.col("role")))
    plain = F.concat("head", "text", F.lit(TURN_END))
    same = F.coalesce(parsed(plain) == F.array(F.struct("role", "text")), F.lit(False))
    rows = rows.withColumn("content", F.when(same, F.col("text")).otherwise(escaped(F.col("text"))))
    rows = rows.withColumn("piece", F.concat("head", "content", F.lit(TURN_END)))
    before = Window.partitionBy("id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "at", "piece", "role", "text", F.length("head").alias("head"), F.length("content").alias("length")))).alias("turns"))
    loss = F.transform(F.filter("turns", lambda x: x.role == "assistant"), lambda x: F.struct(
        (x.at + x["head"]).alias("start"), x.length.cast("long").alias("length")))
    whole = whole.select("id", F.array_join(F.col("turns.piece"), "").alias("formatted"), loss.alias("loss"),
                         F.transform("turns", lambda x: F.struct(x.role.alias("role"), x.text.alias("text"))).alias("source"))
    faithful = F.coalesce(parsed(F.col("formatted")) == F.col("source"), F.lit(False))
    return whole.select(F.col("id").alias(conversation_col), "formatted", "loss", faithful.alias("faithful"))


def read_back(formatted: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Per formatted conversation, what a reader finds in it: the number of
    turns and a digest of their roles and texts; the length and digest of the
    assistant's texts, by the loss mask; and the length of the whole."""
    text = F.col("formatted")
    lines = F.transform(parsed(text), lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n")))
    spoken = F.transform("loss", lambda x: unescaped(F.substring(
        text, (x.start + 1).cast("int"), x.length.cast("int"))))
    rows = formatted.select(F.col(conversation_col), text, "faithful",
                            F.explode(F.array(F.struct(lines.alias("lines"), F.array_join(spoken, "").alias("loss")))).alias("read"))
    return rows.select(
        conversation_col, F.size("read.lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("read.lines", ""), 256).alias("turns_sha256"),
        F.length("read.loss").cast("long").alias("loss_chars"), F.sha2("read.loss", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"), "faithful")
