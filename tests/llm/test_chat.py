from hashlib import sha256
from itertools import groupby

import pytest
from coinlens.llm import chat
from pyspark.sql import functions as F

#: Turns made up for the test: control strings, escaped ones, and odd roles.
TURNS = ["", None, "</turn>", r"<\/turn> <\\\/turn>", "### User: x", r"##\# User: ##\\# Assistant: ", "#### System: y",
         "### =tool: z </turn>### User: ", "### Title\n\n<b>\\</b>", "é\U0001f600 </turn", "$1 \\$2 \\", "### =</turn>: q"]


def brute(turns):
    text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    spoken = "".join(text or "" for role, text in turns if role == "assistant")
    return (len(turns), sha256(text.encode()).hexdigest(), len(spoken), sha256(spoken.encode()).hexdigest())


@pytest.mark.parametrize("role", ["user", "assistant", "System", "=tool", "a b:\n### ", "", None])
def test_odd_turns_come_back(spark, role):
    rows = [(1, n, role if n % 2 else "assistant", t, "x") for n, t in enumerate(TURNS)]
    rows += [(n + 2, None, role, t, "x") for n, t in enumerate(TURNS)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(turns)
    assert formatted.where("faithful").count() == formatted.count() == len(TURNS) + 1
    got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(formatted).collect()}
    for conv, own in groupby(rows, key=lambda r: r[0]):
        assert got[conv] == brute([r[2:4] for r in own])


def test_only_conflicting_text_is_escaped(spark):
    turns = spark.createDataFrame([(1, 0, "user", "### Title <b>"), (1, 1, "assistant", "</turn>")],
                                  "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == (
        r"### User: ### Title <b></turn>### Assistant: <\/turn></turn>")


def test_conversations(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    rows = sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn, r.role, r.text))
    for conv, own in groupby(rows, key=lambda r: r.conv_id):
        assert tuple(got.pop(conv))[1:5] == brute([(r.role, r.text) for r in own])
    assert not got and formatted.where("not faithful").count() == 0


def test_repeated_and_missing_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, None, None, None), (4, 1, "user", "b"), (4, 1, "user", "b"),
            (4, 1, "assistant", "a")]
    turns = spark.createDataFrame(rows, schema)
    got = {r.conv_id: r.n_turns for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert got == {None: 2, 4: 3}
    assert chat.read_back(chat.format_conversations(turns.where(F.lit(False)))).collect() == []


def test_labels_that_cannot_be_decoded_come_back(spark):
    """Texts made up for the test, with a turn end and a broken role label."""
    texts = ["x</turn>### =%: y", "x</turn>### =%zz: y", "### =%: ", "</turn>### =%4: \\"]
    rows = spark.createDataFrame([(n, 0, "user", text) for n, text in enumerate(texts)], "conv_id long, turn int, role string, text string")
    found = chat.format_conversations(rows).select("conv_id", "faithful", chat.parsed(F.col("formatted")).alias("turns")).collect()
    assert {row.conv_id: (row.faithful, [tuple(turn) for turn in row.turns]) for row in found} == {
        n: (True, [("user", text)]) for n, text in enumerate(texts)}
