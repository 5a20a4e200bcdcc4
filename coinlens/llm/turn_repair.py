"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. The cheapest edits that make it so are found by
dynamic programming over the last role written. Most conversations repeat a few
kinds of turns, so equal turns in a row are taken together: the costs of passing
one such turn form a small matrix, and its binary powers pass a whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: What an edit costs, and what a truncated turn costs if it is not deleted.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED = 3
#: Edits that a task passes on together.
EDITS = 50_000
#: Fault letters of turns that can't stay, and of truncated ones.
BLANK, DUPLICATE, CUT, SOUND = "b", "d", "t", ""
#: The initials of two roles that may follow each other.
FOLLOWING = ("su", "ua", "au")

#: States: nothing written yet, or the last role written. SPOKEN is the state
#: after a user or assistant turn is added: only one of them fits.
_STATES = START, SYSTEM, USER, ASSISTANT = range(4)
_SPOKEN = (USER, USER, ASSISTANT, USER)
_LETTER = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
_SPACE = " \t\n\x0b\x0c\r"
#: What is left to pay in each state when no turn is left.
_AT_END = (0, 2 * COSTS["I"], COSTS["I"], 0)


def _steps(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """The edits (letter, cost, next state) that pass one turn, in the order of
    their letters. ``symbol`` is the turn's role initial, in upper case if it is
    truncated, or x if it must go."""
    steps = [("D", COSTS["D"], state)]
    if symbol == "x":
        return steps
    extra = TRUNCATED if symbol.isupper() else 0
    kept = SYSTEM if symbol.lower() == "s" and state == START else _SPOKEN[state]
    if _LETTER[kept] == symbol.lower():
        steps.append(("K", COSTS["K"] + extra, kept))
    return [*steps, ("R", COSTS["R"] + extra, _SPOKEN[state])]


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> np.ndarray:
    """The least cost from each state to each other of passing 2 ** exponent
    turns, with turns inserted before any of them."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return (half[:, :, None] + half[None]).min(axis=1)
    cost = np.full((4, 4), 1 << 40)
    for start in _STATES:
        state, paid = start, 0
        for _ in range(3):
            for _, own, after in _steps(symbol, state):
                cost[start, after] = min(cost[start, after], paid + own)
            state, paid = _SPOKEN[state], paid + COSTS["I"]
    return cost


def _before(symbol: str, exponent: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs still to come before 2 ** exponent turns, less the smallest."""
    costs = (_power(symbol, exponent) + np.array(after)).min(axis=1)
    return tuple((costs - costs.min()).tolist())


@lru_cache(maxsize=1 << 12)
def _unrolled(symbol: str, exponent: int, state: int, after: tuple[int, ...]) -> tuple[str, str, int]:
    """The edits of 2 ** exponent turns, the initial of the role that each
    writes (a hyphen for deleted turns), and the state they lead to."""
    if exponent:
        first = _unrolled(symbol, exponent - 1, state, _before(symbol, exponent - 1, after))
        second = _unrolled(symbol, exponent - 1, first[2], after)
        return first[0] + second[0], first[1] + second[1], second[2]
    edits = roles = ""
    left = (_power(symbol, 0) + np.array(after)).min(axis=1)
    while True:
        # In the order of their letters, so that the first cheapest edit is taken.
        steps = _steps(symbol, state)
        steps.insert(1, ("I", COSTS["I"], _SPOKEN[state]))
        for edit, cost, then in steps:
            if cost + (left if edit == "I" else after)[then] == left[state]:
                break
        edits += edit
        roles += "-" if edit == "D" else _LETTER[then]
        state = then
        if edit != "I":
            return edits, roles, state


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[str, str]:
    """The cheapest edits of turns given as runs of equal symbols (see
    ``_steps``), the first in ASCII order if several cost the same, and the
    initials of the roles they write."""
    parts = [(symbol, bit) for symbol, length in runs for bit in range(length.bit_length()) if length >> bit & 1]
    after = [_AT_END]
    for symbol, exponent in reversed(parts):
        after.append(_before(symbol, exponent, after[-1]))
    state, edits, roles = START, [], []
    for (symbol, exponent), costs in zip(parts, reversed(after[:-1])):
        own, written, state = _unrolled(symbol, exponent, state, costs)
        edits.append(own)
        roles.append(written)
    while state in (SYSTEM, USER):
        state = _SPOKEN[state]
        edits.append("I")
        roles.append(_LETTER[state])
    return "".join(edits), "".join(roles)


def marked_turns(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns with their ``number`` in the conversation, their first
    ``fault`` and whether the role before may not precede theirs (``illegal``).

    ``key`` holds the conversation's id, so that rows without one belong
    together. Very long conversations are sorted and passed in a stream."""
    rows = turns.select(F.struct(F.col(conversation_col).alias("id")).alias("key"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    rows = rows.select("*", F.row_number().over(order).alias("number"),
                       F.coalesce(~pair.isin(*FOLLOWING), F.lit(False)).alias("illegal"))
    copies = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("number"))
    bare = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(bare == "", BLANK).when(copies > 1, DUPLICATE)
             .when(~F.right(bare, F.lit(1)).isin(*".!?"), CUT).otherwise(SOUND))
    return rows.withColumn("fault", fault)


def repair_turns(turns: DataFrame, conversation_col: str = "conv_id", **columns: str) -> DataFrame:
    """Every turn of each repaired conversation, and those that were deleted.

    Returns the conversation's id, ``place``, ``edit`` (K kept, R given the other
    role, I inserted without a text, D deleted), ``role`` and ``text`` after the
    edit, and of the source's turn its ``turn``, ``fault`` and ``illegal``.
    Blank turns and those whose role and text were seen before are deleted,
    truncated ones (without an end mark) only if that is cheaper.

    Turns go by number, nulls first, then by role and text. A null role or text
    counts as empty. Rows without an id form one conversation. Other columns
    are ignored.
    """
    rows = marked_turns(turns, conversation_col, **columns)
    initial = F.lower(F.left("role", F.lit(1)))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin(BLANK, DUPLICATE), "x").when(F.col("fault") == CUT, F.upper(initial)).otherwise(initial)
    order = Window.partitionBy("key").orderBy("number")
    starts = F.coalesce((F.col("symbol") != F.lag("symbol").over(order)).cast("long"), F.lit(1))
    runs = (rows.select("key", "number", symbol.alias("symbol")).withColumn("starts", starts)
            .withColumn("run", F.sum("starts").over(order))
            .groupBy("key", "run", "symbol").agg(F.count("*").alias("length"))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("run", "symbol", "length"))).alias("runs"))
            .select("key", F.col("runs.symbol").alias("symbols"), F.col("runs.length").alias("lengths")))
    schema = StructType([runs.schema["key"], *StructType.fromDDL("place long, number int, edit string, wrote string")])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for at, runs in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                found.append((at, *cheapest_edits(list(zip(*runs)))))
                size += len(found[-1][1])
                if size >= EDITS or at == batch.num_rows - 1:
                    yield rows_of(batch.column(0), found)
                    found, size = [], 0

    def rows_of(keys: pa.Array, found: list[tuple[int, str, str]]) -> pa.RecordBatch:
        at, edits, roles = zip(*found)
        sizes = np.array([len(own) for own in edits])
        own = np.frombuffer("".join(edits).encode(), np.uint8) != ord("I")
        starts = np.cumsum(sizes) - sizes
        passed = np.append(0, np.cumsum(own))
        return pa.RecordBatch.from_arrays([
            keys.take(pa.array(np.repeat(at, sizes))), pa.array(np.arange(len(own)) - np.repeat(starts, sizes)),
            pa.array((passed[1:] - np.repeat(passed[starts], sizes)).astype(np.int32), mask=~own),
            pa.array(list("".join(edits)), pa.string()), pa.array(list("".join(roles)), pa.string())], schema.names)

    role = F.when(F.col("edit").isin("K", "D"), F.col("role")).when(F.col("wrote") == "u", "user").otherwise("assistant")
    return runs.mapInArrow(edit, schema).join(rows, ["key", "number"], "left").select(
        F.col("key.id").alias(conversation_col), "place", "edit", role.alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "turn", "fault", "illegal")


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_report(edits: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Per conversation of ``repair_turns``: missing turn numbers, the turns with
    each fault, illegal successions, the cost and letters of its edits, and a
    digest of its repaired turns as lines ``role:text``.

    Conversations pass in a stream, sorted, so that long ones need no memory.
    """
    rows = edits.select(F.struct(F.col(conversation_col).alias("id")).alias("key"), "place", "edit", "role",
                        "text", "turn", "fault", F.coalesce("illegal", F.lit(False)).alias("illegal"))
    schema = StructType([StructField(conversation_col, edits.schema[conversation_col].dataType),
                         *StructType.fromDDL(REPORT)])

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({conversation_col: key, **_summary(own)} for key, own in groupby(turns(batches), lambda row: row["key"]["id"]))
        while rows := list(islice(found, 500)):
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return rows.repartition("key").sortWithinPartitions("key", "place").mapInArrow(run, schema)



def _summary(turns: Iterator[dict]) -> dict:
    faults, audit, digest = {BLANK: 0, DUPLICATE: 0, CUT: 0, SOUND: 0}, bytearray(), sha256()
    illegal = cost = distinct = 0
    first = last = None
    line = b""
    for turn in turns:
        edit, number = turn["edit"], turn["turn"]
        audit += edit.encode()
        cost += COSTS[edit]
        if edit != "I":
            faults[turn["fault"]] += 1
            illegal += turn["illegal"]
            cost += TRUNCATED * (turn["fault"] == CUT and edit != "D")
            if number is not None and number != last:
                first, last, distinct = number if first is None else first, number, distinct + 1
        if edit != "D":
            digest.update(line + f"{turn['role']}:{turn['text']}".encode())
            line = b"\n"
    return {"gaps": last - first + 1 - distinct if distinct else 0, "blank": faults[BLANK],
            "duplicate": faults[DUPLICATE], "truncated": faults[CUT], "illegal": illegal, "cost": cost,
            "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}
