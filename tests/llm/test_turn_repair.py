"""Conversation repair against trying every way, on turns made up for the test."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from coinlens.llm.turn_repair import cheapest_edits, repair_report, repair_turns

SPOKEN = {"": "u", "s": "u", "u": "a", "a": "u"}


def plainly(turns):
    """Cost and letters of the cheapest edits, keeping the best way to end each
    text of role initials in each last role. Turns are (initial, fault)."""
    def insert(ways):
        for _ in range(4):
            for last, (cost, edits) in list(ways.items()):
                new = (cost + 3, edits + "I")
                ways[SPOKEN[last]] = min(ways.get(SPOKEN[last], new), new)
        return ways

    ways = insert({"": (0, "")})
    for initial, fault in turns:
        found = {}
        for last, (cost, edits) in ways.items():
            options = [(last, 4, "D")]
            if fault not in ("b", "d"):
                extra = 3 if fault == "t" else 0
                options.append((SPOKEN[last], 3 + extra, "R"))
                if initial == SPOKEN[last] or (initial, last) == ("s", ""):
                    options.append((initial, extra, "K"))
            for then, own, edit in options:
                found[then] = min(found.get(then, (1 << 60, "")), (cost + own, edits + edit))
        ways = insert(found)
    return min(ways[last] for last in ("", "a") if last in ways)


def test_edits_are_the_cheapest():
    random.seed(3)
    kinds = [(initial, fault) for initial in "suao" for fault in ("", "t")] + [("x", "b")]
    for _ in range(3000):
        turns = [kind for _ in range(random.randrange(6)) for kind in [random.choice(kinds)] * random.choice([1, 1, 3, 6])]
        symbols = ["x" if fault == "b" else initial.upper() if fault else initial for initial, fault in turns]
        edits, _ = cheapest_edits([(symbol, len(list(own))) for symbol, own in groupby(symbols)])
        assert edits == plainly(turns)[1]


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, marked = set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role, text, fault))
    cost, audit = plainly([(role[:1] if role[:1] in ("s", "u", "a") else "o", fault) for role, _, fault in marked])
    lines, last, rest = [], "", iter(marked)
    for edit in audit:
        role, text, _ = next(rest) if edit != "I" else ("", "", "")
        if edit != "D":
            last = role[0] if edit == "K" else SPOKEN[last]
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    numbers = {number for number, _, _ in turns if number is not None}
    count = lambda kind: sum(fault == kind for _, _, fault in marked)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("b"), count("d"), count("t"),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    random.seed(4)
    texts = ["Yes.", "Why?", "and then", " \t", "", None, "Über …", "ok! \n", "long " * 20_000 + "."]
    rows = [(key, random.choice([None, *range(9)]), random.choice(["user", "assistant", "assistant", "system", "tool", None]),
             random.choice(texts)) for key in [None, *range(60)] for _ in range(random.randrange(1, 12))]
    return rows + [(99, n, "user", f"Turn {n}.") for n in range(3000)]


def test_report_equals_plain_version(spark, conversations):
    turns = spark.createDataFrame(conversations, "conv_id long, turn int, role string, text string").selectExpr(
        "*", "1 as place", "'?' as edit", "'x' as fault")
    found = {row[0]: tuple(row)[1:] for row in repair_report(repair_turns(turns)).collect()}
    groups = {}
    for key, *turn in conversations:
        groups.setdefault(key, []).append(turn)
    assert found == {key: expected(own) for key, own in groups.items()}


def test_repaired_conversation_is_sound(spark, conversations):
    turns = spark.createDataFrame(conversations, "conv_id long, turn int, role string, text string")
    kept = repair_turns(turns).where("edit <> 'D'").orderBy("conv_id", "place").collect()
    for _, own in groupby(kept, lambda row: row.conv_id):
        roles = [row.role for row in own]
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_report(repair_turns(turns)).collect() == []
