"""What the market board remembers of a coin, against all of its ticks. The ticks
are made up for the test."""

import random

import pandas as pd

from coinlens.streaming.coin_state import PART, SPAN, CoinTicks, still_needed

COLUMNS = ["time", "offset", "partition", "name", "price", "supply"]
MINUTE = 60_000_000


class Value:
    def __init__(self):
        self.value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Parts(dict):
    """A map state that notes which keys are written."""

    def __init__(self):
        self.written = []

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        return self[key]

    def updateValue(self, key, value):
        self.written.append(key[0])
        self[key] = value

    def removeKey(self, key):
        del self[key]

    def keys(self):
        return iter(list(super().keys()))


def coin_state():
    state = CoinTicks()
    state.last, state.supplied, state.prices = Value(), Value(), Parts()
    return state


def frame(ticks):
    rows = pd.DataFrame(ticks, columns=COLUMNS).astype({"supply": "float64"})
    rows.insert(0, "id", "a")
    return rows


def feed(state, *batches):
    row, = state.handleInputRows(("a",), iter([frame(ticks) for ticks in batches]), None)
    return tuple(None if x != x else x for x in row.iloc[0])


def brute(ticks):
    ticks = sorted(ticks, key=lambda tick: tick[:3])
    time, _, _, name, price, _ = ticks[-1]
    supplies = [tick[5] for tick in ticks if tick[5] is not None]
    before = [tick[4] for tick in ticks if tick[0] <= time - SPAN]
    return "a", name, time, price, supplies[-1] if supplies else None, before[-1] if before else None


def test_rows_equal_those_from_all_ticks():
    """Ticks up to three hours late, many at the same time, in several batches."""
    for seed in range(25):
        pick, state, seen = random.Random(seed), coin_state(), []
        for step in range(12):
            new = [(MINUTE * max(0, 20 * step - pick.choice([0, 1, 30, 60, 61, 180]) + pick.randrange(3)),
                    len(seen) + n, pick.randrange(2), pick.choice(["A", None]), float(pick.randrange(1, 99)),
                    pick.choice([None, None, 5.0, 7.0])) for n in range(pick.randrange(1, 9))]
            pick.shuffle(new)
            seen += new
            thinned = still_needed(frame(new))[COLUMNS].astype(object)
            thinned = list(thinned.where(thinned.notna(), None).itertuples(index=False, name=None))
            half = len(thinned) // 2
            assert feed(state, *(part for part in (thinned[:half], thinned[half:]) if part)) == brute(seen), seed


def test_a_tick_changes_one_part_and_old_parts_go():
    state = coin_state()
    for minute in range(600):
        feed(state, [(minute * MINUTE, minute, 0, "A", 1.0, None)])
        assert state.prices.written == [minute * MINUTE // PART]
        state.prices.written.clear()
    assert len(state.prices) <= SPAN // PART + 1


def test_a_long_backlog_is_thinned_out():
    ticks = [(minute * MINUTE, minute, 0, "A", 1.0, 3.0 if minute == 5 else None) for minute in range(10_000)]
    assert sorted(still_needed(frame(ticks))["offset"]) == [5, *range(9939, 10_000)]
