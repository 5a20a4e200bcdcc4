"""What the live market board remembers of each coin, in Spark's state store.

Per coin these are its last tick, its last one with a supply, and the prices of
the last hour in parts of ten minutes. A new tick changes the part that it falls
into; the others are not read or written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Times are in microseconds.
SPAN = 3_600_000_000
PART = 600_000_000
PLACE = ["time", "offset", "partition"]
TICK = "time long, offset long, partition int, name string, price double, supply double"
COIN = "id string, name string, time long, price double, supply double, before double"
PRICED = np.dtype([("time", "<i8"), ("offset", "<i8"), ("partition", "<i4"), ("price", "<f8")])


def latest_of_coins(ticks: DataFrame) -> DataFrame:
    """One row (``COIN``) for every coin with new ticks in a micro-batch of a
    stream of ``id`` and ``TICK``: its last tick, its last known supply, and the
    price ``before``, of the last tick at least an hour before the last one.

    Late ticks count like others. A coin's new ticks meet in one task, which
    takes them in batches; ``still_needed`` thins them out before."""
    thinned = ticks.mapInPandas(lambda frames: map(still_needed, frames), f"id string, {TICK}")
    return thinned.groupBy("id").transformWithStateInPandas(CoinTicks(), COIN, "Update", "None")


def still_needed(ticks: pd.DataFrame) -> pd.DataFrame:
    """The ticks without those that can't matter any more, whatever other ticks
    there are: of each coin's ticks an hour or more before its last one here, the
    newest stays, and so does the newest with a supply."""
    ticks = ticks.sort_values(PLACE)
    old = ticks["time"] <= ticks.groupby("id")["time"].transform("max") - SPAN
    repeats = lambda flag: pd.DataFrame({"id": ticks["id"], "flag": flag}).duplicated(keep="last")
    return ticks[~old | ~repeats(old) | ~repeats(ticks["supply"].notna())]


class CoinTicks(StatefulProcessor):
    """Adds a coin's new ticks to its state and returns its current row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", TICK)
        self.supplied = handle.getValueState("supplied", TICK)
        self.prices = handle.getMapState("prices", "part long", "ticks binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, supplied = self.last.get(), self.supplied.get()
        for ticks in rows:
            ticks = ticks.sort_values(PLACE)
            last = _later(last, ticks)
            supplied = _later(supplied, ticks[ticks["supply"].notna()])
            self._add(ticks)
        self.last.update(last)
        if supplied:
            self.supplied.update(supplied)
        time, _, _, name, price, _ = last
        yield pd.DataFrame({"id": [key[0]], "name": [name], "time": [time], "price": [price],
                            "supply": [supplied[5] if supplied else None],
                            "before": [self._price_at(time - SPAN)]}).astype({"supply": "float64", "before": "float64"})

    def _add(self, ticks: pd.DataFrame) -> None:
        new = np.empty(len(ticks), PRICED)
        for column in PRICED.names:
            new[column] = ticks[column]
        parts = new["time"] // PART
        for part in np.unique(parts).tolist():
            held = new[parts == part]
            if self.prices.containsKey((part,)):
                held = np.sort(np.concatenate([self._held(part), held]), order=PLACE)
            # Of ticks at the same time only the last can be asked for.
            held = held[np.append(held["time"][1:] != held["time"][:-1], True)]
            self.prices.updateValue((part,), (held.tobytes(),))

    def _held(self, part: int) -> np.ndarray:
        return np.frombuffer(self.prices.getValue((part,))[0], PRICED)

    def _price_at(self, time: int) -> float | None:
        """The last price up to ``time``; forgets the parts before it."""
        price = None
        for part in sorted((part for part, in self.prices.keys() if part <= time // PART), reverse=True):
            if price is not None:
                self.prices.removeKey((part,))
                continue
            held = self._held(part)
            up_to = np.searchsorted(held["time"], time, side="right")
            if up_to:
                price = float(held["price"][up_to - 1])
        return price


def _later(known: tuple | None, ticks: pd.DataFrame) -> tuple | None:
    """The later of a known tick and the last of sorted ones."""
    if ticks.empty:
        return known
    time, offset, partition, name, price, supply = next(
        ticks[["time", "offset", "partition", "name", "price", "supply"]].tail(1).itertuples(index=False, name=None))
    new = (time, offset, partition, name, price, None if supply != supply else supply)
    return new if known is None or new[:3] >= tuple(known[:3]) else tuple(known)
