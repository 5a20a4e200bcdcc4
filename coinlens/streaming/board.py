"""The live market board: one current row per coin, kept by a stream.

What a coin's row needs of earlier ticks is kept in Spark's state store (see
``coin_state``). Each micro-batch puts the rows of its coins in the place of those
of the batch before, and replaces the stored board. Both are written under the
batch's number, so a batch that is repeated after a failure gives the same board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import deviation_pct, market_cap
from ..functions.ticks import decode_ticks
from ..operators.series import rank_by_value_counts
from ..sources.store import ResultStore, collection_overwrite
from .coin_state import latest_of_coins
from .states import OwnFolders, managed_state

BOARD_FIELDS = ("timestamp", "id", "name", "current_price", "circulating_supply")
LIVE_MARKET_BOARD = "live_market_board"


def priced_ticks(messages: DataFrame) -> DataFrame:
    """Decoded ticks with an id, an event time and a price."""
    ticks = decode_ticks(messages, fields=BOARD_FIELDS)
    return ticks.where("id is not null and event_time is not null and current_price is not null").select(
        "id", F.unix_micros("event_time").alias("time"), "offset", "partition", "name",
        F.col("current_price").alias("price"), F.col("circulating_supply").alias("supply"))


def market_board(coins: DataFrame) -> DataFrame:
    """The board from one row per coin: the last price, its market cap with the
    last known supply, its rank by market cap, and the change within the hour."""
    board = coins.select("id", "name", F.timestamp_micros("time").alias("event_time"),
                         F.col("price").alias("current_price"), market_cap("price", "supply").alias("market_cap"),
                         deviation_pct("price", "before").alias("change_1h_pct"))
    # Coins without a market cap are ranked apart, and that rank is not shown.
    ranked = rank_by_value_counts(board.withColumn("unknown", F.col("market_cap").isNull()), "unknown", "market_cap")
    return ranked.select("id", "name", "event_time", "current_price", "market_cap",
                         F.when(~F.col("unknown"), F.col("rank")).alias("cap_rank"), "change_1h_pct")


def start_market_board(messages: DataFrame, store: ResultStore, state: str, checkpoint: str,
                       trigger: dict | None = None, collection: str = LIVE_MARKET_BOARD,
                       keep_boards: int = 10) -> StreamingQuery:
    """Keep ``collection`` up to date with a message stream.

    ``state`` is a folder for the coins' rows that belongs to ``checkpoint``: resume
    with both. Of what the query writes, the rows of the last two batches and the last
    ``keep_boards`` versions of the board stay; a reader has that many batches to finish."""
    folder = lambda number: f"{state.rstrip('/')}/batch-{number}"
    states, boards = (OwnFolders(messages.sparkSession, keep) for keep in (2, keep_boards))

    def process(batch: DataFrame, number: int) -> None:
        coins = batch.withColumn("batch", F.lit(number))
        if number:
            coins = batch.sparkSession.read.parquet(folder(number - 1)).unionByName(coins)
        # The union is read once, since a batch must not update its state twice.
        newest = coins.groupBy("id").agg(F.max_by(F.struct(*coins.columns[1:]), "batch").alias("coin"))
        newest.select("id", "coin.*").write.mode("overwrite").parquet(folder(number))
        board = market_board(batch.sparkSession.read.parquet(folder(number)))
        states.add(folder(number))
        path = collection_overwrite(board, store, collection)
        if path:
            boards.add(path)

    coins = latest_of_coins(priced_ticks(messages))
    writer = coins.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    with managed_state(messages.sparkSession):
        return (writer.trigger(**trigger) if trigger else writer).start()
