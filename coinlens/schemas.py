"""Declared schemas of the inputs, the stored results and the tick format."""

from pyspark.sql.types import (ArrayType, BinaryType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Coin dimension as the reports use it.
COINS = _struct(("id", LongType()), ("name", StringType()))

# The five history columns the reports use.
HISTORY = _struct(("date", DateType()), ("coin_id", LongType()), ("price", DoubleType()),
                  ("circulating_supply", DoubleType()), ("volume_24h", DoubleType()))

# History joined to coin names, as stored in Parquet.
NAMED_HISTORY = _struct(("id", LongType()), ("name", StringType()), ("date", DateType()),
                        ("price", DoubleType()), ("circulating_supply", DoubleType()),
                        ("volume_24h", DoubleType()))

# The stored mean-price baseline that live comparison reads.
BASELINE = _struct(("id", LongType()), ("name", StringType()),
                   ("average_price", DoubleType()), ("date_time", TimestampType()))

# Fields of one tick message value (UTF-8 JSON); the timestamp stays text
# until it is parsed on purpose.
TICK_JSON = _struct(("timestamp", StringType()), ("id", StringType()), ("name", StringType()),
                    ("current_price", DoubleType()), ("circulating_supply", DoubleType()),
                    ("total_volume", DoubleType()))

# A decoded tick with its parsed event time.
TICK = _struct(("timestamp", TimestampType()), ("id", StringType()), ("name", StringType()),
               ("current_price", DoubleType()), ("circulating_supply", DoubleType()),
               ("total_volume", DoubleType()))

# One coin object of a market snapshot body.
SNAPSHOT_COIN = _struct(("id", StringType()), ("name", StringType()),
                        ("current_price", DoubleType()), ("circulating_supply", DoubleType()),
                        ("total_volume", DoubleType()))
SNAPSHOT_BODY = ArrayType(SNAPSHOT_COIN)

# Polls of the market endpoint.
SNAPSHOTS = _struct(("fetched_at", TimestampType()), ("status", IntegerType()), ("body", StringType()))

# Topic messages as a Kafka source delivers them.
MESSAGES = _struct(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                   ("partition", IntegerType()), ("offset", LongType()),
                   ("timestamp", TimestampType()), ("timestampType", IntegerType()))

# Windowed price swings, the price_change sink.
PRICE_CHANGE = _struct(("id", StringType()), ("name", StringType()),
                       ("window_start", TimestampType()), ("window_end", TimestampType()),
                       ("min_price", DoubleType()), ("max_price", DoubleType()),
                       ("price_change_pct", DoubleType()), ("market_cap", DoubleType()))

# What corrected price swings keep of a window.
CORRECTED_WINDOW = _struct(("id", StringType()), ("name", StringType()),
                           ("window_start", TimestampType()), ("window_end", TimestampType()),
                           ("min_price", DoubleType()), ("max_price", DoubleType()), ("peak_supply", DoubleType()),
                           ("late_ticks", LongType()), ("last_tick", TimestampType()))

# Ticks compared with the baseline, the stream_historical_join sink.
LIVE_VS_BASELINE = _struct(("id", StringType()), ("name", StringType()),
                           ("current_price", DoubleType()), ("circulating_supply", DoubleType()),
                           ("total_volume", DoubleType()), ("historical_avg_price", DoubleType()),
                           ("deviation_pct", DoubleType()), ("market_cap", DoubleType()))

# Ticks per sliding window, the tick_rate sink.
TICK_RATE = _struct(("window_start", TimestampType()), ("window_end", TimestampType()),
                    ("ticks", LongType()))

# Low and high price per coin and hour, the hourly_price_range sink.
HOURLY_PRICE_RANGE = _struct(("id", StringType()), ("name", StringType()),
                             ("window_start", TimestampType()), ("window_end", TimestampType()),
                             ("min_price", DoubleType()), ("max_price", DoubleType()),
                             ("ticks", LongType()))

# One row per live coin, the live_market_board collection.
LIVE_MARKET_BOARD = _struct(("id", StringType()), ("name", StringType()), ("event_time", TimestampType()),
                            ("current_price", DoubleType()), ("market_cap", DoubleType()),
                            ("cap_rank", IntegerType()), ("change_1h_pct", DoubleType()))

# Polled coins whose tick was lost, the undelivered_ticks sink.
UNDELIVERED_TICKS = _struct(("id", StringType()), ("fetched_at", TimestampType()))
