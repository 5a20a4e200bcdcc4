"""Start a live query on the tick topic and keep it running.

    python -m coinlens.streaming price_swings --brokers broker1:9092 \
        --store /data/results --checkpoint /data/checkpoints/price_swings

The topic is read from Kafka brokers, or with --folder from files of messages.
Results are appended to a collection of the store; the live comparison reads its
baseline from there too, as ``mean_prices`` stored it. Starting again with the same
checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

import argparse

from .. import schemas
from ..config import build_session
from ..sources.store import FILE_FORMATS, ResultStore, collection_scan
from ..sources.topic import TICK_TOPIC, file_topic_source, topic_source
from . import board, service
from .alerts import start_swing_alerts
from .corrections import start_corrected_swings
from .runner import AVAILABLE_NOW, wait

QUERIES = ("price_swings", "live_vs_baseline", "tick_rate", "hourly_price_range", "market_board", "corrected_swings",
           "swing_alerts")


def start(spark, name: str, messages, store: ResultStore, checkpoint: str, trigger: dict | None = None, **windows: str):
    """Start the live query ``name`` and return it. ``windows`` are the ``size``,
    ``slide`` and ``delay`` of price swings."""
    if windows and name not in ("price_swings", "corrected_swings"):
        raise SystemExit(f"{name} takes no {', '.join(windows)}")
    if name == "corrected_swings":
        return start_corrected_swings(messages, f"{store.location}/{name}", checkpoint, trigger, **windows)
    if name == "swing_alerts":
        return start_swing_alerts(messages, f"{store.location}/{name}", checkpoint, trigger)
    if name == "live_vs_baseline":
        baseline = collection_scan(spark, store, "average_prices", schemas.BASELINE)
        return service.start_live_vs_baseline(messages, baseline, store, checkpoint, trigger)
    if name == "market_board":
        return board.start_market_board(messages, store, f"{checkpoint.rstrip('/')}-state", checkpoint, trigger)
    return getattr(service, f"start_{name}")(messages, store, checkpoint, trigger, **windows)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coinlens.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=QUERIES)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka brokers, as host:port with commas between")
    source.add_argument("--folder", help="folder of message files")
    parser.add_argument("--topic", default=TICK_TOPIC)
    parser.add_argument("--store", required=True, help="folder, or database name for other formats")
    parser.add_argument("--format", default="parquet", help=f"{', '.join(FILE_FORMATS)} or a connector's name")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the store")
    parser.add_argument("--checkpoint", required=True)
    for name, what in (("size", "length of a price-swing window"), ("slide", "time between their starts"),
                       ("delay", "how long they wait for late ticks")):
        parser.add_argument(f"--{name}", metavar="SPAN", help=f"{what}, for example '5 minutes'")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--once", action="store_true", help="stop when all present messages are done")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    messages = file_topic_source(spark, args.folder) if args.folder else topic_source(spark, args.brokers, args.topic)
    store = ResultStore(args.store, args.format, dict(option.split("=", 1) for option in args.option))
    windows = {name: value for name in ("size", "slide", "delay") if (value := getattr(args, name))}
    wait(start(spark, args.query, messages, store, args.checkpoint, AVAILABLE_NOW if args.once else None, **windows))


if __name__ == "__main__":
    main()
