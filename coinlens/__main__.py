"""Run one job by name over a folder of tables and print or save its result.

    python -m coinlens market_share /data/coins --show 20
    python -m coinlens mean_prices /data/coins --out /data/out/mean_prices
    python -m coinlens cap_trends /data/coins --start 2017-01-01 --end 2018-12-31 --n 10

Job names are the functions ``<name>_job`` of ``coinlens.jobs``. Report
parameters (--start, --end, --n, --budget, --year, --day, --points, --exclude) replace the
defaults of the reports over coin_listing and price_history. A report that is
stored as a collection is stored with these values, in the folder --store if
given.
"""

from __future__ import annotations

import argparse
import inspect

from . import tables
from .config import build_session
from .jobs import batch, ingest, live, snapshots
from .plans import history, market
from .sources.store import ResultStore

_MODULES = (batch, ingest, live, snapshots)
_REPORT_MODULES = (market, history)
_PARAMETERS = ("start", "end", "n", "budget", "year", "day", "points", "exclude")


def job_names() -> list[str]:
    return sorted(n[:-4] for m in _MODULES for n in vars(m) if n.endswith("_job"))


def find_job(name: str):
    for module in _MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}; choose one of: {', '.join(job_names())}")


def run_report(spark, name: str, tables_dir: str, params: dict):
    """Run the job ``name`` with report parameters, or if it takes none, the
    report function of that name over the folder's history and coins."""
    job = find_job(name)
    report = next((found for module in _REPORT_MODULES if (found := getattr(module, name, None))), None)
    own = inspect.signature(job).parameters
    accepted = set(own) | (set(inspect.signature(report).parameters) if report else set())
    if unknown := sorted(set(params) - accepted):
        raise SystemExit(f"{name} takes no {', '.join(unknown)}")
    if "options" in own or set(params) <= set(own):
        return job(spark, tables_dir, **params)
    return report(tables.history(spark, tables_dir), tables.coins(spark, tables_dir), **params)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coinlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, for example market_share")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    for name in ("start", "end", "day"):
        parser.add_argument(f"--{name}", help="a date, YYYY-MM-DD")
    for name in ("n", "budget", "year", "points"):
        parser.add_argument(f"--{name}", type=int)
    parser.add_argument("--exclude", action="append", metavar="FRAGMENT",
                        help="leave out coins whose name holds this; may be repeated")
    parser.add_argument("--store", help="folder of the collections that the job replaces")
    args = parser.parse_args(argv)
    params = {k: getattr(args, k) for k in _PARAMETERS if getattr(args, k) is not None}
    if args.store:
        params["store"] = ResultStore(args.store)
    result = run_report(build_session(args.master), args.job, args.tables_dir, params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
