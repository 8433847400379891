"""Run one job over a data folder and write its result as Parquet.

    python -m kairos.run optins_daily_series --data /data/marketing --out /out/optins_daily

The output folder must not exist yet; each run writes a new folder.  The list of
jobs is ``python -m kairos.run --list``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from kairos.plans import indexes, members, metrics, optins, revenue, traffic
from kairos.streaming import jobs as streaming

MODULES = (members, optins, traffic, revenue, metrics, indexes, streaming)


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn):
        return False
    sig = inspect.signature(fn)
    required = [p.name for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame)


def jobs() -> dict[str, object]:
    """Every job: a public function of (spark, data_dir) returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kairos.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.data or not args.out:
        parser.error("give a known job, --data and --out")
    spark = SparkSession.builder.appName(f"kairos-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    available[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
