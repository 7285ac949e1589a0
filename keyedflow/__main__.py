"""Run one job from the command line and write its result as Parquet.

    python -m keyedflow JOB DATA_DIR OUTPUT [--show N]

``OUTPUT`` must not exist yet.
``DATA_DIR`` holds the input tables as ``<table>.parquet``; the session's
``spark.checkpoint.dir`` must name shared storage for jobs that keep tables or streams.
``python -m keyedflow --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keyedflow.plans import contacts, probes, readings, streams, topic

MODULES = (contacts, probes, readings, streams, topic)


def jobs() -> dict:
    """Job name to function of (spark, data_dir), for every job defined in keyedflow.plans."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith(("_", "read_", "run_")):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyedflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in available:
        parser.error(f"give JOB DATA_DIR OUTPUT; JOB is one of: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"keyedflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
