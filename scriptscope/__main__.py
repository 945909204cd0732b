"""Run one job over a folder of tables and write its result.

    python -m scriptscope list
    python -m scriptscope run speaker_leaderboard --input /data/show --output /out/leaderboard
    spark-submit --py-files scriptscope.zip -m scriptscope run ...   (or a launcher script)

The output path must not exist yet; results are written as Parquet (or CSV with --format csv).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scriptscope.plans import presence, reports, sentiment, speakers, streams, transcript, words, writers
from scriptscope.plans.inputs import CuratedFolder

MODULES = (transcript, speakers, presence, writers, words, sentiment, streams, reports)


def jobs() -> dict[str, object]:
    """Every public function of the plan modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            required = [
                p for p in inspect.signature(fn).parameters.values()
                if p.default is inspect.Parameter.empty
            ]
            if params[:2] == ["spark", "folder"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scriptscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--lines", help="curated lines table to read instead of the raw transcript")
    run.add_argument("--output", required=True, help="new path for the result")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"scriptscope-{args.job}").getOrCreate()
    folder = CuratedFolder(args.input, args.lines) if args.lines else args.input
    result = available[args.job](spark, folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
