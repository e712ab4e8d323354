"""Command line: run the warehouse refresh or any named job over a folder of raw tables.

    python -m quarterdeck refresh /data/raw
    python -m quarterdeck run valuation_score /data/raw --out /data/out/valuation_score
    python -m quarterdeck list
"""

from __future__ import annotations

import argparse
import sys

from quarterdeck.plans import analysis, checks, gold, market, operations, publish, refresh, silver, trades, upserts
from quarterdeck.session import build_session
from quarterdeck.streaming import bars, pauses, quality
from quarterdeck.streaming import upserts as stream_upserts

MODULES = [silver, gold, refresh, checks, operations, upserts, analysis, market, publish, trades, bars, pauses, quality, stream_upserts]


def named_jobs() -> dict:
    """Every public function of the plan modules that takes ``(spark, source_dir)``."""
    import inspect

    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarterdeck")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    r = sub.add_parser("refresh", help="refresh bronze, silver, gold and the quality report")
    r.add_argument("source_dir")
    j = sub.add_parser("run", help="run one named job")
    j.add_argument("job")
    j.add_argument("source_dir")
    j.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    jobs = named_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    spark = build_session()
    if args.command == "refresh":
        refresh.refresh_warehouse(spark, args.source_dir).show(truncate=False)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
