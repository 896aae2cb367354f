"""Run one report over a warehouse folder.

    python -m patronage REPORT ROOT [--show N] [--out FOLDER] [--master URL]

REPORT is the name of a report function in ``patronage.plans`` (for example
``retention_matrix`` or ``tier_comparison_report``); ROOT holds one Parquet
folder per table, or is ``catalog:NAME`` for the database NAME of the Spark catalog. With ``--out`` the result is written as Parquet there
(the folder must not exist yet); otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from patronage.session import build_session

PLAN_MODULES = ("allowance", "audit", "benefits", "campaigns", "cohorts", "dimensions", "loads", "profiles", "rfm",
                "sales", "tiers")


def find_report(name: str):
    for mod in PLAN_MODULES:
        module = importlib.import_module(f"patronage.plans.{mod}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m patronage", description=__doc__.split("\n")[0])
    parser.add_argument("report")
    parser.add_argument("root")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    fn = find_report(args.report)
    if fn is None:
        print(f"unknown report {args.report!r}", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    df = fn(spark, args.root)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
