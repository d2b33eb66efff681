"""Command line: run audit jobs on a folder of screening tables.

    python -m fairscope list
    python -m fairscope run fairness_report /data/screenings
    python -m fairscope run group_report /data/screenings --out /results/group_report --format csv
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fairscope", description="Group-fairness audits on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--replace", action="store_true", help="replace an existing --out folder")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--rows", type=int, default=50, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from fairscope.plans.catalog import jobs
    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see `python -m fairscope list`", file=sys.stderr)
        return 2
    from fairscope.session import build_session
    from fairscope.sources.reports import write_table
    spark = build_session(args.master)
    result = catalog[args.job](spark, args.base_dir)
    if args.out:
        write_table(result, args.out, args.format, replace=args.replace)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
