"""Command-line runner: ``python -m larkspur list`` or ``python -m larkspur run NAME BASE_DIR``.

``run`` computes one report over the tables in BASE_DIR and prints its first
rows, or writes the whole result as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from larkspur.catalog import reports
from larkspur.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m larkspur")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name")
    run.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--out", help="write the full result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    catalog = reports()
    if args.command == "list":
        print("\n".join(sorted(catalog)))
        return 0
    if args.name not in catalog:
        print(f"unknown report {args.name!r}; try 'list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = catalog[args.name](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
