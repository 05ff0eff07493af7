"""Run a named job over an archive folder.

    python -m reelhouse list
    python -m reelhouse run pattern_match /data/archive [--out /data/out] [--format parquet] [--show 20]

Jobs are the functions of ``reelhouse.plans`` that take ``(spark, root)``.
Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from reelhouse import plans
from reelhouse.session import build_session


def jobs() -> dict:
    found = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try: python -m reelhouse list", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
