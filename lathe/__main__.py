"""Command line: run one job over a folder of tables.

    python -m lathe list
    python -m lathe run slot_features /data/tables --out /data/out/slot_features
    python -m lathe run team_standings /data/tables --show 20

A job is any function of ``lathe.plans`` taking ``(spark, tables_dir)``; its result is written as
parquet to ``--out`` (replacing what is there) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lathe.plans import captures, games, messages, players, signals, streams, words

MODULES = (signals, messages, captures, games, players, words, streams)


def jobs() -> dict[str, object]:
    """Plan functions whose first two parameters are ``spark`` and ``tables_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lathe", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    found = jobs()
    if args.cmd == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'python -m lathe list'")

    from lathe.session import build_session

    spark = build_session(f"lathe-{args.job}", master=args.master)
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
