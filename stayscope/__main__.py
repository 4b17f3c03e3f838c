"""Run one job from the command line and write its result as Parquet.

    python -m stayscope list
    python -m stayscope run feature_table /data/toronto /data/out/features \
        --master local[8] --checkpoint-dir /shared/checkpoints

Jobs are the table-level functions of ``stayscope.jobs`` and
``stayscope.streaming.jobs``; each reads the input tables of the data folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stayscope import jobs
from stayscope.session import build_session
from stayscope.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name -> function of (spark, data_dir)."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stayscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("output", help="Parquet folder to write; must not exist")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    run.add_argument("--checkpoint-dir", default=None,
                     help="shared folder for intermediate data (spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in found:
        print(f"unknown job {args.job!r}; see 'python -m stayscope list'", file=sys.stderr)
        return 2
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    found[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
