"""Command line: run one job over a folder of tables.

    python -m keyflow list
    python -m keyflow <job> --data-dir DIR [--param name=value ...] [--output PATH]
                      [--master local[8]] [--checkpoint-dir DIR] [--show N]

Parameters are the job function's keyword arguments (for example ``topic_name=payments``
or ``window_ms=5``); integers and floats are converted. With ``--output`` the result is
written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keyflow.plans.catalog import JOBS
from keyflow.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", help="job name, or 'list'")
    ap.add_argument("--data-dir", help="folder holding <table>.parquet inputs")
    ap.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    ap.add_argument("--output", help="write the result here as Parquet")
    ap.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    ap.add_argument("--checkpoint-dir", default=None,
                    help="shared folder for checkpoints when the session has none")
    ap.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = ap.parse_args(argv)

    if args.job == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS:
        ap.error(f"unknown job {args.job!r}; see 'python -m keyflow list'")
    if not args.data_dir:
        ap.error("--data-dir is required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, app_name=f"keyflow-{args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = JOBS[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
