"""Run a job from the command line.

    python -m indicata list
    python -m indicata run JOB DATA_DIR [--show N] [--output PATH] [--master URL]

``--output`` writes the result as Parquet (replacing PATH); otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import sys

from indicata.jobs import JOBS
from indicata.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="indicata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            summary = " ".join((fn.__doc__ or "").split()).split(". ")[0].rstrip(".")
            print(f"{name}: {summary}")
        return 0
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
