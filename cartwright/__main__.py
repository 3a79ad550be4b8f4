"""Run one job and write its result: ``python -m cartwright JOB ROOT OUT [--dest FOLDER]``.

ROOT holds the input tables (``ROOT/<table>.parquet``); the result is written to OUT, which must
not exist yet. Jobs that publish tables or keep stream checkpoints put them into ``--dest``: a
second run with the same folder resumes a stream, or replaces published tables by new versions.
Without it they start afresh below ``spark.checkpoint.dir``. With ``--every SECONDS`` the job runs
again and again until it is stopped, and each result gets its own folder below OUT.
"""

from __future__ import annotations

import argparse
import inspect
import time

from cartwright.jobs import JOBS
from cartwright.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwright", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--dest", default=None, help="folder of published tables and stream checkpoints")
    parser.add_argument("--every", type=float, default=None, metavar="SECONDS",
                        help="run again this long after each run; needs --dest")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--master", default=None, help="e.g. local[8]; spark-submit sets it")
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], {}
    if args.dest:
        if "dest" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no tables, so it takes no --dest")
        options["dest"] = args.dest
    elif args.every is not None:
        parser.error("--every needs --dest, where the next run resumes")
    spark = build_session(f"cartwright-{args.job}", master=args.master)
    while True:
        out = args.out if args.every is None else f"{args.out}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}"
        writer = job(spark, args.root, **options).write
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(out)
        if args.every is None:
            return
        time.sleep(args.every)


if __name__ == "__main__":
    main()
