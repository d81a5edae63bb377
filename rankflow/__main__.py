"""Command line: ``python -m rankflow JOB --data DIR [--out PATH] [--show N]``.

Runs one job over the tables in ``DIR``.  With ``--out`` the job's text report
(or, for jobs without one, its rows as Parquet) is written to ``PATH``, which
must not exist yet; otherwise the first rows are printed.  With ``--text`` the
folder holds raw text exports instead, and the result is rows.
"""

from __future__ import annotations

import argparse

from rankflow.jobs import JOBS, TEXT_JOBS, WRITERS
from rankflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rankflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--text", action="store_true", help="the folder holds places.tsv, ratings.csv and so on")
    parser.add_argument("--out", help="output path for the report or rows")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.text and args.job not in TEXT_JOBS:
        parser.error(f"--text works with {', '.join(sorted(TEXT_JOBS))}")
    job = (TEXT_JOBS if args.text else JOBS)[args.job]
    spark = build_session(master=args.master)
    if args.out and args.job in WRITERS and not args.text:
        WRITERS[args.job](spark, args.data, args.out)
    elif args.out:
        job(spark, args.data).write.mode("errorifexists").parquet(args.out)
    else:
        job(spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
