"""Command line: run one job over a folder of tables.

    python -m quadrangle JOB BASE_DIR [--after DIR]... [--out PATH] [--show N] [--apply OUT_DIR]

``--out`` stores the job's result as Parquet, ``--show`` prints rows, and
``--apply`` (batch-write jobs) stores the tables the batch changed and the
outcomes under OUT_DIR with a commit marker; unchanged tables stay in
BASE_DIR.  To read what earlier batches stored, name each one's OUT_DIR with
``--after``, oldest first; streams read BASE_DIR alone.  Without ``spark.checkpoint.dir`` in the
Spark configuration, pass ``--checkpoint-dir`` naming shared storage.
"""

from __future__ import annotations

import argparse

from quadrangle.jobs import catalog, writes
from quadrangle.session import build_session
from quadrangle.sources.tables import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quadrangle")
    parser.add_argument("job", choices=sorted(catalog.JOBS))
    parser.add_argument("base_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--apply")
    parser.add_argument("--after", action="append", default=[])
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    if args.after and args.job in catalog.STREAMS:
        parser.error(f"{args.job} reads BASE_DIR alone")
    base_dir = [args.base_dir, *args.after] if args.after else args.base_dir

    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.apply:
        result_fn = getattr(writes, f"{args.job}_result", None)
        if result_fn is None:
            parser.error(f"{args.job} is not a batch-write job")
        writes.run_write(spark, result_fn(spark, base_dir), args.apply)
        return
    df = catalog.JOBS[args.job](spark, base_dir)
    if args.out:
        write_table(df, args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())


if __name__ == "__main__":
    main()
