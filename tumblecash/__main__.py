"""Command line: run one job over a table folder and write its result as Parquet.

    python -m tumblecash JOB TABLES_DIR OUT_DIR [--window-seconds N] [--master URL] [--checkpoint-dir DIR]

With spark-submit, ship the zipped package with ``--py-files`` and call
``main`` from a small driver script with the same arguments.  The job's
own outputs (published records, quarantine, checkpoints) go to a run folder
under ``spark.checkpoint.dir``; the returned table is written to OUT_DIR.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tumblecash.plans import backfill, corrected, loading, messages, repair, summaries, text
from tumblecash.session import build_session
from tumblecash.streaming import handover, late, wallclock
from tumblecash.streaming import jobs as streams

JOBS = {
    name: fn
    for module in (messages, backfill, corrected, loading, repair, summaries, text, streams, handover, late, wallclock)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn)
    and fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tumblecash", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--window-seconds", type=int, default=None)
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    fn = JOBS[args.job]
    kwargs = {}
    if args.window_seconds is not None:
        if "window_seconds" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has a fixed window size")
        kwargs["window_seconds"] = args.window_seconds
    fn(spark, args.tables_dir, **kwargs).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
