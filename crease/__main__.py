"""Command-line runner: ``python -m crease <job> <data_dir> [options]``.

``python -m crease --list`` lists the jobs.  A job reads the tables in
``data_dir`` (``<name>.parquet`` each) and either shows its first rows or,
with ``--output``, writes the whole result as Parquet or CSV.  A streaming
job given ``--work-dir`` keeps its result and progress there and resumes from
it the next time.

``python -m crease full_analysis_run --csv DELIVERIES MATCHES APPEARANCES PLAYERS``
runs the whole analysis on CSV exports.  It shows how many rows each report has
or, with ``--output``, writes every report into a folder of its own.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

FULL_RUN = "full_analysis_run"


def main(argv: list[str] | None = None) -> int:
    from crease.plans.jobs import available_jobs

    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="crease", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the feed's Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--work-dir", help="folder in which a streaming job keeps its result and progress")
    parser.add_argument("--csv", nargs=4, metavar=("DELIVERIES", "MATCHES", "APPEARANCES", "PLAYERS"),
                        help=f"CSV exports to run {FULL_RUN} on")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from spark-submit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, summary in sorted([(n, fn.__doc__ or "") for n, fn in jobs.items()] + [(FULL_RUN, full_run.__doc__)]):
            print(f"{name:36s} {summary.strip().splitlines()[0] if summary else ''}")
        return 0
    if args.job == FULL_RUN:
        if not args.csv:
            parser.error(f"{FULL_RUN} needs --csv")
    elif args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    if args.work_dir and not args.job.startswith("stream_"):
        parser.error("--work-dir is for streaming jobs")

    from crease.session import build_session

    spark = build_session(f"crease-{args.job}", master=args.master)
    if args.job == FULL_RUN:
        full_run(spark, args)
        return 0
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    deliver(jobs[args.job](spark, args.data_dir, **options), args, args.output)
    return 0


def deliver(result: DataFrame, args: argparse.Namespace, output: str | None) -> None:
    """Write the whole result to ``output``, or show its first rows."""
    if not output:
        result.show(args.show, truncate=False)
        return
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(output)
    else:
        writer.parquet(output)


def full_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """The whole analysis from four CSV exports: six reports (takes --csv)."""
    from crease.plans.analysis_run import full_analysis_run

    run = full_analysis_run(spark, *args.csv)
    if not args.output:
        deliver(run.summary, args, None)
        return
    for name, report in run.reports.items():
        deliver(report, args, f"{args.output.rstrip('/')}/{name}")


if __name__ == "__main__":
    sys.exit(main())
