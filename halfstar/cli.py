"""Command-line interface to list jobs, run a job, or run the full study on supplier exports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.registry import all_jobs
from halfstar.runtime import path_exists
from halfstar.session import build_session
from halfstar.sources.archives import RATINGS_MEMBER, read_archive_files
from halfstar.sources.outputs import OutputFolder
from halfstar.workflows.ingest import load_archive
from halfstar.workflows.study import run_study_from_archives, run_study_from_text_files


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="halfstar",
        description="Load, explore, split and model ratings with Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "data_dir",
        help="the folder that holds ratings.parquet, movies.parquet and so on",
    )
    run_parser.add_argument(
        "--output",
        help="the folder for the job's tables; without it the result is only shown",
    )

    study_parser = subparsers.add_parser(
        "study", help="run or resume the whole study on supplier exports"
    )
    study_parser.add_argument(
        "exports",
        help="a folder with ratings.dat and movies.dat, or a file, folder or glob of zips",
    )
    study_parser.add_argument(
        "--output", required=True, help="the folder that keeps every stage"
    )

    load_parser = subparsers.add_parser(
        "load", help="load one zip export of any size into a table"
    )
    load_parser.add_argument("archive", help="the zip file")
    load_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the ratings, the catalogue and the quarantine",
    )

    for subparser in (run_parser, study_parser, load_parser):
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this machine; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
    return parser.parse_args(argv)


def format_job_descriptions() -> str:
    lines = []
    for module, jobs in groupby(all_jobs().values(), key=lambda job: job.__module__):
        lines += [
            module,
            *(f"  {job.__name__:32}{job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    return "\n".join(lines)


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "study":
        output = OutputFolder(spark, args.output)
        if path_exists(spark, f"{args.exports}/{RATINGS_MEMBER}"):
            return run_study_from_text_files(args.exports, output)
        return run_study_from_archives(read_archive_files(spark, args.exports), output)
    if args.command == "load":
        return load_archive(args.archive, OutputFolder(spark, args.output))
    job = all_jobs()[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data_dir, args.output)
    result = job(spark, args.data_dir)
    return (
        OutputFolder(spark, args.output).publish(args.job, result)
        if args.output
        else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "list":
        print(format_job_descriptions())
        return
    with build_session(
        args.cores, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        execute(spark, args).show(
            args.rows, truncate=60, vertical=args.command == "study"
        )
