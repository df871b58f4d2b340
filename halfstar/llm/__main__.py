"""Run one corpus job and write its result: ``python -m halfstar.llm JOB DATA_DIR --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from halfstar.llm import jobs
from halfstar.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_languages,
        jobs.toxicity_scores,
        jobs.simhash_components,
        jobs.embedding_components,
        jobs.nearest_embeddings,
        jobs.hard_negatives,
        jobs.benchmark_matches,
        jobs.source_mix,
        jobs.document_token_counts,
        jobs.packed_sequences,
        jobs.streamed_sequences,
        jobs.compressed_token_index,
        jobs.sharded_documents,
    )
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    jobs_help = "\n".join(f"  {name:24}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="halfstar.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and so on"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the 'result' and any 'files'"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    output_dir_args = (
        [f"{args.output}/files"]
        if "output_dir" in inspect.signature(job).parameters
        else []
    )
    job(spark, args.data_dir, *output_dir_args).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    given = parse_arguments()
    with build_session(
        given.cores, dict(setting.split("=", 1) for setting in given.conf)
    ) as session:
        execute(session, given)
