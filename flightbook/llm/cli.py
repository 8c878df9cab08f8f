"""Command-line interface for the corpus jobs: `python -m flightbook.llm JOB INPUT OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flightbook.llm import jobs
from flightbook.llm.batches import configure_arrow_batch_size
from flightbook.session import start_session

JOBS = (
    jobs.secret_spans,
    jobs.personal_data_spans,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.language_predictions,
    jobs.likelihood_scores,
    jobs.near_copy_groups,
    jobs.benchmark_overlap,
    jobs.token_digests,
    jobs.shard_manifest,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m flightbook.llm", description=jobs.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("input", help="a folder with documents.parquet")
        subparser.add_argument("output", help="a Parquet table that does not exist yet")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result. An output that already exists is an error."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    configure_arrow_batch_size(spark)
    args.job(spark, args.input).write.parquet(args.output)
