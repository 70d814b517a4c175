"""Command-line interface for the corpus jobs: ``python -m churn_spark.llm JOB SOURCE TARGET``."""

import argparse
from collections.abc import Sequence

from churn_spark.llm.jobs import JOBS
from churn_spark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="churn_spark.llm", description="Jobs that prepare text for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("source", help="a folder of Parquet tables")
        job_parser.add_argument(
            "target", help="a new folder for the result, as Parquet"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.source).write.parquet(options.target)


if __name__ == "__main__":
    main()
