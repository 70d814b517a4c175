"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from churn_spark.domain import InsufficientDataError
from churn_spark.functions.dates import parse_moment
from churn_spark.plans.catalog import all_jobs
from churn_spark.session import build_session
from churn_spark.sources.store import Store


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif annotation in (datetime, datetime | None):
        parser.add_argument(
            flag,
            type=parse_moment,
            default=parameter.default,
            help="an ISO date or time",
        )
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        parser.add_argument(
            flag,
            type={date: date.fromisoformat, int: int}.get(annotation, str),
            default=parameter.default,
        )


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or the configuration names one",
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="churn-spark", description="Customer-churn jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    describe_parser = subparsers.add_parser(
        "describe",
        parents=[common_parser],
        help="Show an output's current folders and notes.",
    )
    describe_parser.add_argument("output_dir")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.add_argument(
            "source",
            help="a folder of Parquet tables, a job's output folder or a JDBC URL",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            # These parameters take Python objects, so the CLI always uses their defaults.
            if parameter.name not in ("service", "classifier"):
                _add_option(job_parser, parameter)
        job_parser.add_argument(
            "--save-to",
            help="a new folder for the returned rows as Parquet; else some are shown",
        )
    return parser


def _print_store_summary(spark: SparkSession, output_dir: str) -> None:
    store = Store(spark, output_dir)
    print(
        json.dumps(
            {
                "version": store.version,
                "folders": store.folders(),
                "notes": store.notes,
            },
            indent=2,
        )
    )


def _run_job(
    spark: SparkSession, job: Callable, source: str, save_to: str | None, **options
) -> None:
    result_df = job(spark, source, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=40)
    if options.get("output_dir"):
        _print_store_summary(spark, options["output_dir"])


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    command = options.pop("command")
    try:
        if command == "describe":
            _print_store_summary(spark, **options)
        else:
            _run_job(spark, all_jobs()[command], **options)
    except InsufficientDataError as error:
        raise SystemExit(f"{command}: {error}") from error
