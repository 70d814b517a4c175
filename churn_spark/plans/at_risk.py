"""Jobs that build the weekly model's at-risk report and the reports derived from it."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from churn_spark.domain import CUSTOMER_KEY, PROBABILITY, WEEKLY
from churn_spark.functions.dates import current_time
from churn_spark.functions.prompts import COHORT_SYSTEM_PROMPT
from churn_spark.models.model import Model
from churn_spark.models.scoring import score
from churn_spark.models.segments import with_segments
from churn_spark.models.storage import load_model
from churn_spark.operators import reports
from churn_spark.operators.features import aggregate_trailing_window
from churn_spark.plans.inputs import load_report_customers, load_scored_records
from churn_spark.session import create_local_df
from churn_spark.sources.csv_files import overwrite_csv
from churn_spark.sources.files import FileSystem
from churn_spark.sources.store import Store, get_output_store
from churn_spark.sources.tables import WEEKLY_TABLE, read_table
from churn_spark.sources.text_service import TextService, ask, get_configured_service

_SUMMARY_SCHEMA = "churn_count bigint, top_factor_1 string, top_factor_2 string, prompt string, recommendations string"


def _build_summary(
    at_risk_df: DataFrame, model: Model, service: TextService | None
) -> dict:
    """Build the report summary with advice. The service is called on the driver so task retries cannot repeat it."""
    summary = (
        reports.build_report_summary(at_risk_df, model.top_factors).first().asDict()
    )
    response = ask(
        service or get_configured_service(at_risk_df.sparkSession),
        COHORT_SYSTEM_PROMPT,
        summary["prompt"],
    )
    return summary | {"recommendations": response.recommendations}


def publish_report(
    customers_df: DataFrame,
    model: Model,
    store: Store,
    service: TextService | None,
    keep_company: bool = False,
) -> DataFrame:
    """Score weekly records and publish the at-risk customers, overwriting the store's previous report.

    A single commit writes ``at_risk`` (Parquet, also returned) and ``summary`` (JSON with the count and the
    advice). A human-readable CSV is then exported, sorted by customer key and always named
    ``report/part-<n>.csv``. Only at-risk customers are sorted.
    """
    at_risk_df = reports.filter_at_risk(score(customers_df, model)).select(
        *CUSTOMER_KEY, *WEEKLY.features, PROBABILITY
    )
    with store.commit(model=model.name) as commit:
        report_df = commit.replace(
            "at_risk", reports.with_top_factors(at_risk_df, model.top_factors)
        )
        summary_json = json.dumps(_build_summary(report_df, model, service))
        FileSystem(store.spark, commit.new_folder("summary")).create_text(
            "summary.json", summary_json + "\n"
        )
    overwrite_csv(
        reports.select_report_columns(report_df.orderBy(*CUSTOMER_KEY), keep_company),
        f"{store.root}/report",
    )
    return report_df


def next_week_at_risk(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    service: TextService | None = None,
    keep_company: bool = False,
) -> DataFrame:
    """Publish the main report: at-risk customers with their aggregates and the weekly model's top two factors.

    The report is written as CSV, without ``company_id`` unless ``keep_company`` is set, along with a summary
    containing the count and one advice text. An empty window raises an error; a window with no at-risk
    customers does not.
    """
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    customers_df = load_report_customers(spark, source, as_of)
    store = get_output_store(spark, output_dir, "at-risk")
    return publish_report(customers_df, model, store, service, keep_company).drop(
        PROBABILITY
    )


def at_risk_summary(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    service: TextService | None = None,
) -> DataFrame:
    """Return only the report summary: the at-risk count, the top two factors and one strategy advice text."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    at_risk_df = reports.filter_at_risk(
        score(load_report_customers(spark, source, as_of), model)
    )
    return create_local_df(
        spark, [_build_summary(at_risk_df, model, service).values()], _SUMMARY_SCHEMA
    )


def revenue_at_risk(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the customer count and twelve-week revenue at risk per company, according to the weekly model."""
    as_of = as_of or current_time()
    aggregates_df = aggregate_trailing_window(
        read_table(spark, source, WEEKLY_TABLE), as_of
    )
    return reports.revenue_at_risk(
        score(aggregates_df, load_model(spark, model_dir or source, WEEKLY))
    )


def retention_shortlist(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    top_n: int = reports.DEFAULT_SHORTLIST_SIZE,
) -> DataFrame:
    """Return each company's top at-risk customers by expected loss (churn probability times twelve-week spend)."""
    as_of = as_of or current_time()
    return reports.top_customers_by_expected_loss(
        load_scored_records(spark, source, WEEKLY, as_of, model_dir), top_n
    )


def at_risk_changes(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return customers who entered or left the at-risk list since last week, as a change feed for campaign tools."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    return reports.diff_at_risk_customers(
        read_table(spark, source, WEEKLY_TABLE), model, as_of
    )


def at_risk_segments(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Group at-risk customers into four behavioural segments for targeted retention campaigns."""
    as_of = as_of or current_time()
    at_risk_df = reports.filter_at_risk(
        load_scored_records(spark, source, WEEKLY, as_of, model_dir)
    )
    return with_segments(
        at_risk_df.select(*CUSTOMER_KEY, *WEEKLY.features), WEEKLY.features
    )
