"""Batch jobs that score tables, uploaded files and JSON requests with the saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from churn_spark.domain import CUSTOMER_KEY, LIFETIME, PREDICTION, PROBABILITY, WEEKLY
from churn_spark.functions.dates import current_time
from churn_spark.models.per_company import read_company_models, score_by_company
from churn_spark.models.scoring import score
from churn_spark.models.storage import ModelFolder, load_model
from churn_spark.operators import exports, reports, uploads
from churn_spark.operators.advice import DEFAULT_CONCURRENCY
from churn_spark.operators.joins import compute_changeset
from churn_spark.operators.requests import distinct_requests
from churn_spark.operators.rollups import clean_orders
from churn_spark.plans.advice import CachedAdviceClient
from churn_spark.plans.inputs import load_labelled_records
from churn_spark.session import materialize, new_scratch_path
from churn_spark.sources import csv_files
from churn_spark.sources.csv_parts import overwrite_parts
from churn_spark.sources.store import get_output_store
from churn_spark.sources.tables import (
    FEED_TABLE,
    REQUESTS_TABLE,
    SCORING_ROWS_TABLE,
    SUMMARY_TABLE,
    UPLOADS_TABLE,
    WEEKLY_TABLE,
    read_table,
)
from churn_spark.sources.text_service import TextService

RISK_TABLE = "customer_risk"


def score_rows(
    spark: SparkSession, source: str, *, model_dir: str | None = None
) -> DataFrame:
    """Append the lifetime model's probability and prediction to every scoring row.

    Both are null for a row with a null, NaN or infinite feature.
    """
    return score(
        read_table(spark, source, SCORING_ROWS_TABLE),
        load_model(spark, model_dir or source, LIFETIME),
    )


def score_batch(
    spark: SparkSession,
    source: str,
    *,
    csv_dir: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score CSV uploads from the uploads table or ``csv_dir`` and return the accepted records.

    Each accepted upload is written under ``scored`` as ``upload_id=<id>/part-<n>.csv``. Every part file has
    a header, all the upload's columns and ``churn_prediction``. Rejected uploads are listed with the reason
    under ``rejected``, and ``ledger`` lists every upload by id and file name.
    """
    model = load_model(spark, model_dir or source, LIFETIME)
    files = (
        csv_files.read_upload_folder(spark, csv_dir)
        if csv_dir
        else read_table(spark, source, UPLOADS_TABLE)
    )
    lines = materialize(uploads.score_lines(uploads.parse_lines(files), model))
    with get_output_store(spark, output_dir, "scored-uploads").commit(
        model=model.name
    ) as commit:
        ledger = commit.replace("ledger", uploads.validate_uploads(lines))
        accepted = uploads.filter_accepted_lines(lines, ledger)
        commit.replace("rejected", uploads.filter_rejected_uploads(ledger))
        uploads.write_scored_uploads(accepted, commit.new_folder("scored"))
    return uploads.select_typed_records(accepted, PREDICTION)


def score_csv_export(
    spark: SparkSession,
    source: str,
    *,
    model_dir: str,
    output_dir: str | None = None,
    records_per_part: int = exports.RECORDS_PER_PART,
) -> DataFrame:
    """Score CSV exports too large for a single upload and write them as CSV, preserving each field's text.

    ``source`` is a ``.csv`` file or a directory of them, in which quotes may only enclose whole fields. Each
    file is written to ``<output_dir>/<file name>.scored/part-<n>.csv``, overwriting any previous part files.
    A record without five finite features is kept with no prediction; a missing feature column is an error.
    """
    model = load_model(spark, model_dir, LIFETIME)
    lines = materialize(
        exports.score_export_lines(
            csv_files.read_lines(spark, source), model, records_per_part
        )
    )
    part_records = uploads.to_part_file_records(
        lines, concat("file_name", lit(".scored"))
    )
    overwrite_parts(
        part_records, output_dir or new_scratch_path(spark, "scored-exports")
    )
    return lines.filter("line_no > 0").select(
        "file_name", "customer_id", "segment", *LIFETIME.features, "note", PREDICTION
    )


def score_explained(
    spark: SparkSession,
    source: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    service: TextService | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Return a prediction, the model's top two factors and, if flagged, advice for each valid JSON request.

    Responses are written as JSON Lines under ``answers``. Invalid requests are written to ``quarantine``
    with the names of their invalid fields.
    """
    model = load_model(spark, model_dir or source, LIFETIME)
    store = get_output_store(spark, output_dir, "answers")
    requests = materialize(
        distinct_requests(read_table(spark, source, REQUESTS_TABLE), model.features)
    )
    responses = CachedAdviceClient(store, service, concurrency).advise(
        requests.filter("is_valid"), "request_id", model
    )
    with store.commit(model=model.name) as commit:
        responses.select(
            "request_id", *reports.response_columns(model.top_factors)
        ).write.json(commit.new_folder("answers"))
        invalid_requests = requests.filter(~col("is_valid"))
        commit.replace(
            "quarantine",
            invalid_requests.select("request_id", "received_at", "invalid_fields"),
        )
    factor_cols = reports.factor_columns(model.top_factors)
    return responses.select(
        "request_id", PREDICTION, *factor_cols, "prompt", "recommendations"
    )


def customer_risk_table(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table with one row per customer, holding both models' probabilities and which models flag them.

    Subsequent runs upsert only the changed rows and delete customers absent from both source tables.
    """
    as_of = as_of or current_time()
    models = ModelFolder(spark, model_dir or source)
    summary = read_table(spark, source, SUMMARY_TABLE)
    weekly = read_table(spark, source, WEEKLY_TABLE)
    risks = reports.compute_customer_risk(
        summary, weekly, models.live(LIFETIME), models.live(WEEKLY), as_of
    )
    store = get_output_store(spark, output_dir, "customer-risk")
    with store.commit(as_of=as_of) as commit:
        if RISK_TABLE in store:
            changes = compute_changeset(store.read(RISK_TABLE), risks, CUSTOMER_KEY)
            commit.upsert(RISK_TABLE, changes, CUSTOMER_KEY, remove=col("is_gone"))
        else:
            commit.replace(RISK_TABLE, risks)
    return store.read(RISK_TABLE)


def feed_rescore(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore only the customers with new orders in the feed and return their old and new lifetime risk."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, LIFETIME)
    orders = clean_orders(read_table(spark, source, FEED_TABLE))
    return reports.rescore_customers_with_orders(
        read_table(spark, source, SUMMARY_TABLE), orders, model, as_of
    )


def score_per_company(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each customer in the window with their company's weekly model, falling back to the shared model."""
    as_of = as_of or current_time()
    model_path = model_dir or source
    customers = materialize(load_labelled_records(spark, source, WEEKLY, as_of))
    scored = score_by_company(
        customers,
        read_company_models(spark, model_path),
        load_model(spark, model_path, WEEKLY),
    )
    return scored.select(*CUSTOMER_KEY, "model_scope", PROBABILITY, PREDICTION)
