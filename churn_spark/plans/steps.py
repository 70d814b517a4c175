"""Individual pipeline steps, each run over its full input table for standalone inspection or reuse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from churn_spark.domain import (
    CUSTOMER_KEY,
    LABEL,
    LIFETIME,
    PREDICTION,
    PROBABILITY,
    WEEKLY,
)
from churn_spark.functions import dates, prompts
from churn_spark.functions.text import caption
from churn_spark.models.fitting import (
    MAX_TRAIN_ROWS,
    fit_forest,
    fit_logistic_regression,
)
from churn_spark.models.scoring import score, score_with_models
from churn_spark.models.storage import ModelFolder, load_model, save_model, to_tables
from churn_spark.operators import explain, features, reports, sampling, scaling, uploads
from churn_spark.operators.advice import DEFAULT_CONCURRENCY
from churn_spark.plans.advice import CachedAdviceClient
from churn_spark.plans.inputs import (
    load_complete_records,
    load_labelled_records,
    load_scored_records,
)
from churn_spark.plans.training import split_train_test
from churn_spark.session import materialize
from churn_spark.sources import csv_files
from churn_spark.sources.store import get_output_store
from churn_spark.sources.tables import (
    SCORING_ROWS_TABLE,
    SUMMARY_TABLE,
    UPLOADS_TABLE,
    WEEKLY_TABLE,
    read_table,
)
from churn_spark.sources.text_service import TextService


def uploaded_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed records of all valid CSV uploads, with columns resolved by header name."""
    lines = materialize(
        uploads.parse_lines(read_table(spark, source, UPLOADS_TABLE)).drop(
            "record", "fields"
        )
    )
    return uploads.select_typed_records(
        uploads.filter_accepted_lines(lines, uploads.validate_uploads(lines)), "line_no"
    )


def export_scoring_rows(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the scoring rows as CSV with a header, then read them back and cast them to the original types."""
    store = get_output_store(spark, output_dir, "export")
    rows = read_table(spark, source, SCORING_ROWS_TABLE)
    with store.commit() as commit:
        csv_files.write_csv(rows, commit.new_folder("rows"))
    exported = csv_files.read_csv(spark, store.path("rows"))
    return exported.select(*[exported[name].cast(dtype) for name, dtype in rows.dtypes])


def save_linear_model(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit a weekly logistic regression on all complete records, save it, and return the saved feature table."""
    as_of = as_of or dates.current_time()
    model = fit_logistic_regression(
        materialize(load_complete_records(spark, source, WEEKLY, as_of)), WEEKLY
    )
    store = get_output_store(spark, model_dir, "linear-model")
    save_model(store, model)
    return ModelFolder(spark, store.root).tables.features


def score_with_stored_models(
    spark: SparkSession, source: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each saved lifetime model's churn probability for every scoring row."""
    models = ModelFolder(spark, model_dir or source).of_family(LIFETIME)
    return score_with_models(
        read_table(spark, source, SCORING_ROWS_TABLE), models, keep=["row_id"]
    )


def model_inputs(
    spark: SparkSession, source: str, *, model_dir: str | None = None
) -> DataFrame:
    """Select the scoring rows' feature columns in the order the lifetime model expects."""
    model = load_model(spark, model_dir or source, LIFETIME)
    return features.select_features(
        read_table(spark, source, SCORING_ROWS_TABLE), model.features, keep=["row_id"]
    )


def trailing_weeks(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the weekly rows in the trailing twelve-week feature window."""
    as_of = as_of or dates.current_time()
    return features.filter_trailing_weeks(
        read_table(spark, source, WEEKLY_TABLE), as_of
    )


def label_scoring_rows(spark: SparkSession, source: str) -> DataFrame:
    """Label each scoring row using the lifetime churn rule."""
    return features.with_lifetime_label(
        read_table(spark, source, SCORING_ROWS_TABLE)
    ).select("row_id", LABEL)


def label_customers(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Label each customer in the window using the weekly churn rule."""
    as_of = as_of or dates.current_time()
    return load_labelled_records(spark, source, WEEKLY, as_of).select(
        *CUSTOMER_KEY, LABEL
    )


def trainable_records(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the lifetime records eligible for training: those with no missing features."""
    as_of = as_of or dates.current_time()
    return load_complete_records(spark, source, LIFETIME, as_of)


def flagged_customers(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the customers flagged by the weekly model, with their unscaled features and churn probability."""
    as_of = as_of or dates.current_time()
    flagged = reports.filter_at_risk(
        load_scored_records(spark, source, WEEKLY, as_of, model_dir)
    )
    return flagged.select(*CUSTOMER_KEY, *WEEKLY.features, PROBABILITY)


def flagged_with_factors(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the rows of the at-risk report without publishing it."""
    as_of = as_of or dates.current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    flagged = reports.filter_at_risk(
        score(load_complete_records(spark, source, WEEKLY, as_of), model)
    )
    return reports.with_top_factors(
        flagged.select(*CUSTOMER_KEY, *WEEKLY.features), model.top_factors
    )


def report_preview(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the at-risk report with its CSV columns, which exclude ``company_id``."""
    as_of = as_of or dates.current_time()
    return reports.select_report_columns(
        flagged_with_factors(spark, source, as_of=as_of, model_dir=model_dir)
    )


def sums_in_customer_order(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the twelve-week totals sorted by company and customer, with monetary values as exact decimals."""
    as_of = as_of or dates.current_time()
    return features.aggregate_trailing_window(
        read_table(spark, source, WEEKLY_TABLE), as_of
    ).orderBy(*CUSTOMER_KEY)


def factor_shares(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each flagged customer's top two factors, with each factor's percentage of their combined impact."""
    as_of = as_of or dates.current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    contributions = explain.compute_feature_contributions(
        reports.filter_at_risk(
            score(load_complete_records(spark, source, WEEKLY, as_of), model)
        ),
        model,
    )
    top_factors = contributions.filter(col("factor_rank") <= explain.N_TOP_FACTORS)
    shares = explain.with_impact_pct(top_factors, "contribution", CUSTOMER_KEY)
    return shares.select(
        *CUSTOMER_KEY,
        "factor_rank",
        caption(col("feature")).alias("caption"),
        "impact_pct",
    )


def active_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each summary row's span from first to last order in days, and rounded up to weeks and 30-day months."""
    span_days = dates.whole_days_between(col("earliest_tx_date"), col("latest_tx_date"))
    return read_table(spark, source, SUMMARY_TABLE).select(
        *CUSTOMER_KEY,
        span_days.alias("span_days"),
        dates.count_active_periods(span_days, 7).alias("active_weeks"),
        dates.count_active_periods(span_days, 30).alias("active_months"),
    )


def _select_lifetime_feature(
    spark: SparkSession, source: str, as_of: datetime, feature: str
) -> DataFrame:
    return load_labelled_records(spark, source, LIFETIME, as_of).select(
        *CUSTOMER_KEY, feature
    )


def days_since_last_order(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the number of whole days since the last order for each summary row."""
    as_of = as_of or dates.current_time()
    return _select_lifetime_feature(spark, source, as_of, "days_since_last_order")


def avg_order_count_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Return the average order count per active week for each summary row."""
    return _select_lifetime_feature(
        spark, source, dates.current_time(), "avg_order_count_weekly"
    )


def avg_order_count_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return the average order count per active 30-day month for each summary row."""
    return _select_lifetime_feature(
        spark, source, dates.current_time(), "avg_order_count_monthly"
    )


def avg_order_total_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Return the average spend per active week for each summary row."""
    return _select_lifetime_feature(
        spark, source, dates.current_time(), "avg_order_total_weekly"
    )


def avg_order_total_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return the average spend per active 30-day month for each summary row."""
    return _select_lifetime_feature(
        spark, source, dates.current_time(), "avg_order_total_monthly"
    )


def captioned_features(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Unpivot the weekly features to one row per customer and feature, with the feature's display caption."""
    as_of = as_of or dates.current_time()
    features_df = features.select_features(
        load_labelled_records(spark, source, WEEKLY, as_of),
        WEEKLY.features,
        CUSTOMER_KEY,
    )
    unpivoted = features_df.unpivot(
        CUSTOMER_KEY, list(WEEKLY.features), "feature", "value"
    )
    return unpivoted.withColumn("caption", caption(col("feature")))


def customer_prompts(
    spark: SparkSession, source: str, *, model_dir: str | None = None
) -> DataFrame:
    """Build the retention prompt for every scoring row, flagged or not, without calling the text service."""
    model = load_model(spark, model_dir or source, LIFETIME)
    prompt = prompts.build_customer_prompt(model.top_factors)
    return read_table(spark, source, SCORING_ROWS_TABLE).select(
        "row_id", prompt.alias("prompt")
    )


def result_records(
    spark: SparkSession,
    source: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    service: TextService | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Return, for each complete scoring row, the JSON response to a scoring request with the same values."""
    model = load_model(spark, model_dir or source, LIFETIME)
    rows = features.drop_incomplete(
        read_table(spark, source, SCORING_ROWS_TABLE), model.features
    )
    responses = CachedAdviceClient(
        get_output_store(spark, output_dir, "advice"), service, concurrency
    ).advise(rows, "row_id", model)
    return responses.select(
        "row_id",
        to_json(struct(*reports.response_columns(model.top_factors))).alias("result"),
    )


def split_lifetime_records(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the complete lifetime records, with ``is_test`` marking the stratified 20% held out from training."""
    as_of = as_of or dates.current_time()
    records = load_labelled_records(spark, source, LIFETIME, as_of)
    return split_train_test(records, LIFETIME)[0].select(*records.columns, "is_test")


def standardised_rows(
    spark: SparkSession, source: str, *, model_dir: str | None = None
) -> DataFrame:
    """Standardise the complete scoring rows with the lifetime model's saved scaler."""
    scaler = load_model(spark, model_dir or source, LIFETIME).scaler
    rows = features.drop_incomplete(
        read_table(spark, source, SCORING_ROWS_TABLE), scaler.features
    )
    scaled_features = zip(scaler.features, scaler.columns(), strict=True)
    return rows.select(
        "row_id", *[column.alias(f"z_{name}") for name, column in scaled_features]
    )


def weighted_records(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the label and balanced class weight of each complete lifetime record."""
    as_of = as_of or dates.current_time()
    records = load_complete_records(spark, source, LIFETIME, as_of)
    weight = scaling.balanced_class_weight(
        LABEL, sampling.count_by_class(records, LABEL)
    )
    return records.select(*CUSTOMER_KEY, LABEL, weight.alias("weight"))


def fitted_forest_nodes(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Fit a weekly forest on all complete records, with no holdout set, and return its node table."""
    as_of = as_of or dates.current_time()
    records = materialize(load_complete_records(spark, source, WEEKLY, as_of))
    return to_tables(
        spark, [fit_forest(records, WEEKLY, max_train_rows=max_train_rows)]
    ).nodes


def lifetime_predictions(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the lifetime model's prediction for every summary row with complete features."""
    as_of = as_of or dates.current_time()
    return load_scored_records(spark, source, LIFETIME, as_of, model_dir).select(
        *CUSTOMER_KEY, PREDICTION
    )


def weekly_probabilities(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the weekly model's churn probability for every customer with complete features."""
    as_of = as_of or dates.current_time()
    return load_scored_records(spark, source, WEEKLY, as_of, model_dir).select(
        *CUSTOMER_KEY, PROBABILITY
    )
