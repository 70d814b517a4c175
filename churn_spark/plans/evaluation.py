"""Jobs that evaluate the stored models against rule-based churn labels and observed outcomes."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from churn_spark.domain import (
    FORWARD_LABEL,
    HISTORY_START,
    LABEL,
    LIFETIME,
    WEEKLY,
    WINDOW_DAYS,
)
from churn_spark.functions.dates import (
    current_time,
    latest_labelable_cutoff,
    sunday_on_or_after,
)
from churn_spark.functions.numbers import ratio_or_zero
from churn_spark.models.scoring import is_flagged, probability, score, score_with_models
from churn_spark.models.storage import ModelFolder, load_model
from churn_spark.operators import metrics
from churn_spark.operators.features import build_outcome_history
from churn_spark.plans.inputs import (
    load_complete_records,
    load_records_with_outcome,
    load_scored_records,
)
from churn_spark.sources.tables import WEEKLY_TABLE, read_table


def confusion_matrix(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the lifetime model's confusion matrix against the lifetime churn rule."""
    as_of = as_of or current_time()
    return metrics.confusion_matrix(
        load_scored_records(spark, source, LIFETIME, as_of, model_dir), LABEL
    )


def classification_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the weekly model's precision, recall, F1 and support against the weekly churn rule."""
    as_of = as_of or current_time()
    return metrics.classification_report(
        load_scored_records(spark, source, WEEKLY, as_of, model_dir), LABEL
    )


def roc_auc(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC of every stored model against its family's churn rule."""
    as_of = as_of or current_time()
    model_folder = ModelFolder(spark, model_dir or source)
    lifetime_df, weekly_df = (
        score_with_models(
            load_complete_records(spark, source, family, as_of),
            model_folder.of_family(family),
            keep=[LABEL],
        )
        for family in (LIFETIME, WEEKLY)
    )
    auc_df = metrics.ranking_summary(
        lifetime_df.unionByName(weekly_df), LABEL, ["model_name"]
    )
    return (
        model_folder.tables.bundles.join(auc_df, "model_name", "left")
        .select(
            "model_name", col("n_customers").alias("n_rows"), "n_churned", "roc_auc"
        )
        .fillna(0, ["n_rows", "n_churned"])
    )


def threshold_curve(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the weekly model's ROC and precision-recall curves at every threshold, marking the best F1."""
    as_of = as_of or current_time()
    return metrics.threshold_curve(
        load_scored_records(spark, source, WEEKLY, as_of, model_dir), LABEL
    )


def company_metrics(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute per-company accuracy, precision, recall and ROC AUC for the shared weekly model."""
    as_of = as_of or current_time()
    summary_df = metrics.ranking_summary(
        load_scored_records(spark, source, WEEKLY, as_of, model_dir),
        LABEL,
        ["company_id"],
    )
    n_customers, n_churned, n_flagged, true_positives = (
        col(f"n_{name}") for name in ("customers", "churned", "flagged", "caught")
    )
    n_misclassified = (n_churned - true_positives) + (n_flagged - true_positives)
    return summary_df.select(
        "company_id",
        n_customers,
        n_churned,
        n_flagged,
        ((n_customers - n_misclassified) / n_customers).alias("accuracy"),
        ratio_or_zero(true_positives, n_flagged).alias("precision"),
        ratio_or_zero(true_positives, n_churned).alias("recall"),
        "roc_auc",
    )


def weekly_backtest(
    spark: SparkSession,
    source: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Backtest the at-risk report on every fourth Sunday against churn in the following twelve weeks."""
    as_of = as_of or current_time()
    first_cutoff = sunday_on_or_after(since) + timedelta(days=WINDOW_DAYS)
    outcomes_df = build_outcome_history(
        read_table(spark, source, WEEKLY_TABLE),
        first_cutoff,
        latest_labelable_cutoff(as_of),
    )
    scored_df = score(outcomes_df, load_model(spark, model_dir or source, WEEKLY))
    summary_df = metrics.ranking_summary(scored_df, FORWARD_LABEL, ["as_of_date"])
    return summary_df.select(
        "as_of_date", "n_customers", "n_flagged", "n_churned", "n_caught", "roc_auc"
    )


def lift_deciles(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute lift and the cumulative share of observed churn captured for each risk decile."""
    as_of = as_of or current_time()
    scored_df = score(
        load_records_with_outcome(spark, source, as_of),
        load_model(spark, model_dir or source, WEEKLY),
    )
    return metrics.lift_deciles(scored_df, FORWARD_LABEL)


def calibration_bins(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare each weekly model's predicted probabilities with the observed churn rate, in ten bins."""
    as_of = as_of or current_time()
    models = ModelFolder(spark, model_dir or source).of_family(WEEKLY)
    scored_df = score_with_models(
        load_records_with_outcome(spark, source, as_of), models, keep=[FORWARD_LABEL]
    )
    return metrics.calibration_bins(scored_df, FORWARD_LABEL, ["model_name"])


def auc_confidence_interval(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each weekly model's ROC AUC on observed churn.

    The intervals help judge whether differences between models are significant.
    """
    as_of = as_of or current_time()
    model_folder = ModelFolder(spark, model_dir or source)
    outcomes_df = load_records_with_outcome(spark, source, as_of)
    scored_df = score_with_models(
        outcomes_df, model_folder.of_family(WEEKLY), keep=[FORWARD_LABEL]
    )
    intervals_df = metrics.bootstrap_auc_interval(
        scored_df, FORWARD_LABEL, "model_name"
    )
    model_names_df = model_folder.tables.bundles.filter(
        col("family") == WEEKLY.name
    ).select("model_name")
    return model_names_df.join(intervals_df, "model_name", "left").fillna(
        0, ["n_customers"]
    )


def model_version_changes(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    old_model: str = "weekly_forest_old",
) -> DataFrame:
    """Compare at-risk flags and probabilities between an older weekly model and the live one, per company."""
    as_of = as_of or current_time()
    model_folder = ModelFolder(spark, model_dir or source)
    probabilities_df = load_complete_records(spark, source, WEEKLY, as_of).select(
        "company_id",
        probability(model_folder.named(old_model)).alias("old"),
        probability(model_folder.live(WEEKLY)).alias("new"),
    )
    old_flag = is_flagged(col("old"))
    new_flag = is_flagged(col("new"))
    abs_change = F.abs(col("new") - col("old"))
    return probabilities_df.groupBy("company_id").agg(
        count("*").alias("n_customers"),
        count_if(old_flag & new_flag).alias("n_both"),
        count_if(old_flag & ~new_flag).alias("n_old_only"),
        count_if(new_flag & ~old_flag).alias("n_new_only"),
        avg(abs_change).alias("mean_abs_change"),
        F.max(abs_change).alias("max_abs_change"),
    )
