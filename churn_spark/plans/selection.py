"""Model selection, hyperparameter tuning and probability calibration jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, rank, stddev_pop

from churn_spark.domain import (
    CUSTOMER_KEY,
    FORWARD_LABEL,
    LABEL,
    LIFETIME,
    PREDICTION,
    PROBABILITY,
    WEEKLY,
    ModelFamily,
)
from churn_spark.functions.dates import current_time
from churn_spark.functions.numbers import round_score
from churn_spark.models import calibration
from churn_spark.models.fitting import (
    MAX_TRAIN_ROWS,
    ForestParams,
    fit_forest,
    fit_forests,
    forecast_forest_params,
    require_both_classes,
)
from churn_spark.models.scoring import probability, score
from churn_spark.models.storage import load_model, save_model
from churn_spark.operators.metrics import (
    ranking_summary,
    count_by_score,
    summarise_score_counts,
)
from churn_spark.operators.sampling import N_FOLDS, count_by_class, stratified_folds
from churn_spark.plans.inputs import (
    load_complete_records,
    load_labelled_records,
    load_records_with_outcome,
)
from churn_spark.plans.training import split_train_test
from churn_spark.session import run_in_parallel, materialize
from churn_spark.sources.store import get_output_store

CANDIDATE_DEPTHS = (3, 6, 12)


def _cross_validate_forests(
    records: DataFrame,
    family: ModelFamily,
    label: str,
    param_grid: Sequence[ForestParams],
    max_train_rows: int,
) -> DataFrame:
    """Cross-validate each forest configuration and return the held-out ROC AUC per ``max_depth`` and ``fold``."""
    folds = stratified_folds(records, label, family.unique_key)
    class_counts = count_by_class(folds, label)
    require_both_classes(class_counts, at_least=N_FOLDS)

    def compute_fold_score_counts(fold: int) -> DataFrame:
        models = fit_forests(
            folds.filter(col("fold") != fold), family, label, param_grid, max_train_rows
        )
        counts_per_model = []
        for params, model in zip(param_grid, models, strict=True):
            scored = score(folds.filter(col("fold") == fold), model).withColumn(
                "max_depth", lit(params.max_depth)
            )
            counts_per_model.append(
                materialize(count_by_score(scored, label, ["max_depth", "fold"]))
            )
        return reduce(DataFrame.unionByName, counts_per_model)

    score_counts = reduce(
        DataFrame.unionByName,
        run_in_parallel(
            records.sparkSession, compute_fold_score_counts, range(N_FOLDS)
        ),
    )
    # Fix the summation order so that identical fold results give exactly equal floating-point means.
    depth_window = (
        Window.partitionBy("max_depth").orderBy("fold").rowsBetween(-N_FOLDS, N_FOLDS)
    )
    return summarise_score_counts(score_counts, ["max_depth", "fold"]).select(
        "max_depth",
        "fold",
        lit(sum(class_counts.values())).cast("long").alias("n_total"),
        col("n_customers").alias("n_rows"),
        "n_churned",
        "roc_auc",
        avg("roc_auc").over(depth_window).alias("mean_auc"),
        stddev_pop("roc_auc").over(depth_window).alias("std_auc"),
    )


def cross_validate(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Run stratified five-fold cross-validation of the lifetime forest.

    Returns each fold's ROC AUC, along with the mean and standard deviation across folds.
    """
    as_of = as_of or current_time()
    records = load_complete_records(spark, source, LIFETIME, as_of)
    return _cross_validate_forests(
        records, LIFETIME, LABEL, [ForestParams()], max_train_rows
    ).drop("max_depth")


def tune_forest(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Cross-validate the forecasting forest at each candidate depth.

    ``is_best`` marks the depth with the highest mean ROC AUC, with ties going to the smallest depth.
    """
    as_of = as_of or current_time()
    records = load_records_with_outcome(spark, source, as_of)
    param_grid = [forecast_forest_params(depth) for depth in CANDIDATE_DEPTHS]
    results = _cross_validate_forests(
        records, WEEKLY, FORWARD_LABEL, param_grid, max_train_rows
    )
    # An unpartitioned window is safe here: there is only one row per depth and fold.
    auc_rank = rank().over(Window.orderBy(desc("mean_auc"), "max_depth"))
    return results.drop("n_churned", "std_auc").withColumn("is_best", auc_rank == 1)


def model_promotion(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train a challenger and promote it only if its held-out ROC AUC exceeds the live weekly model's.

    The winner is published as the live model in ``output_dir``, which may be the same as ``model_dir``. The
    same commit saves the runner-up and records the decision under ``weekly`` in the store's notes.
    """
    as_of = as_of or current_time()
    store = get_output_store(spark, output_dir, "weekly-models")
    live_model = load_model(spark, model_dir or source, WEEKLY)
    split, _ = split_train_test(
        load_labelled_records(spark, source, WEEKLY, as_of), WEEKLY
    )
    challenger = fit_forest(
        split.filter(~col("is_test")), WEEKLY, max_train_rows=max_train_rows
    )
    challenger = replace(
        challenger, name=f"{challenger.name}_{challenger.fingerprint[:8]}"
    )

    models_by_column = {
        "live_probability": live_model,
        "challenger_probability": challenger,
    }
    score_cols = [
        round_score(probability(model)).alias(column)
        for column, model in models_by_column.items()
    ]
    scored = materialize(split.select(*CUSTOMER_KEY, LABEL, "is_test", *score_cols))
    test_scores = scored.filter("is_test").unpivot(
        LABEL, list(models_by_column), "contender", PROBABILITY
    )
    auc_by_column = dict(
        ranking_summary(test_scores, LABEL, ["contender"])
        .select("contender", "roc_auc")
        .collect()
    )
    live_auc, challenger_auc = (auc_by_column[column] for column in models_by_column)
    promoted = live_auc is not None and challenger_auc > live_auc

    decision = {
        "as_of": as_of.isoformat(),
        "live": {"model": live_model.name, "roc_auc": live_auc},
        "challenger": {"model": challenger.name, "roc_auc": challenger_auc},
        "promoted": promoted,
    }
    winner, runner_up = (
        (challenger, live_model) if promoted else (live_model, challenger)
    )
    save_model(store, winner, runner_up, promotion=decision)
    return scored.withColumn("promoted", lit(promoted))


def calibrate_probabilities(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Calibrate the weekly model's scores against observed churn outcomes and save the calibration mapping."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    records = load_records_with_outcome(spark, source, as_of)
    scored = materialize(
        records.select(
            *CUSTOMER_KEY,
            FORWARD_LABEL,
            round_score(probability(model)).alias(PROBABILITY),
        )
    )
    mapping = calibration.fit_calibration(scored, FORWARD_LABEL)
    with get_output_store(spark, output_dir, "calibration").commit(
        calibrated_model=model.fingerprint
    ) as commit:
        calibration.save_calibration(commit, mapping)
    return calibration.calibrate(scored, mapping)


def calibrated_outlook(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    calibration_dir: str | None = None,
) -> DataFrame:
    """Estimate, per company, how many current customers will churn within twelve weeks and the spend at risk.

    Scores are calibrated with the mapping saved in ``calibration_dir``. The mapping is fitted first if none
    exists for the live weekly model.
    """
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    store = get_output_store(spark, calibration_dir, "calibration")
    if store.notes.get("calibrated_model") != model.fingerprint:
        calibrate_probabilities(
            spark, source, as_of=as_of, model_dir=model_dir, output_dir=store.root
        )
    scored = score(load_complete_records(spark, source, WEEKLY, as_of), model)
    calibrated = calibration.calibrate(
        scored, calibration.load_calibration(spark, store.root)
    )
    return calibrated.groupBy("company_id").agg(
        count("*").alias("n_customers"),
        F.sum(PREDICTION).alias("n_flagged"),
        F.sum(calibration.CALIBRATED_PROBABILITY).alias("expected_churners"),
        F.sum(
            col(calibration.CALIBRATED_PROBABILITY) * col("last12weeks_order_total")
        ).alias("expected_spend_at_risk"),
    )
