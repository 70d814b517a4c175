"""Evaluation metrics for binary churn classification.

Ranking metrics first aggregate customer counts by score, rounded to six decimal places. Downstream
steps therefore process at most 1,000,001 rows per group, regardless of the number of customers.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    stddev,
    struct,
    try_divide,
    when,
)

from churn_spark.domain import CUSTOMER_KEY, PREDICTION, PROBABILITY, SEED
from churn_spark.functions.numbers import round_score, ratio_or_zero
from churn_spark.models.scoring import is_flagged
from churn_spark.operators.ranking import (
    BUCKET_COL,
    with_row_number,
    with_cumulative_sums,
    with_range_buckets,
)
from churn_spark.session import materialize

_NUM_SCORE_BUCKETS = 1000
_RESAMPLES_PER_TASK = 25
_Z_95 = 1.96
_CLASSES = (0, 1)


def _confusion_counts(scored: DataFrame, label: str) -> DataFrame:
    """Return a single row with an ``n_<actual><predicted>`` column for each confusion matrix cell."""
    cells = [
        count_if((col(label) == actual) & (col(PREDICTION) == predicted)).alias(
            f"n_{actual}{predicted}"
        )
        for actual in _CLASSES
        for predicted in _CLASSES
    ]
    return scored.agg(*cells)


def confusion_matrix(scored: DataFrame, label: str) -> DataFrame:
    """Return the confusion matrix as four rows of ``actual``, ``predicted`` and ``n``, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(f"n_{actual}{predicted}").alias("n"),
        )
        for actual in _CLASSES
        for predicted in _CLASSES
    ]
    return _confusion_counts(scored, label).select(inline(array(*cells)))


def classification_report(scored: DataFrame, label: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    correct = [col(f"n_{value}{value}") for value in _CLASSES]
    support = [col(f"n_{value}0") + col(f"n_{value}1") for value in _CLASSES]
    predicted = [col(f"n_0{value}") + col(f"n_1{value}") for value in _CLASSES]
    total = support[0] + support[1]
    negative_metrics, positive_metrics = (
        [
            ratio_or_zero(correct[value], predicted[value]),
            ratio_or_zero(correct[value], support[value]),
            ratio_or_zero(2 * correct[value], predicted[value] + support[value]),
        ]
        for value in _CLASSES
    )
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))

    def build_row(name: str, metrics: list[Column], row_support: Column) -> Column:
        aliased = [
            metric.alias(column)
            for metric, column in zip(
                metrics, ("precision", "recall", "f1"), strict=True
            )
        ]
        return struct(
            lit(name).alias("report_row"), *aliased, row_support.alias("support")
        )

    rows = [
        build_row("0", negative_metrics, support[0]),
        build_row("1", positive_metrics, support[1]),
        build_row(
            "accuracy", [ratio_or_zero(correct[0] + correct[1], total)] * 3, total
        ),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], total),
        build_row(
            "weighted avg",
            [
                ratio_or_zero(a * support[0] + b * support[1], total)
                for a, b in metric_pairs
            ],
            total,
        ),
    ]
    return _confusion_counts(scored, label).select(inline(array(*rows)))


def count_by_score(
    scored: DataFrame, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Count ``churned``, ``stayed``, ``flagged`` and ``caught`` (true positive) customers per group and ``score``."""
    churned = col(label) == 1
    flagged = is_flagged(col(PROBABILITY))
    return scored.groupBy(*groups, round_score(col(PROBABILITY)).alias("score")).agg(
        count_if(churned).alias("churned"),
        count_if(~churned).alias("stayed"),
        count_if(flagged).alias("flagged"),
        count_if(flagged & churned).alias("caught"),
    )


def summarise_score_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_customers``, ``n_churned``, ``n_flagged``, ``n_caught`` and the exact ``roc_auc`` per group.

    The AUC is the fraction of concordant (churned, stayed) pairs, with ties counting as half, and is
    null if either class is absent. Pairs are counted with a window over the output of :func:`count_by_score`
    instead of a cross join, so the window size is bounded by the number of distinct rounded scores.
    """
    churned = col("churned")
    stayed = col("stayed")
    cumulative_window = (
        Window.partitionBy(*groups)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pair_counts = counts.withColumn(
        "right_pairs", churned * (F.sum(stayed).over(cumulative_window) - stayed / 2)
    )
    return pair_counts.groupBy(*groups).agg(
        F.sum(churned + stayed).alias("n_customers"),
        *[F.sum(name).alias(f"n_{name}") for name in ("churned", "flagged", "caught")],
        try_divide(
            F.sum("right_pairs"), F.sum(churned).cast("double") * F.sum(stayed)
        ).alias("roc_auc"),
    )


def ranking_summary(
    scored: DataFrame, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`summarise_score_counts` metrics directly from scored rows."""
    return summarise_score_counts(count_by_score(scored, label, groups), groups)


def threshold_curve(scored: DataFrame, label: str) -> DataFrame:
    """Compute ROC and precision-recall points per threshold; ``is_best`` marks the highest threshold with max F1."""
    counts = count_by_score(scored, label).withColumn(
        BUCKET_COL, -floor(col("score") * _NUM_SCORE_BUCKETS)
    )
    class_counts = {"churned": col("churned"), "stayed": col("stayed")}
    true_positives = col("churned_so_far")
    false_positives = col("stayed_so_far")
    points = with_cumulative_sums(
        materialize(counts), class_counts, [desc("score")]
    ).select(
        col("score").cast("decimal(7,6)").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        ratio_or_zero(true_positives, col("churned_in_all")).alias("recall"),
        ratio_or_zero(false_positives, col("stayed_in_all")).alias(
            "false_positive_rate"
        ),
        (
            2
            * true_positives
            / (true_positives + false_positives + col("churned_in_all"))
        ).alias("f1"),
    )
    curve = materialize(points)
    best = curve.orderBy(desc("f1"), desc("threshold")).first()
    return curve.withColumn("is_best", col("threshold") == lit(best and best.threshold))


def lift_deciles(
    scored: DataFrame, label: str, tie_breakers: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Compute lift and cumulative gains per score decile, using exact ranks. Decile 1 has the highest risk."""
    scores = materialize(
        scored.select(
            *tie_breakers, label, round_score(col(PROBABILITY)).alias("score")
        )
    )
    order = [desc("score"), *tie_breakers]
    decile = (expr("10 * (rank - 1) div group_size") + 1).cast("int")
    deciles = (
        with_row_number(with_range_buckets(scores, order), order)
        .groupBy(decile.alias("decile"))
        .agg(count("*").alias("n_customers"), F.sum(label).alias("n_churned"))
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    cumulative_window = Window.orderBy("decile").rowsBetween(
        Window.unboundedPreceding, 0
    )
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churned = F.sum("n_churned").over(total_window)
    overall_rate = total_churned / F.sum("n_customers").over(total_window)
    return deciles.withColumns(
        {
            "lift": try_divide(col("n_churned") / col("n_customers"), overall_rate),
            "cumulative_capture": try_divide(
                F.sum("n_churned").over(cumulative_window), total_churned
            ),
        }
    )


def calibration_bins(
    scored: DataFrame, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean predicted probability, observed churn rate and Brier score in ten equal-width bins."""
    score = col("score")
    return (
        scored.withColumn("score", round_score(col(PROBABILITY)))
        .groupBy(*groups, least(floor(score * 10), lit(9)).cast("int").alias("bin"))
        .agg(
            count("*").alias("n_customers"),
            avg(score).alias("mean_probability"),
            avg(label).alias("churn_rate"),
            avg((score - col(label)) ** 2).alias("brier_score"),
        )
    )


def _bootstrap_aucs(
    counts: pd.DataFrame, resample_ids: range, seed: int
) -> list[float]:
    """Compute bootstrap AUCs, sampling with replacement via a multinomial draw over the (score, class) counts."""
    cell_counts = counts.sort_values("score")[["stayed", "churned"]].to_numpy().ravel()
    aucs = []
    for resample_id in resample_ids:
        sample = np.random.default_rng([seed, resample_id]).multinomial(
            cell_counts.sum(), cell_counts / cell_counts.sum()
        )
        stayed, churned = sample.reshape(-1, 2).T.astype(float)
        if stayed.any() and churned.any():
            aucs.append(
                (churned * (stayed.cumsum() - stayed / 2)).sum()
                / (churned.sum() * stayed.sum())
            )
    return aucs


def bootstrap_auc_interval(
    scored: DataFrame,
    label: str,
    group_col: str,
    n_resamples: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact ROC AUC and a 95% bootstrap confidence interval per value of the string column ``group_col``."""
    counts = materialize(count_by_score(scored, label, [group_col]))

    def bootstrap_batch(key: tuple, group_counts: pd.DataFrame) -> pd.DataFrame:
        group_value, start = key
        aucs = _bootstrap_aucs(
            group_counts,
            range(start, min(start + _RESAMPLES_PER_TASK, n_resamples)),
            seed,
        )
        return pd.DataFrame({group_col: group_value, "area": aucs})

    std_errors = (
        counts.withColumn(
            "first", explode(lit(list(range(0, n_resamples, _RESAMPLES_PER_TASK))))
        )
        .groupBy(group_col, "first")
        .applyInPandas(bootstrap_batch, f"{group_col} string, area double")
        .groupBy(group_col)
        .agg(stddev("area").alias("std_error"))
    )
    auc = col("roc_auc")
    margin = _Z_95 * col("std_error")
    return (
        summarise_score_counts(counts, [group_col])
        .join(std_errors, group_col, "left")
        .select(
            group_col,
            "n_customers",
            "roc_auc",
            "std_error",
            when(margin.isNotNull(), greatest(auc - margin, lit(0.0))).alias("ci_low"),
            when(margin.isNotNull(), least(auc + margin, lit(1.0))).alias("ci_high"),
        )
    )
