"""Feature drift metrics between a baseline population and a scored population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from churn_spark.operators.features import drop_incomplete
from churn_spark.operators.ranking import with_cumulative_sums, with_range_buckets
from churn_spark.session import create_local_df

N_BINS = 10
_DECIMALS = 6


def _values(df: DataFrame, features: Sequence[str], is_baseline: bool) -> DataFrame:
    values = array(*[F.round(col(name).cast("double"), _DECIMALS) for name in features])
    return drop_incomplete(df, features).select(
        posexplode(values).alias("feature_no", "value"),
        lit(is_baseline).alias("is_baseline"),
    )


def _smoothed_bin_proportion(count_col: str, bin_no: int) -> Column:
    bin_count = F.sum(when(col("bin") == bin_no, col(count_col)).otherwise(0))
    return (bin_count + 0.5) / (F.sum(count_col) + 0.5 * N_BINS)


def compute_feature_drift(
    baseline_df: DataFrame, scored_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index over baseline deciles and Kolmogorov-Smirnov statistic.

    Both are exact and derived from one cumulative count over the distinct values. Decile boundaries are never
    computed explicitly: a value is above the k-th boundary iff at least k tenths of the baseline are below it.
    """
    counts_df = (
        _values(baseline_df, features, True)
        .unionByName(_values(scored_df, features, False))
        .groupBy("feature_no", "value")
        .agg(
            count_if("is_baseline").alias("baseline"),
            count_if(~col("is_baseline")).alias("scored"),
        )
    )
    count_cols = {"baseline": col("baseline"), "scored": col("scored")}
    cumulative_df = with_cumulative_sums(
        with_range_buckets(counts_df, ["feature_no", "value"]),
        count_cols,
        ["value"],
        ["feature_no"],
    )
    decile = expr(
        f"{N_BINS} * (baseline_so_far - baseline) div nullif(baseline_in_all, 0)"
    )
    cdf_diff = try_divide("baseline_so_far", "baseline_in_all") - try_divide(
        "scored_so_far", "scored_in_all"
    )
    proportions = [
        (_smoothed_bin_proportion("scored", i), _smoothed_bin_proportion("baseline", i))
        for i in range(N_BINS)
    ]
    drift_df = (
        cumulative_df.withColumn("bin", least(decile, lit(N_BINS - 1)))
        .groupBy("feature_no")
        .agg(
            F.sum("baseline").alias("n_baseline"),
            F.sum("scored").alias("n_scored"),
            sum(
                (actual - expected) * log(actual / expected)
                for actual, expected in proportions
            ).alias("psi"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )
    feature_names_df = create_local_df(
        baseline_df.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    return feature_names_df.join(drift_df, "feature_no", "left").select(
        "feature",
        coalesce("n_baseline", lit(0)).alias("n_baseline"),
        coalesce("n_scored", lit(0)).alias("n_scored"),
        when(col("ks").isNotNull(), col("psi")).alias("psi"),
        "ks",
    )
