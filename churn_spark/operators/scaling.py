"""Standardisation statistics and balanced class weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, stddev_pop, struct, when

from churn_spark.models.model import Scaler


def compute_scaler_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and ``scale`` in a single pass, returning one row per feature in order.

    The scale is the population standard deviation, or 1 for a constant feature. MLlib's ``StandardScaler``
    would use the sample standard deviation and map a constant feature to zero.
    """

    def build_stats_struct(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            avg(value).alias("mean"),
            when(F.min(value) == F.max(value), 1.0)
            .otherwise(stddev_pop(value))
            .alias("scale"),
        )

    return df.agg(array(*map(build_stats_struct, features)).alias("features")).select(
        inline("features")
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    stats = compute_scaler_statistics(df, features).collect()
    return Scaler(
        tuple(features),
        tuple(row.mean for row in stats),
        tuple(row.scale for row in stats),
    )


def balanced_class_weight(label: str, class_counts: Mapping[int, int]) -> Column:
    """Return sample weights that give each non-empty class equal total weight and sum to the row count."""
    nonzero_counts = {value: count for value, count in class_counts.items() if count}
    weights = {
        value: sum(nonzero_counts.values()) / (len(nonzero_counts) * count)
        for value, count in nonzero_counts.items()
    }
    return (
        when(col(label) == 1, lit(weights.get(1)))
        .otherwise(lit(weights.get(0)))
        .cast("double")
    )
