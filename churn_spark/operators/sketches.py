"""Approximate per-company percentiles and distinct counts using mergeable sketches of bounded size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from churn_spark.domain import WINDOW_DAYS
from churn_spark.functions.dates import week_end
from churn_spark.operators.history import explode_weekly_dates
from churn_spark.operators.rollups import has_required_order_fields

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of an estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give a standard error below 1%.
_DISTINCT_PRECISION = 14


def approx_feature_percentiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate percentiles per company and feature. Each ``estimate`` is one of the ``n_values`` observed values."""
    fractions = [pct / 100 for pct in percentiles]

    def build_percentile_struct(name: str) -> Column:
        estimates = percentile_approx(
            col(name).cast("double"), fractions, _QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("feature"),
            count(name).alias("n_values"),
            estimates.alias("estimates"),
        )

    sketches = df.groupBy("company_id").agg(
        array(*map(build_percentile_struct, features)).alias("sketches")
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return (
        sketches.select("company_id", inline("sketches"))
        .select("*", exploded_estimates)
        .select("company_id", "feature", "pct", "n_values", "estimate")
    )


def estimate_active_customers(
    raw_orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct customers with orders in the trailing window, per company and Sunday.

    Orders are scanned once to build weekly HyperLogLog sketches. Only the sketches are exploded into
    their thirteen overlapping windows, after the last shuffle.
    """
    weekly_sketches = (
        raw_orders.filter(has_required_order_fields())
        .groupBy("company_id", week_end(col("tx_ts")).alias("week"))
        .agg(hll_sketch_agg("customer_id", _DISTINCT_PRECISION).alias("buyers"))
    )
    first_as_of = greatest("week", lit(start_date))
    last_as_of = least(col("week") + WINDOW_DAYS, lit(end_date))
    return (
        explode_weekly_dates(
            weekly_sketches.repartition("company_id"), first_as_of, last_as_of
        )
        .groupBy("company_id", "as_of_date")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"))
    )
