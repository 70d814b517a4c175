"""Feature tables and churn labels for the lifetime and weekly models."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from churn_spark.domain import (
    CUSTOMER_KEY,
    FORWARD_LABEL,
    LABEL,
    LIFETIME,
    WEEKLY,
    WINDOW_DAYS,
    WINDOW_FEATURE_BY_MEASURE,
    WINDOW_WEEKS,
)
from churn_spark.functions.dates import (
    count_active_periods,
    timestamp_ntz_literal,
    whole_days_between,
    window_start,
)
from churn_spark.functions.labels import lifetime_churn_label, weekly_churn_label
from churn_spark.functions.numbers import all_finite
from churn_spark.sources.tables import require_columns

_CUTOFF_STEP_DAYS = WINDOW_DAYS // 3


def lifetime_feature_columns(as_of: Column) -> dict[str, Column]:
    """Return expressions for the five lifetime features of a summary row, keyed by feature name.

    Each average divides a lifetime total by the number of weeks or 30-day months (including partial ones)
    between the first and last order. It is 0 if those orders are less than a day apart.
    """
    latest_tx = col("latest_tx_date")
    span_days = whole_days_between(col("earliest_tx_date"), latest_tx)

    def avg_per_period(measure: str, period_days: int) -> Column:
        per_period = try_divide(
            col(measure).cast("double"), count_active_periods(span_days, period_days)
        )
        return when(span_days == 0, 0.0).otherwise(per_period)

    return {
        "days_since_last_order": whole_days_between(latest_tx, as_of),
        "avg_order_count_weekly": avg_per_period("order_count", 7),
        "avg_order_count_monthly": avg_per_period("order_count", 30),
        "avg_order_total_weekly": avg_per_period("order_total", 7),
        "avg_order_total_monthly": avg_per_period("order_total", 30),
    }


def with_lifetime_features(summary: DataFrame, as_of: datetime) -> DataFrame:
    return summary.withColumns(lifetime_feature_columns(timestamp_ntz_literal(as_of)))


def with_lifetime_label(features: DataFrame) -> DataFrame:
    label = lifetime_churn_label(
        col("days_since_last_order"), col("avg_order_count_weekly")
    )
    return features.withColumn(LABEL, label)


def lifetime_features(summary: DataFrame, as_of: datetime) -> DataFrame:
    """Return the customer key, features and label for every summary row, without deduplicating."""
    features = with_lifetime_features(summary, as_of).select(
        *CUSTOMER_KEY, *LIFETIME.features
    )
    return with_lifetime_label(features)


def filter_trailing_weeks(
    weekly: DataFrame, as_of: datetime, weeks: int = WINDOW_WEEKS
) -> DataFrame:
    """Keep rows at most ``weeks`` weeks old. There is no upper bound, so the current week is included."""
    return weekly.filter(col("week_end_date") >= lit(window_start(as_of, weeks)))


def measure_sum_exprs() -> list[Column]:
    """Return sum aggregates for the four measures, keeping their column names."""
    return [F.sum(measure).alias(measure) for measure in WINDOW_FEATURE_BY_MEASURE]


def window_sum_exprs(condition: Column | None = None) -> list[Column]:
    """Return aggregates that sum the four measures into the weekly features, keeping monetary sums exact."""
    return [
        F.sum(measure if condition is None else when(condition, col(measure))).alias(
            feature
        )
        for measure, feature in WINDOW_FEATURE_BY_MEASURE.items()
    ]


def aggregate_trailing_window(weekly: DataFrame, as_of: datetime) -> DataFrame:
    """Compute exact trailing-window sums per customer. Customers with no rows in the window are omitted."""
    return (
        filter_trailing_weeks(weekly, as_of)
        .groupBy(*CUSTOMER_KEY)
        .agg(*window_sum_exprs())
    )


def cast_money_to_double(sums: DataFrame) -> DataFrame:
    money_cols = ("last12weeks_order_total", "last12weeks_discount_total")
    return sums.withColumns({name: col(name).cast("double") for name in money_cols})


def with_weekly_label(sums: DataFrame) -> DataFrame:
    return sums.withColumn(
        LABEL,
        weekly_churn_label(
            col("last12weeks_order_count"), col("last12weeks_order_total")
        ),
    )


def weekly_features(weekly: DataFrame, as_of: datetime) -> DataFrame:
    """Return the customer key, features and label for every customer with a row in the trailing window."""
    return with_weekly_label(
        cast_money_to_double(aggregate_trailing_window(weekly, as_of))
    )


def _filter_cutoff_range(
    weekly: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    window_length = timedelta(days=WINDOW_DAYS)
    return weekly.filter(
        col("week_end_date").between(
            first_cutoff - window_length, last_cutoff + window_length
        )
    )


def _aggregate_features_and_outcome(
    df: DataFrame, key_cols: list[str], cutoff: Column
) -> DataFrame:
    is_after_cutoff = col("week_end_date") > cutoff

    def sum_after_cutoff(measure: str) -> Column:
        return coalesce(F.sum(when(is_after_cutoff, col(measure))), lit(0))

    outcome = weekly_churn_label(
        sum_after_cutoff("order_count"), sum_after_cutoff("order_total")
    ).alias(FORWARD_LABEL)
    return cast_money_to_double(
        df.groupBy(*key_cols)
        .agg(*window_sum_exprs(~is_after_cutoff), outcome)
        .dropna(subset=WEEKLY.features)
    )


def features_with_outcome(weekly: DataFrame, cutoff: date) -> DataFrame:
    """Compute non-null weekly features at a past cutoff and a forward-looking label in a single aggregation.

    No data dated after the cutoff leaks into the features. ``churned_later`` applies the weekly churn rule to
    the following twelve weeks, treating missing orders as zero.
    """
    return _aggregate_features_and_outcome(
        _filter_cutoff_range(weekly, cutoff, cutoff), CUSTOMER_KEY, lit(cutoff)
    )


def build_outcome_history(
    weekly: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Compute :func:`features_with_outcome` every four weeks (``as_of_date``) over an inclusive cutoff range.

    Windows start and end on cutoffs, so all dates strictly between two cutoffs fall in the same windows. They
    are pre-aggregated, and each sum is exploded to its six or seven nearby cutoffs only after the shuffles.
    """
    offset_days = datediff("week_end_date", lit(first_cutoff))
    days_since_cutoff = pmod(offset_days, lit(_CUTOFF_STEP_DAYS))
    bucket_date = date_sub(
        "week_end_date", greatest(days_since_cutoff - 1, lit(0))
    ).alias("week_end_date")
    bucket_sums = (
        _filter_cutoff_range(weekly, first_cutoff, last_cutoff)
        .groupBy(*CUSTOMER_KEY, bucket_date)
        .agg(*measure_sum_exprs())
    )

    min_step = greatest(ceil((offset_days - WINDOW_DAYS) / _CUTOFF_STEP_DAYS), lit(0))
    max_step = floor(
        least(offset_days + WINDOW_DAYS, lit((last_cutoff - first_cutoff).days))
        / _CUTOFF_STEP_DAYS
    )
    sums_by_cutoff = (
        bucket_sums.repartition(*CUSTOMER_KEY)
        .withColumn(
            "step", explode(when(min_step <= max_step, sequence(min_step, max_step)))
        )
        .withColumn(
            "as_of_date",
            date_add(lit(first_cutoff), col("step").cast("int") * _CUTOFF_STEP_DAYS),
        )
    )
    return _aggregate_features_and_outcome(
        sums_by_cutoff, [*CUSTOMER_KEY, "as_of_date"], col("as_of_date")
    )


def count_labels(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count total and churned rows per group, both overall and among the complete rows usable for training."""
    is_churned = col(label_col) == 1
    is_complete = all_finite(features)
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_if(is_churned).alias("n_churned"),
        count_if(is_complete).alias("n_complete"),
        count_if(is_complete & is_churned).alias("n_complete_churned"),
        avg(label_col).alias("churn_rate"),
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only rows with a finite value in each of ``columns``, as the models require."""
    return df.filter(all_finite(columns))


def select_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then ``features`` cast to double, in order. Raises if a column is missing."""
    require_columns(df, [*keep, *features])
    return df.select(*keep, *[col(name).cast("double") for name in features])
