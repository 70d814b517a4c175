"""Customer retention jobs that use only the source tables and need no trained model."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from churn_spark.domain import HISTORY_START
from churn_spark.functions.dates import (
    WEEK,
    current_time,
    sunday_on_or_after,
    sunday_on_or_before,
)
from churn_spark.operators import history, lifecycle, sketches
from churn_spark.session import materialize
from churn_spark.sources.store import Store, get_output_store
from churn_spark.sources.tables import (
    FEED_TABLE,
    SUMMARY_TABLE,
    WEEKLY_TABLE,
    read_table,
)

OPEN_PERIODS = "open_periods"
CLOSED_PERIODS = "closed_periods"


def _sunday_bounds(since: date, as_of: datetime) -> tuple[date, date]:
    return sunday_on_or_after(since), sunday_on_or_before(as_of.date())


def silent_customers(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Find past buyers who have no rows in the trailing window and so never appear in the at-risk report."""
    as_of = as_of or current_time()
    summary_df = read_table(spark, source, SUMMARY_TABLE)
    weekly_df = read_table(spark, source, WEEKLY_TABLE)
    return lifecycle.find_inactive_customers(summary_df, weekly_df, as_of)


def weeks_until_churned(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute the number of weeks until each customer meets the weekly churn rule, assuming no further orders."""
    as_of = as_of or current_time()
    return lifecycle.weeks_until_churned(read_table(spark, source, WEEKLY_TABLE), as_of)


def churn_trend(
    spark: SparkSession,
    source: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each company's churn rate as of every Sunday, with counts of transitions into and out of churn."""
    as_of = as_of or current_time()
    return history.churn_trend(
        read_table(spark, source, WEEKLY_TABLE), *_sunday_bounds(since, as_of)
    )


def _write_status_periods(
    store: Store, periods_df: DataFrame, snapshot_date: date
) -> None:
    periods_df = materialize(periods_df)
    is_open = col("valid_to") == snapshot_date
    with store.commit(through=snapshot_date) as commit:
        commit.append(CLOSED_PERIODS, periods_df.filter(~is_open))
        commit.replace(OPEN_PERIODS, periods_df.filter(is_open))


def churn_status_history(
    spark: SparkSession,
    source: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each customer's weekly churn status as SCD Type 2 validity periods.

    The first run backfills all earlier Sundays. Every run then merges the unprocessed Sundays one at a time,
    overwriting the open periods and appending to the closed ones. Reruns are idempotent.
    """
    as_of = as_of or current_time()
    weekly_df, (start_date, end_date) = read_table(
        spark, source, WEEKLY_TABLE
    ), _sunday_bounds(since, as_of)
    store = get_output_store(spark, output_dir, "status-history")
    if OPEN_PERIODS not in store:
        _write_status_periods(
            store,
            history.build_status_periods(weekly_df, start_date, end_date - WEEK),
            end_date - WEEK,
        )
    while (sunday := date.fromisoformat(store.notes["through"]) + WEEK) <= end_date:
        _write_status_periods(
            store,
            history.advance_status_periods(store.read(OPEN_PERIODS), weekly_df, sunday),
            sunday,
        )
    closed_df = store.read(CLOSED_PERIODS)
    open_df = store.read(OPEN_PERIODS)
    return closed_df.withColumn("is_current", lit(False)).unionByName(
        open_df.withColumn("is_current", lit(True))
    )


def cohort_retention(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute monthly retention per company, with customers grouped into cohorts by first-order month."""
    as_of = as_of or current_time()
    return lifecycle.cohort_retention(read_table(spark, source, WEEKLY_TABLE), as_of)


def churn_survival(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute each company's Kaplan-Meier survival curve over customer tenure in weeks."""
    as_of = as_of or current_time()
    return lifecycle.survival_curves(read_table(spark, source, SUMMARY_TABLE), as_of)


def winback_episodes(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Find customers who reactivated after more than 90 days of inactivity, with their spend after returning."""
    as_of = as_of or current_time()
    return lifecycle.winback_episodes(read_table(spark, source, WEEKLY_TABLE), as_of)


def lapse_threshold_sweep(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Evaluate the 90-day churn rule by computing the reactivation rate at several inactivity thresholds."""
    as_of = as_of or current_time()
    return lifecycle.sweep_inactivity_thresholds(
        read_table(spark, source, FEED_TABLE), as_of
    )


def approx_active_customers(
    spark: SparkSession,
    source: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate each company's distinct active customers in every trailing twelve-week window."""
    as_of = as_of or current_time()
    return sketches.estimate_active_customers(
        read_table(spark, source, FEED_TABLE), *_sunday_bounds(since, as_of)
    )
