"""Customer lifecycle analysis: cohort retention, inactivity, survival and win-back.

All window functions run over rows pre-aggregated by calendar unit, so partition size is bounded by
the length of the history rather than by the order volume of a customer or company.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    min_by,
    months_between,
    product,
    trunc,
    try_divide,
    unix_date,
    when,
)

from churn_spark.domain import CUSTOMER_KEY, MAX_IDLE_DAYS, WEEK_KEY, WINDOW_DAYS
from churn_spark.functions.dates import (
    timestamp_ntz_literal,
    whole_days_between,
    window_start,
)
from churn_spark.functions.labels import weekly_churn_reason
from churn_spark.functions.windows import customer_window
from churn_spark.operators.features import filter_trailing_weeks
from churn_spark.operators.rollups import current_summary, has_required_order_fields
from churn_spark.sources.tables import MONEY_SUM_TYPE

INACTIVITY_THRESHOLDS_DAYS = (30, 60, 90, 120, 180)


def _filter_weeks_with_orders(weekly: DataFrame, as_of: datetime) -> DataFrame:
    return weekly.filter(
        (col("order_count") > 0) & (col("week_end_date") <= as_of.date())
    )


def find_inactive_customers(
    summary: DataFrame, weekly: DataFrame, as_of: datetime
) -> DataFrame:
    """Return past buyers with no weekly row in the trailing window. The weekly model does not cover them."""
    buyers = current_summary(summary).filter(col("order_count") > 0)
    latest_weeks = weekly.groupBy(*CUSTOMER_KEY).agg(
        F.max("week_end_date").alias("last_week_end_date")
    )
    latest_week_end = col("last_week_end_date")
    return (
        buyers.join(latest_weeks, CUSTOMER_KEY, "left")
        .filter(latest_week_end.isNull() | (latest_week_end < window_start(as_of)))
        .select(
            *CUSTOMER_KEY,
            "order_count",
            "order_total",
            whole_days_between(
                col("latest_tx_date"), timestamp_ntz_literal(as_of)
            ).alias("days_since_last_order"),
            latest_week_end,
        )
    )


def weeks_until_churned(weekly: DataFrame, as_of: datetime) -> DataFrame:
    """Project when and why each customer will meet the weekly churn rule, assuming no further orders.

    The sums change only when a week with orders leaves the trailing window, so the rule is evaluated only
    at those points, including the final one at which the window becomes empty.
    """
    week_no = floor(datediff("week_end_date", lit(window_start(as_of))) / 7).cast("int")
    weekly_totals = (
        filter_trailing_weeks(weekly, as_of)
        .groupBy(*CUSTOMER_KEY, week_no.alias("week_no"))
        .agg(F.sum("order_count").alias("orders"), F.sum("order_total").alias("spend"))
    )
    desc_window = customer_window().orderBy(desc("week_no"))
    remaining_orders, remaining_spend = (
        coalesce(F.sum(name).over(desc_window), lit(0)) for name in ("orders", "spend")
    )
    projections = weekly_totals.select(
        *CUSTOMER_KEY,
        "week_no",
        coalesce(lead("week_no").over(desc_window) + 1, lit(0)).alias("oldest_after"),
        weekly_churn_reason(remaining_orders, remaining_spend).alias("reason"),
    )
    weeks_to_churn = when(col("reason").isNotNull(), col("oldest_after"))
    earliest_churn = projections.groupBy(*CUSTOMER_KEY).agg(
        coalesce(F.min(weeks_to_churn), F.max("week_no") + 1).alias("weeks_left"),
        coalesce(
            min_by("reason", weeks_to_churn), weekly_churn_reason(lit(0), lit(0))
        ).alias("reason"),
    )
    churn_date = date_add(lit(as_of.date()), 7 * col("weeks_left"))
    return earliest_churn.select(
        *CUSTOMER_KEY, "weeks_left", churn_date.alias("churn_date"), "reason"
    )


def cohort_retention(weekly: DataFrame, as_of: datetime) -> DataFrame:
    """Compute, per company and first-order month, the fraction of customers who order in each later month."""
    monthly_activity = (
        _filter_weeks_with_orders(weekly, as_of)
        .groupBy(*CUSTOMER_KEY, trunc("week_end_date", "month").alias("month"))
        .agg(F.sum("order_total").alias("order_total"))
        .withColumn("cohort_month", F.min("month").over(customer_window()))
    )
    cohort_key = ["company_id", "cohort_month"]
    cohort_activity = monthly_activity.groupBy(
        *cohort_key,
        months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(
        count("*").alias("n_active"),
        F.sum("order_total").cast(MONEY_SUM_TYPE).alias("order_total"),
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy(*cohort_key))
    return cohort_activity.select(
        *cohort_key,
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        (col("n_active") / cohort_size).alias("retention"),
        "order_total",
    )


def survival_curves(summary: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each company's Kaplan-Meier curve over tenure in weeks. Active customers are right-censored."""
    earliest_tx = col("earliest_tx_date")
    latest_tx = col("latest_tx_date")
    as_of_ts = timestamp_ntz_literal(as_of)
    is_churned = whole_days_between(latest_tx, as_of_ts) > MAX_IDLE_DAYS
    tenure_weeks = floor(
        whole_days_between(earliest_tx, when(is_churned, latest_tx).otherwise(as_of_ts))
        / 7
    ).cast("int")
    event_counts = (
        current_summary(summary)
        .filter(latest_tx.between(earliest_tx, as_of_ts))
        .groupBy("company_id", tenure_weeks.alias("tenure_weeks"))
        .agg(
            count_if(is_churned).alias("n_churned"),
            count_if(~is_churned).alias("n_censored"),
        )
    )
    company_window = Window.partitionBy("company_id")
    n_at_risk = F.sum(col("n_churned") + col("n_censored")).over(
        company_window.orderBy(desc("tenure_weeks"))
    )
    survival = product(1 - col("n_churned") / col("n_exposed")).over(
        company_window.orderBy("tenure_weeks")
    )
    return event_counts.select(
        "company_id",
        "tenure_weeks",
        n_at_risk.alias("n_exposed"),
        "n_churned",
        "n_censored",
    ).withColumn("survival", survival)


def winback_episodes(weekly: DataFrame, as_of: datetime) -> DataFrame:
    """Find each reactivation after more than 90 inactive days, with orders and spend over the next twelve weeks."""
    weekly_totals = (
        _filter_weeks_with_orders(weekly, as_of)
        .groupBy(*WEEK_KEY)
        .agg(F.sum("order_count").alias("orders"), F.sum("order_total").alias("spend"))
    )
    week_end_date = col("week_end_date")
    window = customer_window().orderBy("week_end_date")
    is_reactivation = datediff(week_end_date, "previous") > MAX_IDLE_DAYS
    # Twelve weeks is shorter than the inactivity threshold, so a row can only belong to the latest reactivation.
    with_reactivation = weekly_totals.withColumn(
        "previous", lag(week_end_date).over(window)
    ).withColumns(
        {
            "returned_on": F.max(when(is_reactivation, week_end_date)).over(window),
            "last_active": F.max(when(is_reactivation, col("previous"))).over(window),
        }
    )
    return (
        with_reactivation.filter(datediff(week_end_date, "returned_on") <= WINDOW_DAYS)
        .groupBy(*CUSTOMER_KEY, "returned_on", "last_active")
        .agg(
            datediff("returned_on", "last_active").alias("gap_days"),
            F.sum("orders").alias("orders_after"),
            F.sum("spend").cast(MONEY_SUM_TYPE).alias("spend_after"),
        )
    )


def sweep_inactivity_thresholds(
    feed: DataFrame,
    as_of: datetime,
    thresholds: Sequence[int] = INACTIVITY_THRESHOLDS_DAYS,
) -> DataFrame:
    """Count, per company and threshold, the inactivity gaps that exceed it and how many ended in a reactivation.

    Order timestamps are bucketed so that no gap within a bucket can exceed the smallest threshold. Only the
    gap after each bucket's last order therefore needs to be measured.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    order_times = (
        feed.filter(has_required_order_fields() & (col("tx_ts") <= as_of_ts))
        .select(*CUSTOMER_KEY, "tx_ts")
        .distinct()
    )
    bucket_id = floor(unix_date(col("tx_ts").cast("date")) / (min(thresholds) + 1))
    buckets = order_times.groupBy(*CUSTOMER_KEY, bucket_id.alias("stretch")).agg(
        F.min("tx_ts").alias("first_order"),
        F.max("tx_ts").alias("last_order"),
        count("*").alias("n_silences"),
    )
    next_order_ts = lead("first_order").over(customer_window().orderBy("stretch"))
    gaps = buckets.select(
        "company_id",
        "n_silences",
        next_order_ts.isNotNull().alias("has_returned"),
        whole_days_between(col("last_order"), coalesce(next_order_ts, as_of_ts)).alias(
            "days"
        ),
    )
    is_lapse = col("days") > col("limit_days")
    return (
        gaps.withColumn("limit_days", explode(lit(list(thresholds))))
        .groupBy("company_id", "limit_days")
        .agg(
            F.sum("n_silences").alias("n_silences"),
            count_if(is_lapse).alias("n_lapses"),
            count_if(is_lapse & col("has_returned")).alias("n_returns"),
        )
        .withColumn("return_rate", try_divide("n_returns", "n_lapses"))
    )
