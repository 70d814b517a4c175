"""Lifetime and weekly churn labels. Comparisons with missing values count as false, so labels are never null."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from churn_spark.domain import (
    MAX_IDLE_DAYS,
    MIN_WEEKLY_ORDER_RATE,
    MIN_WINDOW_ORDERS,
    MIN_WINDOW_SPEND,
)


def lifetime_churn_label(
    idle_days: Column,
    weekly_rate: Column,
    max_idle_days: int = MAX_IDLE_DAYS,
    min_weekly_rate: float = MIN_WEEKLY_ORDER_RATE,
) -> Column:
    """Return 1 if the customer has been inactive too long or orders too rarely, otherwise 0."""
    is_inactive = (idle_days > max_idle_days) & ~isnan(idle_days)
    return when(is_inactive | (weekly_rate < min_weekly_rate), 1).otherwise(0)


def weekly_churn_label(
    orders: Column,
    spend: Column,
    min_orders: int = MIN_WINDOW_ORDERS,
    min_spend: float = MIN_WINDOW_SPEND,
) -> Column:
    """Return 1 if the window's order count or spend is below its minimum, otherwise 0."""
    return when((orders < min_orders) | (spend < min_spend), 1).otherwise(0)


def weekly_churn_reason(orders: Column, spend: Column) -> Column:
    """Return which weekly churn condition is met: ``orders``, ``spend``, ``both``, or null for neither."""
    has_few_orders = orders < MIN_WINDOW_ORDERS
    has_low_spend = spend < MIN_WINDOW_SPEND
    return (
        when(has_few_orders & has_low_spend, "both")
        .when(has_few_orders, "orders")
        .when(has_low_spend, "spend")
    )
