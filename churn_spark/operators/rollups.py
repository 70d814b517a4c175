"""Aggregate orders into the lifetime summary and weekly rollup tables.

Every step uses partial aggregation before the shuffle, so hot keys (a guest account with a third of
all orders, or an order duplicated a million times) do not cause task skew. The rollups also support
streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    concat_ws,
    lit,
    struct,
    when,
)

from churn_spark.domain import CUSTOMER_KEY, WEEK_KEY
from churn_spark.functions.dates import week_end
from churn_spark.operators.copies import drop_copies
from churn_spark.sources.tables import MONEY_TYPE

SUMMARY_FIGURES = ["earliest_tx_date", "latest_tx_date", "order_count", "order_total"]

# A broadcast of this many keys is about 10 MB.
_MAX_BROADCAST_ROWS = 250_000


def has_required_order_fields() -> Column:
    """Return a condition that is true for orders with a non-null customer id and timestamp."""
    return col("customer_id").isNotNull() & col("tx_ts").isNotNull()


def deduplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate orders by ``tx_id``. Rows sharing an id are identical, so an arbitrary one is kept."""
    return drop_copies(raw_orders, "tx_id")


def filter_new_orders(raw_orders: DataFrame, seen: DataFrame) -> DataFrame:
    """Return deduplicated orders that are not in ``seen``. Files of ``seen`` outside the input id range are pruned."""
    min_id, max_id = raw_orders.agg(F.min("tx_id"), F.max("tx_id")).first()
    return deduplicate_orders(raw_orders).join(
        seen.filter(col("tx_id").between(min_id, max_id)), "tx_id", "left_anti"
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Drop orders missing required fields and deduplicate. Refunds, late and future-dated orders are kept."""
    return deduplicate_orders(raw_orders.filter(has_required_order_fields()))


def unattributable_orders(orders: DataFrame) -> DataFrame:
    """Return orders missing required fields, with a quarantine ``reason``."""
    reason = concat_ws(
        ",",
        when(col("customer_id").isNull(), "missing_customer"),
        when(col("tx_ts").isNull(), "missing_time"),
    )
    return orders.filter(~has_required_order_fields()).withColumn("reason", reason)


def as_summary_rows(orders: DataFrame, *keep: str) -> DataFrame:
    """Project each order onto the summary schema, without aggregating."""
    return orders.select(
        *CUSTOMER_KEY,
        *keep,
        col("tx_ts").alias("earliest_tx_date"),
        col("tx_ts").alias("latest_tx_date"),
        lit(1).cast("long").alias("order_count"),
        col("amount").alias("order_total"),
    )


def summary_totals() -> list[Column]:
    """Return aggregate expressions for merging summary rows that cover disjoint sets of orders."""
    return [
        F.min("earliest_tx_date").alias("earliest_tx_date"),
        F.max("latest_tx_date").alias("latest_tx_date"),
        F.sum("order_count").alias("order_count"),
        F.sum("order_total").cast(MONEY_TYPE).alias("order_total"),
    ]


def summarise_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders into one lifetime summary row per customer."""
    return as_summary_rows(orders).groupBy(*CUSTOMER_KEY).agg(*summary_totals())


def as_weekly_rows(orders: DataFrame, *keep: str) -> DataFrame:
    """Project each order onto the weekly schema, assigning the week by event time rather than arrival time."""
    return orders.select(
        *CUSTOMER_KEY,
        *keep,
        week_end(col("tx_ts")).alias("week_end_date"),
        lit(1).cast("long").alias("order_count"),
        col("amount").alias("order_total"),
        col("discount").alias("discount_total"),
        col("points").alias("loyalty_earned"),
    )


def weekly_totals() -> list[Column]:
    """Return aggregate expressions for merging weekly rows that cover disjoint sets of orders."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("order_total").cast(MONEY_TYPE).alias("order_total"),
        F.sum("discount_total").cast(MONEY_TYPE).alias("discount_total"),
        F.sum("loyalty_earned").alias("loyalty_earned"),
    ]


def merge_weekly_rows(weekly: DataFrame) -> DataFrame:
    """Sum weekly rows per customer and date, including duplicates and late-arriving increments."""
    return weekly.groupBy(*WEEK_KEY).agg(*weekly_totals())


def aggregate_orders_by_week(orders: DataFrame) -> DataFrame:
    """Aggregate orders into one row per customer and week, omitting weeks without orders."""
    return merge_weekly_rows(as_weekly_rows(orders))


def current_summary(summary: DataFrame) -> DataFrame:
    """Return each customer's latest summary row by last order date, breaking ties by count, total and first order date."""
    sort_key = struct(
        "latest_tx_date", "order_count", "order_total", "earliest_tx_date"
    )
    latest = summary.groupBy(*CUSTOMER_KEY).agg(F.max(sort_key).alias("row"))
    return latest.select(*CUSTOMER_KEY, *[f"row.{name}" for name in SUMMARY_FIGURES])


def merge_totals(
    stored: DataFrame, increments: DataFrame, key: list[str], agg_exprs: list[Column]
) -> DataFrame:
    """Merge ``increments`` with ``stored`` by key, setting ``action`` to inserted, updated or unchanged."""
    combined = stored.select(
        *increments.columns, lit(True).alias("is_stored")
    ).unionByName(increments.withColumn("is_stored", lit(False)))
    action = when(~bool_or("is_stored"), "inserted").when(
        ~bool_and("is_stored"), "updated"
    )
    return combined.groupBy(*key).agg(
        *agg_exprs, action.otherwise("unchanged").alias("action")
    )


def compute_upserts(
    stored: DataFrame,
    increments: DataFrame,
    key: list[str],
    agg_exprs: list[Column],
    max_broadcast_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the merged rows to upsert for the keys in ``increments``, each with its ``action``.

    For a small load the keys are broadcast, so the stored table is scanned but not shuffled. A large load
    matches so many stored rows that aggregating the union of both is cheaper than a join.
    """
    if increments.count() <= max_broadcast_rows:
        stored = stored.join(
            broadcast(increments.select(*key).distinct()), key, "left_semi"
        )
    return merge_totals(stored, increments, key, agg_exprs).filter(
        col("action") != "unchanged"
    )
