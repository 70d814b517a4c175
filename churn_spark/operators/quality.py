"""Data quality checks for the summary and weekly rollup tables."""

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from churn_spark.domain import CUSTOMER_KEY, MEASURES, WEEK_KEY
from churn_spark.functions.dates import timestamp_ntz_literal, week_end
from churn_spark.operators.rollups import current_summary

# Aggregating this many groups uses about 300 MB of memory per task.
_GROUPS_PER_TASK = 1_000_000


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _sum_by_key(rows: DataFrame, key_cols: list[str], n_partitions: int) -> DataFrame:
    """Sum all non-key columns by a high-cardinality key.

    A plain aggregation would hold every group of an input split in memory before the shuffle. This
    pre-aggregates only within each Arrow batch, which is enough to keep a hot key from overloading a task.
    """
    value_cols = [name for name in rows.columns if name not in key_cols]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(key_cols, use_threads=False)
                .aggregate([(name, "sum") for name in value_cols])
            )
            yield from sums.rename_columns([*key_cols, *value_cols]).to_batches()

    partial_sums = rows.mapInArrow(
        pre_aggregate, rows.select(*key_cols, *value_cols).schema.toNullable()
    )
    return (
        partial_sums.repartition(n_partitions, *key_cols)
        .groupBy(*key_cols)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )


def _count_quality_issues(
    rows: DataFrame,
    key: list[str],
    figures: Sequence[str],
    future: Column,
    bad_dates: Column,
) -> DataFrame:
    """Count quality issues per company, aggregating by distinct row and then by key so each stage reduces the data."""
    checks = {
        "n_null": _any_of(col(name).isNull() for name in rows.columns),
        "n_negative": _any_of(col(name) < 0 for name in figures),
        "n_future": future,
        "n_bad_dates": bad_dates,
    }
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / _GROUPS_PER_TASK),
    )
    one = lit(1).cast("long")
    distinct_rows = _sum_by_key(
        rows.withColumn("n_rows", one), rows.columns, n_partitions
    ).select(
        *key,
        "n_rows",
        one.alias("n_distinct"),
        *[
            when(condition, col("n_rows")).otherwise(0).alias(name)
            for name, condition in checks.items()
        ],
    )
    counts_by_key = _sum_by_key(distinct_rows, key, n_partitions)
    return counts_by_key.groupBy("company_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - col("n_distinct")).alias("n_copies"),
        F.sum(col("n_distinct") - 1).alias("n_extra_keys"),
        *[F.sum(name).alias(name) for name in checks],
    )


def audit_summary(summary: DataFrame, as_of: datetime) -> DataFrame:
    latest_tx_date = col("latest_tx_date")
    return _count_quality_issues(
        summary,
        CUSTOMER_KEY,
        ["order_count", "order_total"],
        future=latest_tx_date > timestamp_ntz_literal(as_of),
        bad_dates=col("earliest_tx_date") > latest_tx_date,
    )


def audit_weekly(weekly: DataFrame, as_of: datetime) -> DataFrame:
    week_date = col("week_end_date")
    return _count_quality_issues(
        weekly,
        WEEK_KEY,
        MEASURES,
        future=week_date > lit(as_of.date()),
        bad_dates=week_date != week_end(week_date),
    )


def reconcile_summary_with_weekly(summary: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return customers whose latest summary row does not match their weekly totals, with the mismatch type."""
    summary_totals = current_summary(summary).select(
        *CUSTOMER_KEY,
        lit(True).alias("in_summary"),
        col("order_count").alias("summary_count"),
        col("order_total").alias("summary_total"),
    )
    weekly_totals = weekly.groupBy(*CUSTOMER_KEY).agg(
        lit(True).alias("in_weekly"),
        F.sum("order_count").alias("weekly_count"),
        F.sum("order_total").alias("weekly_total"),
    )
    mismatch_type = (
        when(col("in_weekly").isNull(), "summary_only")
        .when(col("in_summary").isNull(), "weekly_only")
        .when(~col("summary_count").eqNullSafe(col("weekly_count")), "count_differs")
        .when(~col("summary_total").eqNullSafe(col("weekly_total")), "total_differs")
    )
    measure_cols = ["summary_count", "weekly_count", "summary_total", "weekly_total"]
    joined = summary_totals.join(weekly_totals, CUSTOMER_KEY, "full")
    return joined.select(
        *CUSTOMER_KEY, mismatch_type.alias("problem"), *measure_cols
    ).filter(col("problem").isNotNull())
