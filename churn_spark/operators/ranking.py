"""Cumulative sums and row numbers that scale to arbitrarily large groups.

A plain window function processes each group in a single task. Here each group is split into ordered buckets:
one window runs within each bucket, and a second computes offsets from the bucket totals (a few rows per group).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from churn_spark.session import materialize

BUCKET_COL = "_block"


def with_range_buckets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into similarly sized buckets and add the bucket id as ``_block``.

    Range boundaries are sampled, so the result is materialised to keep the bucket ids stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BUCKET_COL, spark_partition_id())
    )


def with_cumulative_sums(
    bucketed: DataFrame,
    measures: Mapping[str, Column],
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_so_far`` (inclusive cumulative sum) and ``<name>_in_all`` (group total) for each measure.

    ``bucketed`` must have a ``_block`` column that is non-decreasing when sorted by ``order``. It is read
    twice, so it should be materialised. Group columns must not be null.
    """
    bucket_key = [*groups, BUCKET_COL]
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed.groupBy(*bucket_key).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = bucket_totals.select(
        *bucket_key,
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_so_far")
            for name in measures
        ],
        *[F.sum(name).over(total_window).alias(f"{name}_in_all") for name in measures],
    )
    bucket_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(measure).over(bucket_window)
        for name, measure in measures.items()
    }
    return (
        bucketed.join(offsets, bucket_key).withColumns(cumulative_sums).drop(BUCKET_COL)
    )


def with_row_number(
    bucketed: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, and ``group_size``."""
    ranked = with_cumulative_sums(bucketed, {"rows": lit(1)}, order, groups)
    return ranked.withColumnsRenamed(
        {"rows_so_far": "rank", "rows_in_all": "group_size"}
    )
