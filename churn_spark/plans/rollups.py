"""Build and incrementally update the summary and weekly rollup tables that the models read."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from churn_spark.domain import CUSTOMER_KEY, WEEK_KEY
from churn_spark.operators import rollups
from churn_spark.session import run_in_parallel, materialize
from churn_spark.sources.store import Commit, Store, get_output_store
from churn_spark.sources.tables import (
    FEED_TABLE,
    SUMMARY_TABLE,
    WEEKLY_TABLE,
    read_table,
)

QUARANTINED_ORDERS = "quarantined_orders"
QUARANTINED_ROWS = "quarantined_rows"


@dataclass(frozen=True)
class Rollup:
    """A persisted aggregate table, together with the IDs of the orders already processed.

    Both are updated in the same commit, so each order is counted exactly once across retries, replayed feeds
    and overlapping feeds, whether the table was initialised by a build or by a merge.
    """

    table: str
    key: list[str]
    as_rows: Callable[[DataFrame], DataFrame]
    totals: Callable[[], list[Column]]
    partition_by: str | None = None

    @property
    def _seen(self) -> str:
        return f"{self.table}_order_ids"

    @property
    def _loads(self) -> str:
        return f"{self.table}_loads"

    def start(
        self,
        commit: Commit,
        feed_df: DataFrame,
        existing_df: DataFrame | None = None,
        ids: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite the table with the feed's aggregates, merged with ``existing_df`` if given.

        Returns the table and its order IDs, as stored. If another table in this commit was initialised from the
        same feed, pass its ``ids`` to avoid recomputing the order IDs and the quarantined orders.
        """
        orders_df = rollups.clean_orders(feed_df)
        increments_df = self.as_rows(orders_df)
        existing_df = increments_df.limit(0) if existing_df is None else existing_df
        merged_df = rollups.merge_totals(
            existing_df, increments_df, self.key, self.totals()
        )
        outputs = [
            (self.table, merged_df.withColumn("load_no", lit(1)), self.partition_by),
            (self._seen, feed_df.select("tx_id").distinct() if ids is None else ids),
        ]
        if ids is None:
            outputs.append(
                (
                    QUARANTINED_ORDERS,
                    rollups.deduplicate_orders(rollups.unattributable_orders(feed_df)),
                )
            )
        stored_df, ids, *_ = run_in_parallel(
            feed_df.sparkSession, lambda output: commit.replace(*output), outputs
        )
        commit.notes[self._loads] = 1
        return stored_df, ids

    def add(self, store: Store, commit: Commit, feed_df: DataFrame) -> DataFrame:
        """Merge unprocessed orders into the table, upserting only the affected rows, and return those orders."""
        if self._seen not in store:
            raise ValueError(
                f"{self.table} in {store.root} was not stored with the ids of its orders"
            )
        new_orders_df = materialize(
            rollups.filter_new_orders(feed_df, store.read(self._seen))
        )
        if new_orders_df.isEmpty():
            return new_orders_df
        stored_df = store.read(self.table)
        increments_df = self.as_rows(
            new_orders_df.filter(rollups.has_required_order_fields())
        )
        if self.partition_by:
            affected_partitions = [
                value
                for (value,) in increments_df.select(self.partition_by)
                .distinct()
                .collect()
            ]
            stored_df = stored_df.filter(
                col(self.partition_by).isin(affected_partitions)
            )
        commit.notes[self._loads] += 1
        upserts_df = rollups.compute_upserts(
            stored_df, increments_df, self.key, self.totals()
        )
        commit.upsert(
            self.table,
            upserts_df.withColumn("load_no", lit(commit.notes[self._loads])),
            self.key,
        )
        commit.append(self._seen, new_orders_df.select("tx_id"))
        commit.upsert(
            QUARANTINED_ORDERS, rollups.unattributable_orders(new_orders_df), ["tx_id"]
        )
        return new_orders_df

    def read(self, store: Store) -> DataFrame:
        """Read the table, with an ``action`` column showing how the latest load affected each row."""
        action = when(
            col("load_no") == store.notes[self._loads], col("action")
        ).otherwise("unchanged")
        return store.read(self.table).withColumn("action", action).drop("load_no")


SUMMARY_ROLLUP = Rollup(
    SUMMARY_TABLE, CUSTOMER_KEY, rollups.as_summary_rows, rollups.summary_totals
)
WEEKLY_ROLLUP = Rollup(
    WEEKLY_TABLE,
    WEEK_KEY,
    rollups.as_weekly_rows,
    rollups.weekly_totals,
    "week_end_date",
)


def _build_rollup(store: Store, feed_df: DataFrame, rollup: Rollup) -> DataFrame:
    with store.commit() as commit:
        rollup.start(commit, feed_df)
    return rollup.read(store).drop("action")


def tx_summary_build(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the lifetime summary from raw orders, counting each order once.

    Orders missing a customer ID or timestamp are quarantined with a reason. A rerun overwrites both outputs.
    """
    return _build_rollup(
        get_output_store(spark, output_dir, "summary"),
        read_table(spark, source, FEED_TABLE),
        SUMMARY_ROLLUP,
    )


def tx_weekly_build(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the weekly table from raw orders, partitioned by week so that readers can prune older weeks.

    Orders missing a customer ID or timestamp are quarantined with a reason. A rerun overwrites both outputs.
    """
    return _build_rollup(
        get_output_store(spark, output_dir, "weekly"),
        read_table(spark, source, FEED_TABLE),
        WEEKLY_ROLLUP,
    )


def tx_summary_merge(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and late-arriving orders into a stored copy of the summary, keeping one row per customer.

    If ``output_dir`` has no summary yet, the copy is initialised from each customer's latest source row.
    ``action`` shows how the latest load affected each row: ``inserted``, ``updated`` or ``unchanged``.
    """
    store = get_output_store(spark, output_dir, "summary")
    feed_df = read_table(spark, source, FEED_TABLE)
    with store.commit() as commit:
        if SUMMARY_TABLE not in store:
            SUMMARY_ROLLUP.start(
                commit,
                feed_df,
                rollups.current_summary(read_table(spark, source, SUMMARY_TABLE)),
            )
        elif SUMMARY_ROLLUP.add(store, commit, feed_df).isEmpty():
            commit.abandon()
    return SUMMARY_ROLLUP.read(store)


def tx_weekly_merge(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and late-arriving orders into a stored copy of the weekly table, by the week of each order.

    If ``output_dir`` has no weekly table yet, the copy is initialised from the source table, summing rows with
    duplicate keys and quarantining rows with a null date. It is partitioned by week, and each load reads only
    the affected partitions.
    ``action`` shows how the latest load affected each row: ``inserted``, ``updated`` or ``unchanged``.
    """
    store = get_output_store(spark, output_dir, "weekly")
    feed_df = read_table(spark, source, FEED_TABLE)
    with store.commit() as commit:
        if WEEKLY_TABLE not in store:
            weekly_df = read_table(spark, source, WEEKLY_TABLE)
            is_missing_date = col("week_end_date").isNull()
            WEEKLY_ROLLUP.start(commit, feed_df, weekly_df.filter(~is_missing_date))
            commit.replace(
                QUARANTINED_ROWS,
                weekly_df.filter(is_missing_date).withColumn(
                    "reason", lit("missing_date")
                ),
            )
        elif WEEKLY_ROLLUP.add(store, commit, feed_df).isEmpty():
            commit.abandon()
    return WEEKLY_ROLLUP.read(store)
