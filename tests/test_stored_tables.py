"""Tests for jobs that maintain a table across runs: idempotency, failure recovery and incremental loads."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from churn_spark.domain import WEEK_KEY
from churn_spark.operators.rollups import (
    as_weekly_rows,
    merge_weekly_rows,
    clean_orders,
    compute_upserts,
    weekly_totals,
)
from churn_spark.plans import (
    features,
    lifecycle,
    lifecycle_sql,
    rollups,
    rollups_sql,
    scoring,
    scoring_sql,
)
from churn_spark.sources.store import Store
from churn_spark.sources.tables import FEED_TABLE, WEEKLY_TABLE, read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_source,
    get_physical_plan,
    stopped_at_commit,
)

MERGE_CASES = [
    (rollups.tx_summary_merge, rollups_sql.TX_SUMMARY_MERGE),
    (rollups.tx_weekly_merge, rollups_sql.TX_WEEKLY_MERGE),
]
parametrize_merges = pytest.mark.parametrize(
    ("merge", "statement"), MERGE_CASES, ids=["summary", "weekly"]
)


@pytest.fixture(scope="module")
def tables() -> dict:
    return generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def source(tables, small, tmp_path_factory) -> str:
    return make_source(tmp_path_factory.mktemp("source"), small, **tables)


def find_unattributable_orders(tables: dict) -> set[tuple]:
    reasons = {(True, False): "missing_customer", (False, True): "missing_time"}
    reasons[True, True] = "missing_customer,missing_time"
    null_flags_by_id = {
        order[0]: (order[2] is None, order[3] is None)
        for order in tables["customer_tx_feed"]
    }
    return {
        (tx_id, reasons[null_flags])
        for tx_id, null_flags in null_flags_by_id.items()
        if any(null_flags)
    }


def quarantined(spark, out: str):
    return Store(spark, out).read(rollups.QUARANTINED_ORDERS).select("tx_id", "reason")


def test_weekly_rebuild_overwrites_table_and_supports_partition_pruning(
    spark, small, tables, source, out
):
    rollups.tx_weekly_build(spark, small, output_dir=out)
    assert_matches_sql(
        rollups.tx_weekly_build(spark, source, output_dir=out),
        source,
        rollups_sql.TX_WEEKLY_BUILD,
    )
    assert_same_rows(quarantined(spark, out), find_unattributable_orders(tables))
    assert "PartitionFilters: [isnotnull(week_end_date" in get_physical_plan(
        features.weekly_features(spark, out)
    )


@parametrize_merges
def test_merge_is_idempotent_after_interrupted_commit(
    spark, tables, source, out, merge, statement
):
    with stopped_at_commit():
        merge(spark, source, output_dir=out)
    assert Store(spark, out).version == 0
    for _ in range(2):
        assert_matches_sql(merge(spark, source, output_dir=out), source, statement)
    assert Store(spark, out).version == 1
    assert_same_rows(quarantined(spark, out), find_unattributable_orders(tables))


@parametrize_merges
def test_merge_deduplicates_overlapping_feeds(
    spark, tables, source, tmp_path, out, merge, statement
):
    feed = tables["customer_tx_feed"]
    new_order = next(order for order in feed if None not in order)
    initial_source = make_source(
        tmp_path / "earlier", **tables | {"customer_tx_feed": set(feed) - {new_order}}
    )
    merge(spark, initial_source, output_dir=out)
    merged = merge(spark, source, output_dir=out)
    assert_matches_sql(
        merged.drop("action"), source, f"SELECT * EXCLUDE (action) FROM ({statement})"
    )
    assert [
        row[:2] for row in merged.filter(col("action") != "unchanged").collect()
    ] == [new_order[1:3]]


def test_merge_incrementally_updates_full_build_in_same_directory(
    spark, tables, source, tmp_path, out
):
    initial_source = make_source(
        tmp_path / "earlier",
        customer_tx_feed=[order for order in tables[FEED_TABLE] if order[0] % 3],
    )
    for build, merge, statement in [
        (
            rollups.tx_summary_build,
            rollups.tx_summary_merge,
            rollups_sql.TX_SUMMARY_BUILD,
        ),
        (rollups.tx_weekly_build, rollups.tx_weekly_merge, rollups_sql.TX_WEEKLY_BUILD),
    ]:
        build(spark, initial_source, output_dir=out)
        version = Store(spark, out).version
        assert_matches_sql(
            merge(spark, initial_source, output_dir=out).drop("action"),
            initial_source,
            statement,
        )
        assert Store(spark, out).version == version
        assert_matches_sql(
            merge(spark, source, output_dir=out).drop("action"), source, statement
        )
        assert_same_rows(quarantined(spark, out), find_unattributable_orders(tables))


def test_merge_rejects_table_without_tracked_order_ids(spark, source, out):
    with Store(spark, out).commit() as commit:
        commit.replace(WEEKLY_TABLE, read_table(spark, source, WEEKLY_TABLE))
    with pytest.raises(ValueError, match="ids of its orders"):
        rollups.tx_weekly_merge(spark, source, output_dir=out)
    assert Store(spark, out).version == 1


def test_upserts_match_with_and_without_broadcast(spark, source):
    existing_df = merge_weekly_rows(read_table(spark, source, WEEKLY_TABLE))
    increments_df = as_weekly_rows(clean_orders(read_table(spark, source, FEED_TABLE)))
    broadcast_df, non_broadcast_df = (
        compute_upserts(existing_df, increments_df, WEEK_KEY, weekly_totals(), n)
        for n in (10**6, 10)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Join" not in get_physical_plan(non_broadcast_df)
    assert_same_rows(broadcast_df, non_broadcast_df)


def test_weekly_merge_quarantines_null_dates_and_partitions_by_week(
    spark, tables, source, out
):
    rollups.tx_weekly_merge(spark, source, output_dir=out)
    assert "PartitionFilters: [isnotnull(week_end_date" in get_physical_plan(
        features.weekly_features(spark, out)
    )
    n_null_dates = sum(row[2] is None for row in tables["customer_tx_weekly"])
    assert Store(spark, out).read(rollups.QUARANTINED_ROWS).count() == n_null_dates > 0


def test_status_history_backfills_each_week_exactly_once(spark, source, out):
    lifecycle.churn_status_history(
        spark, source, as_of=datetime(2025, 8, 5), output_dir=out
    )
    with stopped_at_commit(2):
        lifecycle.churn_status_history(spark, source, output_dir=out)
    for _ in range(2):
        history = lifecycle.churn_status_history(spark, source, output_dir=out)
        assert_matches_sql(history, source, lifecycle_sql.CHURN_STATUS_HISTORY)
    assert Store(spark, out).version == 5


def test_risk_table_syncs_with_sources_and_writes_only_changed_rows(
    spark, small, source, out
):
    scoring.customer_risk_table(spark, small, output_dir=out)
    with stopped_at_commit():
        scoring.customer_risk_table(spark, source, output_dir=out)
    for _ in range(2):
        risk_df = scoring.customer_risk_table(spark, source, output_dir=out)
        assert_matches_sql(risk_df, source, scoring_sql.CUSTOMER_RISK_TABLE)
    assert (
        spark.read.parquet(Store(spark, out).folders()[scoring.RISK_TABLE][-1]).count()
        == 0
    )
