"""Tests for the scheduled refresh with overlapping loads, interrupted runs and reruns."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from churn_spark.operators import rollups
from churn_spark.plans.refresh import scheduled_refresh
from churn_spark.plans.rollups import QUARANTINED_ORDERS
from churn_spark.sources.store import Store
from tests.support import AS_OF, assert_same_rows, make_source, stopped_at_commit


def order(
    tx_id: int, company_id: int, customer_id: int | None, order_date: str, amount: int
) -> tuple:
    return tx_id, company_id, customer_id, order_date, amount, 0, amount // 10, AS_OF


def test_overlapping_interrupted_and_repeated_runs_count_each_order_once(
    spark, small, tmp_path, out
):
    loyal_orders = [
        order(day, 1, 1, f"2025-08-{day:02d}", 100) for day in range(4, 24, 2)
    ]
    lapsed_order = order(100, 2, 1, "2025-01-01", 5)
    anonymous_order = order(101, 1, None, "2025-08-15", 7)
    late_small_order = order(102, 1, 2, "2025-06-03", 10)
    first_batch = make_source(
        tmp_path / "first",
        customer_tx_feed=[
            *loyal_orders[:7],
            lapsed_order,
            lapsed_order,
            anonymous_order,
        ],
    )
    second_batch = make_source(
        tmp_path / "second",
        customer_tx_feed=[*loyal_orders[4:], anonymous_order, late_small_order],
    )

    def run_refresh(source: str, day: int):
        return scheduled_refresh(
            spark,
            source,
            as_of=datetime(2025, 8, day, 6),
            model_dir=small,
            output_dir=out,
        )

    run_refresh(first_batch, 17)
    with stopped_at_commit(2):
        run_refresh(second_batch, 24)
    expected = [
        (date(2025, 8, 17), 1, 7, 1, 2, Decimal("700.00"), Decimal("700.00"), 0, 0),
        (date(2025, 8, 17), 2, 1, 1, 1, Decimal("5.00"), Decimal("5.00"), 1, 0),
        (date(2025, 8, 24), 1, 4, 2, 4, Decimal("1010.00"), Decimal("1010.00"), 1, 1),
        (date(2025, 8, 24), 2, 0, 1, 1, Decimal("5.00"), Decimal("5.00"), 1, 0),
    ]
    assert_same_rows(run_refresh(second_batch, 24), expected)
    assert_same_rows(run_refresh(first_batch, 17), expected)
    assert_same_rows(
        Store(spark, out).read(QUARANTINED_ORDERS).select("tx_id"), [(101,)]
    )
    report_rows = [
        row
        for path in Path(out, "report").glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [
        (row["customer_id"], row["last12weeks_order_total"]) for row in report_rows
    ] == [("2", "10.0")]


def test_initial_run_computes_quarantine_once_and_records_order_ids_for_both_tables(
    spark, small, tmp_path, out, monkeypatch
):
    calls = []
    original_fn = rollups.unattributable_orders
    monkeypatch.setattr(
        rollups,
        "unattributable_orders",
        lambda feed_df: calls.append(feed_df) or original_fn(feed_df),
    )
    orders = [
        order(1, 1, 1, "2025-08-04", 9),
        order(2, 1, 1, "2025-08-12", 9),
        order(3, 1, None, "2025-08-12", 9),
    ]
    source = make_source(tmp_path / "load", customer_tx_feed=orders * 2)
    assert (
        scheduled_refresh(spark, source, as_of=AS_OF, model_dir=small, output_dir=out)
        .first()
        .new_orders
        == 2
    )
    for table in ("customer_tx_weekly", "customer_tx_summary"):
        assert_same_rows(
            Store(spark, out).read(f"{table}_order_ids"), [(1,), (2,), (3,)]
        )
    assert len(calls) == 1
