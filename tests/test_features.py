"""Tests for features and labels against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from churn_spark.domain import LABEL, LIFETIME
from churn_spark.functions.dates import latest_labelable_cutoff
from churn_spark.functions.numbers import format_plain_number
from churn_spark.functions.text import caption
from churn_spark.operators import features
from churn_spark.plans import features as jobs
from churn_spark.plans.features_sql import WEEKLY_FEATURE_HISTORY
from churn_spark.sources.tables import SUMMARY_TABLE, WEEKLY_TABLE
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_source,
    get_physical_plan,
)

# Inputs: (first order, last order, order count, order total). Expected: (recency, the four rates, label).
LIFETIME_CASES = {
    "ordinary": (
        ("2025-06-01", "2025-08-10", 10, 500),
        (14, 1.0, 10 / 3, 50.0, 500 / 3, 0),
    ),
    "two hours over midnight": (
        ("2025-08-22 23:00", "2025-08-23 01:00", 2, 80),
        (1, 0.0, 0.0, 0.0, 0.0, 1),
    ),
    "an hour short of 91 days": (
        ("2025-05-18 07:00", "2025-05-25 07:00", 2, 100),
        (90, 2.0, 2.0, 100.0, 100.0, 0),
    ),
    "91 days": (
        ("2025-05-17 06:00", "2025-05-25 06:00", 2, 100),
        (91, 1.0, 2.0, 50.0, 100.0, 1),
    ),
    "rate on the limit": (
        ("2025-04-01", "2025-08-19", 2, 100),
        (5, 0.1, 0.4, 5.0, 20.0, 0),
    ),
    "rate just under": (
        ("2025-04-01", "2025-08-20", 2, 105),
        (4, 2 / 21, 0.4, 5.0, 21.0, 1),
    ),
    "no orders": ((None, None, 0, 0), (None, None, None, None, None, 0)),
    "reversed dates": (
        ("2025-08-20", "2025-08-17", 2, 40),
        (7, None, None, None, None, 0),
    ),
    "one day, no figures": (
        ("2025-08-25", "2025-08-25", None, None),
        (0, 0.0, 0.0, 0.0, 0.0, 1),
    ),
}


@pytest.fixture(scope="module")
def lifetime(spark):
    rows = [
        (1, customer_id, *inputs)
        for customer_id, (inputs, _) in enumerate(LIFETIME_CASES.values())
    ]
    return features.lifetime_features(create_df(spark, SUMMARY_TABLE, rows), AS_OF)


def test_lifetime_features_and_label(lifetime):
    assert_same_rows(
        lifetime,
        [
            (1, customer_id, *expected)
            for customer_id, (_, expected) in enumerate(LIFETIME_CASES.values())
        ],
    )


def test_churn_rate_is_computed_before_dropping_incomplete_rows(lifetime):
    assert tuple(features.count_labels(lifetime, LIFETIME.features, LABEL).first()) == (
        9,
        4,
        7,
        4,
        4 / 9,
    )


def test_weekly_features_and_label(spark):
    weekly_rows = [
        (1, 1, "2025-06-01", 2, 50, 5, 5),
        (1, 2, "2025-05-31", 9, 900, 0, 90),
        (1, 3, "2025-08-17", 1, 500, 0, 50),
        (1, 4, "2025-08-10", 1, 20, 1, 2),
        (1, 4, "2025-08-17", 2, 29.99, None, 2),
        (1, 5, "2025-08-17", 2, 60, None, 6),
        (1, 6, None, 2, 60, 0, 6),
        (2, 1, "2025-08-31", 3, 90, 0, 9),
    ]
    expected = [
        (1, 1, 2, 50.0, 5.0, 5, 0),
        (1, 3, 1, 500.0, 0.0, 50, 1),
        (1, 4, 3, 49.99, 1.0, 4, 1),
        (1, 5, 2, 60.0, None, 6, 0),
        (2, 1, 3, 90.0, 0.0, 9, 0),
    ]
    assert_same_rows(
        features.weekly_features(create_df(spark, WEEKLY_TABLE, weekly_rows), AS_OF),
        expected,
    )


def test_weekly_features_are_sorted_by_key(spark, small):
    keys = [row[:2] for row in jobs.weekly_features(spark, small).collect()]
    assert keys == sorted(keys)


def test_features_do_not_leak_data_after_cutoff(spark):
    weekly_rows = [
        (1, 1, "2025-05-25", 1, 10, 0, 0),
        (1, 1, "2025-05-26", 5, 500, 9, 9),
        (1, 2, "2025-06-01", 5, 500, 0, 0),
    ]
    df = create_df(spark, WEEKLY_TABLE, weekly_rows)
    cutoff = date(2025, 5, 25)
    assert_same_rows(
        features.features_with_outcome(df, cutoff), [(1, 1, 1, 10.0, 0.0, 0, 0)]
    )
    assert_same_rows(
        features.build_outcome_history(df, cutoff, cutoff),
        [(1, 1, cutoff, 1, 10.0, 0.0, 0, 0)],
    )


@pytest.mark.parametrize(
    ("day", "cutoff"),
    [(23, date(2025, 5, 25)), (24, date(2025, 5, 25)), (25, date(2025, 6, 1))],
)
def test_labelable_cutoff_counts_only_completed_weeks(day, cutoff):
    assert latest_labelable_cutoff(datetime(2025, 8, day, 6)) == cutoff


def test_feature_history_supports_single_partition_overwrite_and_pruning(
    spark, small, tmp_path, out
):
    sunday = date(2025, 3, 2)
    jobs.weekly_feature_history(spark, small, output_dir=out)
    corrected_source = make_source(
        tmp_path / "corrected", customer_tx_weekly=[(9, 9, "2025-02-23", 3, 75, 0, 1)]
    )
    history_df = jobs.weekly_feature_history(
        spark,
        corrected_source,
        since=sunday,
        as_of=datetime(2025, 3, 2),
        output_dir=out,
    )

    partition_df = history_df.filter(col("as_of_date") == sunday)
    assert_same_rows(partition_df, [(9, 9, sunday, 3, 75.0, 0.0, 1, 0)])
    assert "PartitionFilters: []" not in get_physical_plan(partition_df)
    other_partitions_sql = (
        f"SELECT * FROM ({WEEKLY_FEATURE_HISTORY}) WHERE as_of_date <> DATE '{sunday}'"
    )
    assert_matches_sql(
        history_df.filter(col("as_of_date") != sunday), small, other_partitions_sql
    )


def test_select_features_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="avg_order_count_weekly"):
        features.select_features(
            create_df(spark, "days_since_last_order double", []), LIFETIME.features
        )


def test_caption_falls_back_to_feature_name(spark):
    names_df = create_df(
        spark, "name string", [("avg_order_total_monthly",), ("basket_size",)]
    )
    assert_same_rows(
        names_df.select(caption(col("name"))),
        [("Average Monthly Order Total",), ("basket_size",)],
    )


def test_format_plain_number_avoids_unnecessary_scientific_notation(spark):
    values = [0.0, 70.0, -0.25, 0.0005, 1.5e7, 123456789.25]
    formatted_df = create_df(spark, "value double", zip(values)).select(
        format_plain_number(col("value"))
    )
    assert_same_rows(formatted_df, [(repr(value),) for value in values])
