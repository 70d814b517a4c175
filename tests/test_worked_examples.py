"""Test jobs against hand-calculated results, using small datasets and single-tree models."""

from datetime import date
from decimal import Decimal

import pytest

from churn_spark.domain import FEATURE_DISPLAY_NAMES, LIFETIME, WEEKLY
from churn_spark.models.model import FOREST, Model, Scaler
from churn_spark.models.storage import save_model
from churn_spark.models.trees import LEAF, NODE_SCHEMA, Trees
from churn_spark.plans import at_risk, explanation, lifecycle, scoring, steps
from churn_spark.sources.store import Store
from tests.support import AS_OF, create_arrow_table, assert_same_rows, make_source

COUNT, TOTAL, DISCOUNT, LOYALTY = (
    FEATURE_DISPLAY_NAMES[name] for name in WEEKLY.features
)
LEAF_NODE = (LEAF, 0.0, LEAF, LEAF)
# Churn probability is 0.5 at the root and 0.9 with at most one order. From there, spend up to 100 lowers it to 0.85,
# no discount to 0.75, and no loyalty points to 0.6. Spend above 100 raises it to 1. More than one order gives 0.1.
WEEKLY_TREE = [
    (0, 1.5, 1, 2, 50, 50),
    (1, 100.0, 3, 4, 10, 90),
    (*LEAF_NODE, 90, 10),
    (2, 0.5, 5, 6, 15, 85),
    (*LEAF_NODE, 0, 100),
    (3, 0.5, 7, 8, 25, 75),
    (*LEAF_NODE, 0, 100),
    (*LEAF_NODE, 40, 60),
    (*LEAF_NODE, 0, 100),
]
# Churn probability is 0.2 for up to 90 days of inactivity, and 0.8 beyond that.
LIFETIME_TREE = [(0, 90.0, 1, 2, 50, 50), (*LEAF_NODE, 80, 20), (*LEAF_NODE, 20, 80)]
CUSTOMERS = [
    (1, 1, "2025-08-17", 1, 20, 0, 0),
    (1, 2, "2025-08-17", 1, 200, 0, 0),
    (1, 3, "2025-08-17", 5, 1000, 0, 0),
    (1, 4, "2025-08-17", 1, 7, None, 0),
    (1, 5, "2025-05-25", 1, 9, 0, 0),
]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> str:
    store = Store(spark, str(tmp_path_factory.mktemp("models")))
    for family, nodes in [(WEEKLY, WEEKLY_TREE), (LIFETIME, LIFETIME_TREE)]:
        num_features = len(family.features)
        trees = Trees.from_table(
            create_arrow_table(
                NODE_SCHEMA, [(0, node_id, *node) for node_id, node in enumerate(nodes)]
            )
        )
        save_model(
            store,
            Model(
                family.name,
                family.name,
                FOREST,
                Scaler(family.features, (0.0,) * num_features, (1.0,) * num_features),
                trees,
            ),
        )
    return store.root


def make_weekly_row(
    customer_id: int,
    week_date: str | None,
    orders: int | None = 1,
    total: float | None = 10,
) -> tuple:
    return 1, customer_id, week_date, orders, total, 0, 0


def order(tx_id: int, customer_id: int | None, order_date: str) -> tuple:
    return tx_id, 1, customer_id, order_date, 10, 0, 1, AS_OF


def test_factor_shares_stay_between_0_and_100_when_second_factor_lowers_risk(
    spark, tmp_path, models
):
    shares_df = steps.factor_shares(
        spark, make_source(tmp_path, customer_tx_weekly=CUSTOMERS), model_dir=models
    )
    assert_same_rows(
        shares_df,
        [
            (1, 1, 1, COUNT, 100.0),
            (1, 1, 2, TOTAL, 0.0),
            (1, 2, 1, COUNT, 80.0),
            (1, 2, 2, TOTAL, 20.0),
        ],
    )


def test_revenue_at_risk(spark, tmp_path, models):
    revenue_df = at_risk.revenue_at_risk(
        spark, make_source(tmp_path, customer_tx_weekly=CUSTOMERS), model_dir=models
    )
    assert_same_rows(
        revenue_df,
        [
            (
                1,
                4,
                1,
                2,
                Decimal("1227.00"),
                Decimal("220.00"),
                0.6 * 20 + 200 + 0.1 * 1000,
            )
        ],
    )


def test_feed_rescore(spark, tmp_path, models):
    summary_rows = [
        (1, customer_id, "2025-01-01", "2025-02-01", 3, 30) for customer_id in (1, 2)
    ]
    feed_rows = [
        order(1, 1, "2025-08-20"),
        order(1, 1, "2025-08-20"),
        order(2, 3, "2025-03-01"),
        order(3, None, "2025-08-20"),
    ]
    source = make_source(
        tmp_path, customer_tx_summary=summary_rows, customer_tx_feed=feed_rows
    )
    assert_same_rows(
        scoring.feed_rescore(spark, source, model_dir=models),
        [(1, 1, 1, 0.8, 0.2), (1, 3, 1, None, 0.8)],
    )


def test_partial_dependence(spark, tmp_path, models):
    rows = [
        (row_id, None, days, 1.0, 1.0, 1.0, 1.0, None)
        for row_id, days in enumerate([5.0, 100.0, 200.0, None])
    ]
    curve_df = explanation.partial_dependence(
        spark, make_source(tmp_path, scoring_rows=rows), model_dir=models
    )
    recency_feature, rate_feature = LIFETIME.features[:2]
    expected = [(recency_feature, days, 3, 0.2, 0) for days in (0.0, 30.0, 60.0, 90.0)]
    expected += [(recency_feature, days, 3, 0.8, 3) for days in (120.0, 150.0, 180.0)]
    expected += [
        (rate_feature, value, 3, 0.6, 2) for value in (0.0, 0.05, 0.1, 0.25, 0.5, 1.0)
    ]
    assert_same_rows(
        curve_df.withColumn("grid_value", curve_df.grid_value.cast("double")), expected
    )


def test_cohort_retention(spark, tmp_path):
    weekly_rows = [
        make_weekly_row(1, "2025-01-05"),
        make_weekly_row(1, "2025-01-12"),
        make_weekly_row(2, "2025-01-26"),
        make_weekly_row(1, "2025-03-02", total=None),
    ]
    weekly_rows += [
        make_weekly_row(3, "2025-01-05", orders=0),
        make_weekly_row(3, "2025-02-02"),
        make_weekly_row(2, "2025-08-31"),
    ]
    expected = [
        (1, date(2025, 1, 1), 0, 2, 2, 1.0, Decimal("30.00")),
        (1, date(2025, 1, 1), 2, 2, 1, 0.5, None),
        (1, date(2025, 2, 1), 0, 1, 1, 1.0, Decimal("10.00")),
    ]
    assert_same_rows(
        lifecycle.cohort_retention(
            spark, make_source(tmp_path, customer_tx_weekly=weekly_rows)
        ),
        expected,
    )


def test_churn_survival(spark, tmp_path):
    date_ranges = [
        ("2025-01-01", "2025-01-08"),
        ("2025-08-09", "2025-08-10"),
        ("2025-01-01", "2025-01-22"),
    ]
    date_ranges += [
        ("2025-07-27", "2025-08-01"),
        ("2025-02-01", "2025-01-01"),
        (None, None),
    ]
    source = make_source(
        tmp_path,
        customer_tx_summary=[
            (1, customer_id, *date_range, 2, 20)
            for customer_id, date_range in enumerate(date_ranges)
        ],
    )
    expected = [
        (1, 1, 4, 1, 0, 0.75),
        (1, 2, 3, 0, 1, 0.75),
        (1, 3, 2, 1, 0, 0.375),
        (1, 4, 1, 0, 1, 0.375),
    ]
    assert_same_rows(lifecycle.churn_survival(spark, source), expected)


def test_lapse_threshold_sweep(spark, tmp_path):
    # Inactivity gaps of 30 and 91 days that end with a new order, and a 114-day gap that is still open.
    feed_rows = [
        order(tx_id, 1, order_date)
        for tx_id, order_date in enumerate(
            ["2025-01-01", "2025-01-31", "2025-01-31", "2025-05-02", "2025-09-01"]
        )
    ]
    expected = [
        *((1, threshold, 3, 2, 1, 0.5) for threshold in (30, 60, 90)),
        (1, 120, 3, 0, 0, None),
        (1, 180, 3, 0, 0, None),
    ]
    assert_same_rows(
        lifecycle.lapse_threshold_sweep(
            spark, make_source(tmp_path, customer_tx_feed=feed_rows)
        ),
        expected,
    )


def test_weeks_until_churned(spark, tmp_path):
    weekly_rows = [
        make_weekly_row(1, "2025-06-08", 1, 10),
        make_weekly_row(1, "2025-08-17", 1, 60),
        make_weekly_row(2, "2025-08-17", 5, 49.99),
    ]
    weekly_rows += [make_weekly_row(3, "2025-06-01", 2, 50)]
    expected = [
        (1, 1, 2, date(2025, 9, 7), "orders"),
        (1, 2, 0, date(2025, 8, 24), "spend"),
        (1, 3, 1, date(2025, 8, 31), "both"),
    ]
    assert_same_rows(
        lifecycle.weeks_until_churned(
            spark, make_source(tmp_path, customer_tx_weekly=weekly_rows)
        ),
        expected,
    )


def test_winback_episodes(spark, tmp_path):
    weekly_rows = [
        make_weekly_row(1, "2025-01-05"),
        make_weekly_row(1, "2025-02-09", 0),
        make_weekly_row(1, "2025-04-06", 2, 30),
        make_weekly_row(1, "2025-06-29"),
    ]
    weekly_rows += [
        make_weekly_row(1, "2025-07-06"),
        make_weekly_row(2, "2025-01-05"),
        make_weekly_row(2, "2025-04-05"),
    ]
    episodes_df = lifecycle.winback_episodes(
        spark, make_source(tmp_path, customer_tx_weekly=weekly_rows)
    )
    assert_same_rows(
        episodes_df,
        [(1, 1, date(2025, 4, 6), date(2025, 1, 5), 91, 3, Decimal("40.00"))],
    )


@pytest.mark.usefixtures("unmerged_partitions")
def test_sums_are_sorted_by_company_and_customer(spark, tmp_path):
    keys = [
        (company_id, customer_id)
        for company_id in (-1, 2, 10)
        for customer_id in range(20)
    ]
    source = make_source(
        tmp_path,
        customer_tx_weekly=[
            (*key, "2025-08-17", 1, 10, 0, 0) for key in reversed(keys)
        ],
    )
    assert [
        row[:2] for row in steps.sums_in_customer_order(spark, source).collect()
    ] == keys
