"""Tests for partitioning the data quality audit of a large table."""

import re

from churn_spark.operators import quality
from churn_spark.sources.tables import WEEKLY_TABLE
from tests.support import AS_OF, assert_same_rows, create_df, get_physical_plan


def test_audit_scales_partitions_with_row_count_and_aggregates_across_them(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_GROUPS_PER_TASK", 5)
    n = spark.sparkContext.defaultParallelism + 9
    row_templates = (
        [("2025-08-17", 1, 5, 0, 0)] * 2
        + [("2025-08-17", -1, 5, 0, 0)]
        + [(None, 1, None, 0, 0)] * 2
    )
    weekly_df = create_df(
        spark,
        WEEKLY_TABLE,
        [
            (1, customer_id, *template)
            for template in row_templates
            for customer_id in range(n)
        ],
    )
    audit_df = quality.audit_weekly(weekly_df, AS_OF)
    assert (
        re.findall(
            r"hashpartitioning\(company_id#\w+, customer_id.*, (\d+)\)",
            get_physical_plan(audit_df),
        )
        == [str(n)] * 2
    )
    assert_same_rows(audit_df, [(1, 5 * n, 2 * n, n, 2 * n, n, 0, 0)])
