"""Tests for JDBC reads, using the in-memory Derby database that ships with Spark and needs no server."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from churn_spark.operators.features import filter_trailing_weeks
from churn_spark.plans import at_risk, at_risk_sql, features, features_sql
from churn_spark.sources.database import OPTION_PREFIX, Database
from churn_spark.sources.tables import SCHEMAS, SUMMARY_TABLE, WEEKLY_TABLE, read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_source,
    get_physical_plan,
)


def create_database(spark, **tables) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.toDF(*[column.upper() for column in df.columns]).coalesce(1).write.jdbc(
            f"{url};create=true", name
        )
    return url


@pytest.fixture(scope="module")
def source(spark, small, tmp_path_factory) -> str:
    return make_source(
        tmp_path_factory.mktemp("source"), small, **generate_edge_case_tables(seed=4)
    )


@pytest.fixture(scope="module")
def url(spark, source) -> str:
    return create_database(
        spark,
        **{
            name: read_table(spark, source, name)
            for name in (SUMMARY_TABLE, WEEKLY_TABLE)
        },
    )


@pytest.mark.parametrize("far_out", [10**6, 2**62])
def test_partitioned_read_is_balanced_with_outlier_ids_and_keeps_null_ids(
    spark, far_out
):
    ids = [*range(1000), -far_out, far_out, None]
    database = Database(
        create_database(spark, ids=create_df(spark, "id bigint", zip(ids))),
        rows_per_task=251,
    )
    df = database.read(
        spark,
        "SELECT id, id AS copied FROM ids",
        "id bigint, copied double",
        split_by="id",
    )
    assert_same_rows(
        df, [(value, None if value is None else float(value)) for value in ids]
    )
    assert (
        max(row["count"] for row in df.groupBy(spark_partition_id()).count().collect())
        < 300
    )


def test_trailing_window_filter_is_pushed_down(spark, url):
    weekly_df = Database(url).read(
        spark, WEEKLY_TABLE, SCHEMAS[WEEKLY_TABLE], "customer_id"
    )
    assert "*GreaterThanOrEqual(WEEK_END_DATE,2025-06-01)" in get_physical_plan(
        filter_trailing_weeks(weekly_df, AS_OF)
    )


def test_jobs_accept_jdbc_url_as_source(spark, source, url):
    assert_matches_sql(
        features.lifetime_features(spark, url), source, features_sql.LIFETIME_FEATURES
    )
    assert_matches_sql(
        at_risk.next_week_at_risk(spark, url, model_dir=source),
        source,
        at_risk_sql.NEXT_WEEK_AT_RISK,
    )


def test_options_are_read_from_session_conf_and_hidden_from_repr(spark):
    # Dummy password, used only in this test.
    spark.conf.set(f"{OPTION_PREFIX}password", "not-a-real-password")
    database = Database.from_session(spark, "jdbc:mysql://db.invalid/shop")
    spark.conf.unset(f"{OPTION_PREFIX}password")
    assert database.options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(database)
