"""The input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churn_spark.sources.database import Database
from churn_spark.sources.files import FileSystem
from churn_spark.sources.store import Store

SUMMARY_TABLE = "customer_tx_summary"
WEEKLY_TABLE = "customer_tx_weekly"
FEED_TABLE = "customer_tx_feed"
REQUESTS_TABLE = "score_requests"
UPLOADS_TABLE = "score_uploads"
SCORING_ROWS_TABLE = "scoring_rows"

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

SCHEMAS = {
    SUMMARY_TABLE: (
        "company_id bigint, customer_id bigint, earliest_tx_date timestamp_ntz, "
        f"latest_tx_date timestamp_ntz, order_count bigint, order_total {MONEY_TYPE}"
    ),
    WEEKLY_TABLE: (
        "company_id bigint, customer_id bigint, week_end_date date, order_count bigint, "
        f"order_total {MONEY_TYPE}, discount_total {MONEY_TYPE}, loyalty_earned bigint"
    ),
    FEED_TABLE: (
        "tx_id bigint, company_id bigint, customer_id bigint, tx_ts timestamp_ntz, "
        f"amount {MONEY_TYPE}, discount {MONEY_TYPE}, points bigint, received_at timestamp_ntz"
    ),
    REQUESTS_TABLE: "request_id bigint, received_at timestamp_ntz, body string",
    UPLOADS_TABLE: "upload_id bigint, uploaded_at timestamp_ntz, file_name string, content string",
    SCORING_ROWS_TABLE: (
        "row_id bigint, customer_id string, days_since_last_order double, avg_order_count_weekly double, "
        "avg_order_count_monthly double, avg_order_total_weekly double, avg_order_total_monthly double, "
        "note string"
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return FileSystem(spark, source).exists(f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table and cast its columns to the declared types.

    ``source`` is a directory containing ``<name>.parquet``, the output directory of a job that published the
    table, or a JDBC URL. An unreadable source or a missing column raises an error, so that an outage is
    never mistaken for an empty or all-null table.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    if source.startswith("jdbc:"):
        partition_column = (
            "customer_id" if name in (SUMMARY_TABLE, WEEKLY_TABLE) else schema.names[0]
        )
        return Database.from_session(spark, source).read(
            spark, name, SCHEMAS[name], partition_column
        )
    store = Store(spark, source)
    df = (
        store.read(name).select(*schema.names)
        if name in store
        else spark.read.parquet(table_path(source, name))
    )
    require_columns(df, schema.names)
    fields_to_cast = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in fields_to_cast}
    )
