"""Scheduled end-to-end pipeline: ingest a batch of orders, update both rollup tables and rescore all customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from churn_spark.domain import LIFETIME, PREDICTION, WEEKLY
from churn_spark.functions.dates import current_time
from churn_spark.models.scoring import score
from churn_spark.models.storage import ModelFolder
from churn_spark.operators import features
from churn_spark.operators.rollups import has_required_order_fields
from churn_spark.plans.at_risk import publish_report
from churn_spark.plans.rollups import SUMMARY_ROLLUP, WEEKLY_ROLLUP
from churn_spark.sources.store import Store, get_output_store
from churn_spark.sources.tables import (
    FEED_TABLE,
    MONEY_SUM_TYPE,
    SUMMARY_TABLE,
    WEEKLY_TABLE,
    read_table,
)
from churn_spark.sources.text_service import TextService

_NEW_ORDERS = "new_orders"
_RUN_COUNTS = "run_counts"


def _ingest_orders(store: Store, batch_df: DataFrame, as_of: datetime) -> None:
    with store.commit() as commit:
        order_ids_df = None
        for rollup in (WEEKLY_ROLLUP, SUMMARY_ROLLUP):
            if rollup.table in store:
                added_df = rollup.as_rows(
                    rollup.add(store, commit, batch_df).filter(
                        has_required_order_fields()
                    )
                )
            else:
                added_df, order_ids_df = rollup.start(
                    commit, batch_df, ids=order_ids_df
                )
        by_company = added_df.groupBy(lit(as_of.date()).alias("run_date"), "company_id")
        commit.append(
            _NEW_ORDERS, by_company.agg(F.sum("order_count").alias("new_orders"))
        )


def _count_by_company(
    new_orders_df: DataFrame,
    scored_df: DataFrame,
    weekly_df: DataFrame,
    report_df: DataFrame,
) -> DataFrame:
    total = F.sum("order_total").cast(MONEY_SUM_TYPE)
    n_rows = count("*")
    agg_specs = [
        (
            scored_df,
            {
                "n_customers": n_rows,
                "summary_total": total,
                "n_lifetime_flagged": F.sum(PREDICTION),
            },
        ),
        (weekly_df, {"n_weekly_rows": n_rows, "weekly_total": total}),
        (new_orders_df, {"new_orders": F.sum("new_orders")}),
        (report_df, {"n_weekly_flagged": n_rows}),
    ]
    counts_df, *other_dfs = (
        df.groupBy("company_id").agg(*[expr.alias(name) for name, expr in aggs.items()])
        for df, aggs in agg_specs
    )
    for other_df in other_dfs:
        counts_df = counts_df.join(other_df, "company_id", "left")
    flagged_cols = ["n_lifetime_flagged", "n_weekly_flagged"]
    return counts_df.fillna(0, ["new_orders", *flagged_cols]).select(
        "company_id",
        "new_orders",
        "n_customers",
        "n_weekly_rows",
        "summary_total",
        "weekly_total",
        *flagged_cols,
    )


def scheduled_refresh(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    service: TextService | None = None,
) -> DataFrame:
    """Run the full pipeline on a batch of orders and return the per-company counts for all runs so far.

    The batch is the feed in ``source`` and may overlap earlier batches. The first run builds the summary and
    weekly tables in ``output_dir``, and later runs merge in their new orders. All customers are then
    rescored with both models, and the at-risk report in ``<output_dir>/report`` is overwritten.
    Rerunning never double-counts an order, even after an interruption. A run dated before the latest
    completed run leaves the stored run counts and the report unchanged.
    """
    as_of = as_of or current_time()
    models = ModelFolder(spark, model_dir or source)
    store = get_output_store(spark, output_dir, "refresh")
    lifetime_model = models.live(LIFETIME)
    weekly_model = models.live(WEEKLY)
    run_date = as_of.date()
    _ingest_orders(store, read_table(spark, source, FEED_TABLE), as_of)
    if run_date.isoformat() >= store.notes.get("last_run_date", ""):
        weekly_df = store.read(WEEKLY_TABLE)
        report_df = publish_report(
            features.weekly_features(weekly_df, as_of), weekly_model, store, service
        )
        scored_df = score(
            features.with_lifetime_features(store.read(SUMMARY_TABLE), as_of),
            lifetime_model,
        )
        counts_df = _count_by_company(
            store.read(_NEW_ORDERS).filter(col("run_date") == run_date),
            scored_df,
            weekly_df,
            report_df,
        )
        with store.commit(last_run_date=run_date.isoformat()) as commit:
            commit.upsert(
                _RUN_COUNTS,
                counts_df.select(lit(run_date).alias("run_date"), "*"),
                ["run_date", "company_id"],
            )
    return store.read(_RUN_COUNTS)
