"""Jobs that build feature tables, backfill feature history and prepare training data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from churn_spark.domain import (
    CUSTOMER_KEY,
    HISTORY_START,
    LABEL,
    LIFETIME,
    MEASURES,
    WEEKLY,
    ModelFamily,
)
from churn_spark.functions.dates import (
    current_time,
    sunday_on_or_after,
    sunday_on_or_before,
)
from churn_spark.operators import history, sketches
from churn_spark.operators.features import count_labels
from churn_spark.operators.rollups import clean_orders
from churn_spark.operators.sampling import count_by_class, stratified_split
from churn_spark.operators.scaling import (
    balanced_class_weight,
    fit_scaler,
    compute_scaler_statistics,
)
from churn_spark.plans.inputs import load_complete_records, load_labelled_records
from churn_spark.session import materialize
from churn_spark.sources.store import get_output_store
from churn_spark.sources.tables import FEED_TABLE, WEEKLY_TABLE, read_table


def lifetime_features(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the lifetime model's input per summary row: recency, four order rates and the churn label."""
    as_of = as_of or current_time()
    return load_labelled_records(spark, source, LIFETIME, as_of)


def weekly_features(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the weekly model's input per customer, sorted by key: four twelve-week sums and the churn label."""
    as_of = as_of or current_time()
    return load_labelled_records(spark, source, WEEKLY, as_of).orderBy(*CUSTOMER_KEY)


def churn_rate(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute each company's churn rate and count of complete rows under both rules, with the overall rate."""
    as_of = as_of or current_time()

    def count_labels_by_company(family: ModelFamily) -> DataFrame:
        counts_df = count_labels(
            load_labelled_records(spark, source, family, as_of),
            family.features,
            LABEL,
            ["company_id"],
        )
        return counts_df.select(lit(family.name).alias("family"), "*").drop(
            "n_complete_churned"
        )

    company_counts_df = materialize(
        count_labels_by_company(LIFETIME).unionByName(count_labels_by_company(WEEKLY))
    )
    overall_rates_df = company_counts_df.groupBy("family").agg(
        (F.sum("n_churned") / F.sum("n_rows")).alias("overall_churn_rate")
    )
    return company_counts_df.join(broadcast(overall_rates_df), "family")


def scaler_fit(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute the mean and scale of all nine features over the complete records."""
    as_of = as_of or current_time()

    def compute_family_stats(family: ModelFamily) -> DataFrame:
        stats_df = compute_scaler_statistics(
            load_complete_records(spark, source, family, as_of), family.features
        )
        return stats_df.select(
            "feature", lit(family.name).alias("family"), "n_rows", "mean", "scale"
        )

    return compute_family_stats(LIFETIME).unionByName(compute_family_stats(WEEKLY))


def training_set(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Prepare the weekly records for any classifier: stratified 80/20 split, standardisation and class weights.

    The scaler and weights are fitted on the training rows only; test rows have a null weight.
    """
    as_of = as_of or current_time()
    split_df = stratified_split(
        load_complete_records(spark, source, WEEKLY, as_of), LABEL, CUSTOMER_KEY
    )
    is_training = ~col("is_test")
    scaled_cols = zip(
        MEASURES,
        fit_scaler(split_df.filter(is_training), WEEKLY.features).columns(),
        strict=True,
    )
    weight = balanced_class_weight(
        LABEL, count_by_class(split_df.filter(is_training), LABEL)
    )
    return split_df.select(
        *CUSTOMER_KEY,
        LABEL,
        "is_test",
        *[value.alias(f"z_{measure}") for measure, value in scaled_cols],
        when(is_training, weight).alias("weight"),
    )


def weekly_feature_history(
    spark: SparkSession,
    source: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the weekly features and label for every Sunday from ``since`` to ``as_of``.

    Each snapshot is point-in-time correct, with no leakage from later weeks. The table is partitioned by
    ``as_of_date`` and a run overwrites only the partitions in its date range, so each snapshot can be read
    or recomputed independently. Returns the full history.
    """
    as_of = as_of or current_time()
    start_date = sunday_on_or_after(since)
    end_date = sunday_on_or_before(as_of.date())
    snapshots_df = history.weekly_feature_history(
        read_table(spark, source, WEEKLY_TABLE), start_date, end_date
    )
    store = get_output_store(spark, output_dir, "weekly-history")
    with store.commit() as commit:
        commit.replace_where(
            "history",
            snapshots_df,
            f"as_of_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'",
            "as_of_date",
        )
    return store.read("history")


def lifetime_feature_history(
    spark: SparkSession,
    source: str,
    *,
    since: date = HISTORY_START,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute the lifetime features and label at each month start after ``since``, from orders received by then."""
    as_of = as_of or current_time()
    start_date = (since.replace(day=1) + timedelta(days=31)).replace(day=1)
    orders_df = clean_orders(read_table(spark, source, FEED_TABLE))
    return history.lifetime_feature_history(
        orders_df, start_date, as_of.date().replace(day=1)
    )


def approx_feature_quantiles(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute approximate weekly feature percentiles per company, to check that the churn thresholds suit it."""
    as_of = as_of or current_time()
    return sketches.approx_feature_percentiles(
        load_labelled_records(spark, source, WEEKLY, as_of), WEEKLY.features
    )
