"""Load the input datasets shared by several jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from churn_spark.domain import LIFETIME, WEEKLY, ModelFamily, InsufficientDataError
from churn_spark.functions.dates import latest_labelable_cutoff, window_start
from churn_spark.models.scoring import score
from churn_spark.models.storage import load_model
from churn_spark.operators import features
from churn_spark.sources.tables import SUMMARY_TABLE, WEEKLY_TABLE, read_table


def load_labelled_records(
    spark: SparkSession, source: str, family: ModelFamily, as_of: datetime
) -> DataFrame:
    """Load a model family's key, features and ``churned`` label, including records with missing features."""
    if family == LIFETIME:
        return features.lifetime_features(
            read_table(spark, source, SUMMARY_TABLE), as_of
        )
    return features.weekly_features(read_table(spark, source, WEEKLY_TABLE), as_of)


def load_complete_records(
    spark: SparkSession, source: str, family: ModelFamily, as_of: datetime
) -> DataFrame:
    """Load the labelled records that have no missing features."""
    return features.drop_incomplete(
        load_labelled_records(spark, source, family, as_of), family.features
    )


def load_scored_records(
    spark: SparkSession,
    source: str,
    family: ModelFamily,
    as_of: datetime,
    model_dir: str | None,
) -> DataFrame:
    """Load the complete records and score them with the family's live model."""
    return score(
        load_complete_records(spark, source, family, as_of),
        load_model(spark, model_dir or source, family),
    )


def load_records_with_outcome(
    spark: SparkSession, source: str, as_of: datetime
) -> DataFrame:
    """Load the most recent weekly features whose outcome, ``churned_later``, is already known."""
    return features.features_with_outcome(
        read_table(spark, source, WEEKLY_TABLE), latest_labelable_cutoff(as_of)
    )


def load_report_customers(
    spark: SparkSession, source: str, as_of: datetime
) -> DataFrame:
    """Load the weekly records that have no missing features.

    Raises ``InsufficientDataError`` if the trailing window is empty, which means the table is stale.
    """
    weekly_df = read_table(spark, source, WEEKLY_TABLE)
    if features.filter_trailing_weeks(weekly_df, as_of).isEmpty():
        raise InsufficientDataError(
            f"The weekly table has no row dated {window_start(as_of)} or later"
        )
    return features.drop_incomplete(
        features.weekly_features(weekly_df, as_of), WEEKLY.features
    )
