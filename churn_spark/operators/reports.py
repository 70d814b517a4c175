"""Churn risk reports for retention teams, built from scored customers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from churn_spark.domain import (
    CUSTOMER_KEY,
    PREDICTION,
    PROBABILITY,
    WEEKLY,
    FeatureImportance,
)
from churn_spark.functions.dates import WEEK, window_start
from churn_spark.functions.numbers import round_score
from churn_spark.functions.prompts import build_cohort_prompt
from churn_spark.functions.text import NOT_AVAILABLE
from churn_spark.models.model import Model
from churn_spark.models.scoring import is_flagged, probability
from churn_spark.operators.features import (
    aggregate_trailing_window,
    filter_trailing_weeks,
    window_sum_exprs,
    with_lifetime_features,
)
from churn_spark.operators.rollups import (
    SUMMARY_FIGURES,
    current_summary,
    summarise_orders,
    summary_totals,
)
from churn_spark.sources.tables import MONEY_SUM_TYPE

DEFAULT_SHORTLIST_SIZE = 25


def filter_at_risk(scored: DataFrame) -> DataFrame:
    """Return the rows predicted to churn, with their unscaled feature values."""
    return scored.filter(col(PREDICTION) == 1)


def with_top_factors(df: DataFrame, factors: Sequence[FeatureImportance]) -> DataFrame:
    """Add the factor captions as literal columns ``top_factor_1``, ``top_factor_2`` and so on."""
    return df.withColumns(
        {
            f"top_factor_{rank}": lit(factor.caption)
            for rank, factor in enumerate(factors, 1)
        }
    )


def factor_columns(factors: Sequence[FeatureImportance]) -> list[Column]:
    """Return literal ``top_factor_<n>`` and ``importance_<n>`` columns for each factor."""
    return [
        lit(value).alias(f"{prefix}_{rank}")
        for rank, factor in enumerate(factors, 1)
        for prefix, value in (
            ("top_factor", factor.caption),
            ("importance", factor.importance),
        )
    ]


def select_report_columns(report: DataFrame, keep_company: bool = False) -> DataFrame:
    """Select the published report columns. Customer ids may not be unique without ``company_id``."""
    key = CUSTOMER_KEY if keep_company else ["customer_id"]
    return report.select(*key, *WEEKLY.features, "top_factor_1", "top_factor_2")


def build_report_summary(
    report: DataFrame, factors: Sequence[FeatureImportance]
) -> DataFrame:
    """Return one row with the report's customer count, top factors (if non-empty) and recommendation prompt."""
    count = F.count("*")
    captions = [
        when(count > 0, factor.caption)
        .otherwise(NOT_AVAILABLE)
        .alias(f"top_factor_{rank}")
        for rank, factor in enumerate(factors, 1)
    ]
    prompt = build_cohort_prompt(lit([factor.feature for factor in factors]))
    return report.agg(count.alias("churn_count"), *captions, prompt.alias("prompt"))


def response_columns(factors: Sequence[FeatureImportance]) -> list[Column]:
    """Return the columns of a scoring response."""
    factor_structs = [
        struct(
            lit(factor.caption).alias("feature"),
            lit(factor.importance).alias("importance"),
        )
        for factor in factors
    ]
    return [
        col(PREDICTION),
        array(*factor_structs).alias("top_contributing_factors"),
        col("recommendations"),
    ]


def revenue_at_risk(scored: DataFrame) -> DataFrame:
    """Aggregate at-risk customer counts, trailing-window spend and expected loss per company."""
    spend = col("last12weeks_order_total")
    flagged = col(PREDICTION) == 1
    return scored.groupBy("company_id").agg(
        F.count("*").alias("n_customers"),
        count_if(col(PREDICTION).isNull()).alias("n_unscored"),
        count_if(flagged).alias("n_at_risk"),
        coalesce(F.sum(spend), lit(0)).cast(MONEY_SUM_TYPE).alias("total_spend"),
        coalesce(F.sum(when(flagged, spend)), lit(0))
        .cast(MONEY_SUM_TYPE)
        .alias("spend_at_risk"),
        coalesce(F.sum(col(PROBABILITY) * spend), lit(0.0)).alias("expected_loss"),
    )


def top_customers_by_expected_loss(
    scored: DataFrame, top_n: int = DEFAULT_SHORTLIST_SIZE
) -> DataFrame:
    """Return the ``top_n`` at-risk customers per company, ranked by expected loss.

    Spark also applies the rank limit before the shuffle, so each upstream task sends at most ``top_n``
    rows per company, regardless of company size.
    """
    candidates = (
        filter_at_risk(scored)
        .withColumn(PROBABILITY, round_score(col(PROBABILITY)))
        .withColumn("expected_loss", col(PROBABILITY) * col("last12weeks_order_total"))
    )
    rank = row_number().over(
        Window.partitionBy("company_id").orderBy(desc("expected_loss"), "customer_id")
    )
    return candidates.select(
        *CUSTOMER_KEY,
        rank.alias("offer_rank"),
        PROBABILITY,
        "last12weeks_order_total",
        "expected_loss",
    ).filter(col("offer_rank") <= top_n)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same name."""
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    )


def diff_at_risk_customers(
    weekly: DataFrame, model: Model, as_of: datetime
) -> DataFrame:
    """Return customers whose at-risk status changed between one week before ``as_of`` and ``as_of``.

    Both trailing windows are summed in a single aggregation, which needs one shuffle and no join.
    """
    week_date = col("week_end_date")
    previous_as_of = as_of - WEEK
    window_filters = {
        "previous": week_date <= previous_as_of.date(),
        "current": week_date >= window_start(as_of),
    }
    customers = (
        filter_trailing_weeks(weekly, previous_as_of)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *[
                when(bool_or(in_window), struct(*window_sum_exprs(in_window))).alias(
                    name
                )
                for name, in_window in window_filters.items()
            ]
        )
    )
    for name in window_filters:
        customers = _flatten_struct(customers, name).withColumn(
            f"{name}_probability", probability(model)
        )

    def risk_state(name: str) -> Column:
        flagged = is_flagged(col(f"{name}_probability"))
        state = (
            when(col(name).isNull(), "absent")
            .when(flagged, "at_risk")
            .when(~flagged, "safe")
        )
        return state.otherwise("unscored")

    was_at_risk, is_at_risk = (risk_state(name) == "at_risk" for name in window_filters)
    return customers.filter(was_at_risk != is_at_risk).select(
        *CUSTOMER_KEY,
        when(is_at_risk, "entered").otherwise("left").alias("movement"),
        *[risk_state(name).alias(f"{name}_state") for name in window_filters],
        *[f"{name}_probability" for name in window_filters],
    )


def compute_customer_risk(
    summary: DataFrame,
    weekly: DataFrame,
    lifetime_model: Model,
    weekly_model: Model,
    as_of: datetime,
) -> DataFrame:
    """Return one row per customer with both models' churn probabilities and which models flagged the customer."""
    lifetime_scores = with_lifetime_features(current_summary(summary), as_of).select(
        *CUSTOMER_KEY, probability(lifetime_model).alias("lifetime_probability")
    )
    weekly_scores = aggregate_trailing_window(weekly, as_of).select(
        *CUSTOMER_KEY, probability(weekly_model).alias("weekly_probability")
    )
    lifetime_flag = is_flagged(col("lifetime_probability"))
    weekly_flag = is_flagged(col("weekly_probability"))
    flagged_by = (
        when(lifetime_flag & weekly_flag, "both")
        .when(lifetime_flag, "lifetime")
        .when(weekly_flag, "weekly")
        .when(lifetime_flag.isNull() & weekly_flag.isNull(), "unscored")
        .otherwise("neither")
    )
    return lifetime_scores.join(weekly_scores, CUSTOMER_KEY, "full").withColumn(
        "flagged_by", flagged_by
    )


def rescore_customers_with_orders(
    summary: DataFrame, orders: DataFrame, model: Model, as_of: datetime
) -> DataFrame:
    """Score the customers in ``orders`` with the lifetime model, before and after applying those orders."""
    is_stored = col("is_stored")
    combined = (
        current_summary(summary)
        .withColumn("is_stored", lit(True))
        .unionByName(summarise_orders(orders).withColumn("is_stored", lit(False)))
    )
    customers = (
        combined.groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum(when(~is_stored, col("order_count"))).alias("new_orders"),
            struct(
                *[
                    F.max(when(is_stored, col(name))).alias(name)
                    for name in SUMMARY_FIGURES
                ]
            ).alias("old"),
            struct(*summary_totals()).alias("new"),
        )
        .filter(col("new_orders").isNotNull())
    )
    for name in ("old", "new"):
        features = with_lifetime_features(_flatten_struct(customers, name), as_of)
        customers = features.withColumn(f"{name}_probability", probability(model))
    return customers.select(
        *CUSTOMER_KEY, "new_orders", "old_probability", "new_probability"
    )
