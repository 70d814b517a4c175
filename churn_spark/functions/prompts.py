"""Prompt templates for generating retention advice."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, transform, when

from churn_spark.domain import FEATURE_DISPLAY_NAMES, LIFETIME, FeatureImportance
from churn_spark.functions.numbers import is_finite, format_plain_number
from churn_spark.functions.text import NOT_AVAILABLE

CUSTOMER_SYSTEM_PROMPT = "You advise an online shop on keeping one customer. Suggest steps its staff can take."
COHORT_SYSTEM_PROMPT = "You advise an online shop on its retention strategy. Suggest programmes it can start."

_CUSTOMER_PROMPT_INTRO = "Our churn model flags this customer. It leans most on:"
_CUSTOMER_REQUEST = (
    "Suggest 3-4 short, concrete retention actions that address these factors: immediate ones "
    "(within 24-48 hours), medium-term ones (within 1-2 weeks) and long-term ones."
)
_COHORT_PROMPT_INTRO = "Across our customers, churn risk depends most on:"
_COHORT_REQUEST = (
    "Suggest 3-4 strategies that address these factors, covering customer engagement, "
    "retention campaigns, the product or service, and the customer experience."
)
_MONEY_FEATURES = ("avg_order_total_weekly", "avg_order_total_monthly")


def _format_feature_line(feature: str, available_features: Collection[str]) -> Column:
    value = col(feature) if feature in available_features else lit(None)
    formatted_value = concat(
        lit("$" if feature in _MONEY_FEATURES else ""), format_plain_number(value)
    )
    return concat(
        lit(f"{FEATURE_DISPLAY_NAMES[feature]}: "),
        when(is_finite(value), formatted_value).otherwise(NOT_AVAILABLE),
    )


def build_customer_prompt(
    importances: Sequence[FeatureImportance],
    available_features: Collection[str] = LIFETIME.features,
) -> Column:
    """Build a per-customer prompt from the feature importances, the customer's feature values and the request.

    ``available_features`` lists the feature columns in the DataFrame. If empty, feature values are omitted.
    """
    bullets = [
        f"- {entry.caption} (Impact: {entry.importance:.3f})" for entry in importances
    ]
    paragraphs = [lit("\n".join([_CUSTOMER_PROMPT_INTRO, *bullets]))]
    if available_features:
        feature_lines = [
            _format_feature_line(feature, available_features)
            for feature in LIFETIME.features
        ]
        paragraphs.append(
            concat_ws("\n", lit("The customer's own figures:"), *feature_lines)
        )
    return concat_ws("\n\n", *paragraphs, lit(_CUSTOMER_REQUEST))


def build_cohort_prompt(features: Column) -> Column:
    """Build a cohort-level prompt from an array column of feature names."""
    bullets = transform(features, lambda feature: concat(lit("- "), feature))
    return concat_ws(
        "\n", lit(_COHORT_PROMPT_INTRO), bullets, lit(""), lit(_COHORT_REQUEST)
    )
