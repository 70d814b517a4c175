"""Column expressions for display names and human-readable name lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    try_element_at,
    when,
)

from churn_spark.domain import FEATURE_DISPLAY_NAMES

NOT_AVAILABLE = "N/A"


def caption(
    feature: Column, display_names: Mapping[str, str] = FEATURE_DISPLAY_NAMES
) -> Column:
    """Look up a feature's display name, falling back to the feature name."""
    lookup = create_map(
        *[lit(text) for entry in display_names.items() for text in entry]
    )
    return coalesce(try_element_at(lookup, feature), feature)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in mapping order, or an empty string if none is."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
