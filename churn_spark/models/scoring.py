"""Score batch or streaming DataFrames with a model. Scoring never shuffles or drops rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    exp,
    inline,
    lit,
    nanvl,
    when,
)

from churn_spark.domain import FLAG_THRESHOLD, PREDICTION, PROBABILITY
from churn_spark.functions.numbers import all_finite
from churn_spark.models.leaves import LeafAggregator
from churn_spark.models.model import BOOSTED, FOREST, LINEAR, Model, Scaler
from churn_spark.sources.tables import require_columns


def standardise_features(
    columns: Sequence[pa.Array], scaler: Scaler
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardised feature matrix for a batch and a mask of rows with null or non-finite values."""
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    with np.errstate(over="ignore"):
        return (values - scaler.means) / scaler.scales, ~np.isfinite(values).all(axis=1)


def _sum_leaf_values(model: Model, node_values: np.ndarray) -> Column:
    """Sum each array in ``node_values`` over the leaves that a row reaches. Incomplete rows yield null.

    A forest is too large for a SQL expression, so this is the only scoring step that runs outside the
    JVM. Only the feature columns are sent to the Python worker, as Arrow batches.
    """
    aggregator = LeafAggregator(model.trees, node_values)
    scaler = model.scaler

    def sum_over_leaves(*columns: pa.Array) -> pa.Array:
        feature_matrix, is_incomplete = standardise_features(columns, scaler)
        sums = aggregator(feature_matrix)
        offsets = np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, sums.ravel(), mask=pa.array(is_incomplete)
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    udf = arrow_udf(sum_over_leaves, "array<double>").asNondeterministic()
    return udf(*[col(name).cast("double") for name in model.features])


def _sigmoid(margin: Column) -> Column:
    return nanvl(1 / (1 + exp(-margin)), lit(None))


def probability(model: Model) -> Column:
    """Return the predicted churn probability, or null if any feature is null, NaN or infinite."""
    if model.kind == LINEAR:
        terms = zip(model.coefficients, model.scaler.columns(), strict=True)
        margin = model.intercept + sum(
            coefficient * value for coefficient, value in terms
        )
        return when(all_finite(model.features), _sigmoid(margin))
    if model.kind not in (FOREST, BOOSTED):
        raise ValueError(f"Model {model.name!r} is of unknown kind {model.kind!r}")
    leaf_sum = _sum_leaf_values(model, model.trees.outputs[np.newaxis])[0]
    return (
        leaf_sum / model.trees.count
        if model.kind == FOREST
        else _sigmoid(model.intercept + leaf_sum)
    )


def is_flagged(churn_probability: Column) -> Column:
    return churn_probability > FLAG_THRESHOLD


def predict_label(churn_probability: Column) -> Column:
    """Return 1 if the probability exceeds ``FLAG_THRESHOLD``, 0 if it does not, and null if it is null."""
    return is_flagged(churn_probability).cast("int")


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add or replace ``churn_probability`` and ``churn_prediction``. Raise if a feature column is missing."""
    require_columns(df, model.features)
    return df.withColumn(PROBABILITY, probability(model)).withColumn(
        PREDICTION, predict_label(col(PROBABILITY))
    )


def score_with_models(
    df: DataFrame, models: Sequence[Model], keep: Sequence[str]
) -> DataFrame:
    """Score all models in one pass, returning the ``keep`` columns and probability per row and ``model_name``."""
    model_names = (
        lit([model.name for model in models]).cast("array<string>").alias("model_name")
    )
    scored_df = df.select(
        *keep, array(*map(probability, models)).cast("array<double>").alias(PROBABILITY)
    )
    return scored_df.select(*keep, inline(arrays_zip(model_names, PROBABILITY)))


def feature_contributions(model: Model) -> Column:
    """Return each feature's contribution to the row's prediction, as an array in feature order.

    For tree models, the change in output at each split on the decision path is attributed to the split
    feature. Contributions are in probability units for a forest and in log-odds for other model kinds.
    """
    if model.kind == LINEAR:
        terms = zip(model.coefficients, model.scaler.columns(), strict=True)
        return when(
            all_finite(model.features),
            array(*[weight * value for weight, value in terms]),
        )
    divisor = model.trees.count if model.kind == FOREST else 1
    return _sum_leaf_values(
        model, model.trees.path_credits(len(model.features)) / divisor
    )
