"""A framework-agnostic classifier interface for jobs that only need predictions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from churn_spark.domain import PREDICTION
from churn_spark.models.model import Model
from churn_spark.models.scoring import predict_label, probability


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier whose ``predict`` adds ``churn_prediction`` to rows with no missing features.

    ``importances`` holds the model's native feature importances, if it has any.
    """

    features: tuple[str, ...]
    predict: Callable[[DataFrame], DataFrame]
    importances: Sequence[float] | None = None


def build_averaging_ensemble(
    models: Sequence[Model], features: tuple[str, ...]
) -> Classifier:
    """Build a soft-voting classifier that predicts from the mean of the models' probabilities."""
    if not models:
        raise LookupError("There is no model to average")
    return Classifier(
        features,
        lambda rows: rows.withColumn(
            PREDICTION, predict_label(sum(map(probability, models)) / len(models))
        ),
    )


def _predict_with_mllib(
    rows: DataFrame, model: Transformer, features: Sequence[str]
) -> DataFrame:
    """Add MLlib predictions, passing raw columns to a pipeline and a feature vector to a standalone model."""
    input_df = rows
    if model.hasParam("featuresCol"):
        feature_vector = array_to_vector(array(*features).cast("array<double>"))
        input_df = rows.withColumn(model.getOrDefault("featuresCol"), feature_vector)
    prediction = col(
        model.getOrDefault("predictionCol")
        if model.hasParam("predictionCol")
        else "prediction"
    )
    return model.transform(input_df).select(
        *rows.drop(PREDICTION).columns, prediction.cast("int").alias(PREDICTION)
    )


def _predict_with_udf(
    rows: DataFrame, model: object, features: Sequence[str]
) -> DataFrame:
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(
            np.asarray(model.predict(np.column_stack(columns))).astype(np.int32)
        )

    return rows.withColumn(
        PREDICTION,
        arrow_udf(predict, "int")(*[col(name).cast("double") for name in features]),
    )


def _get_native_importances(model: object) -> list[float] | None:
    """Return an MLlib or scikit-learn model's feature importances, falling back to its absolute coefficients."""
    for attr_name in (
        "featureImportances",
        "feature_importances_",
        "coefficients",
        "coef_",
    ):
        if (values := getattr(model, attr_name, None)) is not None:
            return (
                np.abs(values.toArray() if hasattr(values, "toArray") else values)
                .ravel()
                .tolist()
            )
    return None


def as_classifier(model: object, features: tuple[str, ...]) -> Classifier:
    """Adapt a ``Model`` bundle, a fitted MLlib model or pipeline, or any picklable object with ``predict(matrix)``.

    A bundle uses its own scaler and feature order. Other models receive the raw ``features`` in the given order.
    """
    if isinstance(model, Classifier):
        return model
    if isinstance(model, Model):
        importance_by_feature = {
            factor.feature: factor.importance for factor in model.factors
        }
        predict = build_averaging_ensemble([model], model.features).predict
        return Classifier(
            model.features,
            predict,
            [importance_by_feature[name] for name in model.features],
        )
    predict = (
        _predict_with_mllib if isinstance(model, Transformer) else _predict_with_udf
    )
    return Classifier(
        features,
        partial(predict, model=model, features=features),
        _get_native_importances(model),
    )
