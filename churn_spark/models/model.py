"""Model bundle: a classifier with its ordered features and fitted scaler."""

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from churn_spark.domain import FeatureImportance
from churn_spark.models.trees import Trees

FOREST = "forest"
BOOSTED = "boosted"
LINEAR = "linear"


@dataclass(frozen=True)
class Scaler:
    """Standardise feature columns, resolved by name, using statistics from the training data."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self) -> list[Column]:
        """Return a ``(value - mean) / scale`` expression for each feature, in order."""
        statistics = zip(self.features, self.means, self.scales, strict=True)
        return [
            (col(name).cast("double") - lit(mean)) / lit(scale)
            for name, mean, scale in statistics
        ]


@dataclass(frozen=True)
class Model:
    """A trained classifier. ``kind`` determines how standardised features map to a churn probability.

    * ``forest``: the mean of the tree outputs.
    * ``boosted``: the sigmoid of the intercept plus the sum of the tree outputs.
    * ``linear``: the sigmoid of the intercept plus the dot product of coefficients and features.
    """

    name: str
    family: str
    kind: str
    scaler: Scaler
    trees: Trees | None = None
    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @cached_property
    def fingerprint(self) -> str:
        """SHA-256 hash of everything that affects predictions, used to distinguish models with the same name."""
        digest = hashlib.sha256(
            repr((self.kind, self.scaler, self.coefficients, self.intercept)).encode()
        )
        for column in self.trees.to_table().columns if self.trees else []:
            digest.update(column.to_numpy().tobytes())
        return digest.hexdigest()

    @cached_property
    def factors(self) -> list[FeatureImportance]:
        """Feature importances in descending order, with ties broken by feature order.

        Importance is the Gini decrease for tree models and the absolute coefficient for linear models.
        It is global to the model, so it is the same for every customer.
        """
        if self.kind == LINEAR:
            importances = [abs(coefficient) for coefficient in self.coefficients]
        else:
            importances = self.trees.importances(len(self.features)).tolist()
        return sorted(
            map(FeatureImportance, self.features, importances),
            key=lambda factor: -factor.importance,
        )

    @property
    def top_factors(self) -> list[FeatureImportance]:
        """The two most important features, used in reports and prompts."""
        return self.factors[:2]
