"""Train class-balanced classifiers with MLlib and convert them to model bundles."""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, lit, rint, xxhash64

from churn_spark.domain import LABEL, SEED, ModelFamily, InsufficientDataError
from churn_spark.models.model import BOOSTED, FOREST, LINEAR, Model, Scaler
from churn_spark.models.storage import collect_bounded
from churn_spark.models.trees import Trees
from churn_spark.operators.sampling import (
    count_by_class,
    allocate_test_counts,
    stratified_sample,
)
from churn_spark.operators.scaling import balanced_class_weight, fit_scaler
from churn_spark.session import materialize, new_scratch_path

N_TREES = 200
# Maximum tree depth supported by MLlib. Trees stop growing much earlier, once their leaves are pure.
FULL_DEPTH = 30
# MLlib only splits at bin boundaries. Churn rules are hard thresholds, and the closer a boundary is to
# the threshold, the sooner the leaves are pure, so more bins give smaller and more accurate trees.
FINE_BINS = 1024
# Trees are trained on a stratified sample of at most this many rows to limit model size and training cost.
MAX_TRAIN_ROWS = 1_000_000

BOOSTING_ITERATIONS = 20
BOOSTING_DEPTH = 3
BOOSTING_STEP = 0.3
RIDGE_PENALTY = 0.01

# MLlib aggregates one histogram per active node from every partition, so keep the partition count low.
# Add more partitions only when they would otherwise exceed task memory.
_FEW_PARTITIONS = 8
_MIN_PARTITION_ROWS = 5000
_MAX_PARTITION_ROWS = 500_000
_WEIGHT_STEP = 2.0**-18
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. The defaults suit a label derived deterministically from the features."""

    max_depth: int = FULL_DEPTH
    max_bins: int = FINE_BINS
    # Caching node IDs (MLlib's cacheNodeIds) uses memory and only helps when most rows reach deep nodes.
    remember_nodes: bool = False


def forecast_forest_params(max_depth: int) -> ForestParams:
    """Return hyperparameters for a noisy label, where impure trees reach max depth and extra bins do not help."""
    return ForestParams(max_depth, max_bins=32, remember_nodes=max_depth > 6)


def require_both_classes(sizes: Mapping[int, int], at_least: int = 1) -> None:
    if min(sizes.values()) < at_least:
        raise InsufficientDataError(
            f"Each class needs at least {at_least} complete rows; found {sizes[0]} staying and {sizes[1]} churned"
        )


def features_per_split(n_features: int) -> int:
    """Return the square root of ``n_features`` rounded down, unlike MLlib's ``sqrt`` strategy, which rounds up."""
    return max(1, math.isqrt(n_features))


def repartition_deterministically(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort ``rows`` by row hash, so that partitioning and order depend only on the data.

    MLlib seeds its random number generators per partition, so reproducible training needs a fixed layout.
    """
    preferred_partitions = min(_FEW_PARTITIONS, round(n_rows / _MIN_PARTITION_ROWS))
    n_partitions = max(2, preferred_partitions, math.ceil(n_rows / _MAX_PARTITION_ROWS))
    row_hash = xxhash64(*rows.columns)
    return rows.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


def _round_statistic(statistic: float) -> float:
    """Round to 9 significant digits to remove floating-point noise caused by task completion order."""
    return float(f"{statistic:.9g}")


def bounded_sample(
    rows: DataFrame, label: str, sizes: Mapping[int, int], max_rows: int | None
) -> tuple[DataFrame, Mapping[int, int]]:
    """Return a seeded stratified sample of at most ``max_rows`` rows and its class counts."""
    n_rows = sum(sizes.values())
    if max_rows is None or n_rows <= max_rows:
        return rows, sizes
    if max_rows < 2:
        raise ValueError("max_train_rows must leave room for a row of each class")
    n_churned = min(
        max(allocate_test_counts(sizes, Fraction(max_rows, n_rows))[1], 1), max_rows - 1
    )
    sample_sizes = {0: max_rows - n_churned, 1: n_churned}
    return stratified_sample(rows, label, sample_sizes), sample_sizes


def _examples(
    train: DataFrame,
    family: ModelFamily,
    label: str,
    max_rows: int | None = None,
    sizes: Mapping[int, int] | None = None,
) -> tuple[DataFrame, Scaler]:
    """Return the MLlib training set, materialised because MLlib scans it repeatedly, and the fitted scaler.

    Class weights are rounded to multiples of a power of two so that their sums are exact in any order.
    This makes tie-breaking between equally good splits deterministic across runs.
    """
    sizes = sizes or count_by_class(train, label)
    require_both_classes(sizes)
    unrounded = fit_scaler(train, family.features)
    scaler = Scaler(
        unrounded.features,
        tuple(map(_round_statistic, unrounded.means)),
        tuple(map(_round_statistic, unrounded.scales)),
    )
    train, sizes = bounded_sample(train, label, sizes, max_rows)
    examples_df = repartition_deterministically(train, sum(sizes.values())).select(
        array_to_vector(array(*scaler.columns())).alias("features"),
        col(label).cast("double").alias("label", metadata=_TWO_CLASSES),
        (rint(balanced_class_weight(label, sizes) / _WEIGHT_STEP) * _WEIGHT_STEP).alias(
            "weight"
        ),
    )
    return materialize(examples_df), scaler


def _exported_trees(
    spark: SparkSession, ensemble: MLWritable, weight_0: Column, weight_1: Column
) -> Trees:
    """Save an MLlib ensemble and read back its nodes. Weight expressions may reference ``treeID`` and ``stats``."""
    scratch_path = new_scratch_path(spark, "ensemble")
    ensemble.write().save(scratch_path)
    saved_df = spark.read.parquet(f"{scratch_path}/data").select("treeID", "nodeData.*")
    nodes_df = saved_df.withColumnRenamed("impurityStats", "stats").select(
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        col("split.featureIndex").alias("feature_no"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        col("leftChild").alias("left_no"),
        col("rightChild").alias("right_no"),
        weight_0.alias("weight_0"),
        weight_1.alias("weight_1"),
    )
    # With very few rows, a tree's bootstrap sample can be empty. Exclude such trees from the ensemble.
    return Trees.from_table(
        collect_bounded(nodes_df.filter(col("weight_0") + col("weight_1") > 0))
    )


def fit_forest(
    train: DataFrame,
    family: ModelFamily,
    label: str = LABEL,
    shape: ForestParams = ForestParams(),
    max_train_rows: int = MAX_TRAIN_ROWS,
    sizes: Mapping[int, int] | None = None,
) -> Model:
    """Fit a random forest on at most ``max_train_rows`` complete rows, with the scaler fitted before sampling.

    Pass ``sizes`` to reuse precomputed class counts.
    """
    return _forest(
        *_examples(train, family, label, max_train_rows, sizes), family, shape
    )


def fit_forests(
    train: DataFrame,
    family: ModelFamily,
    label: str,
    param_grid: Iterable[ForestParams],
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> Iterator[Model]:
    """Lazily fit a forest per ``param_grid`` entry, like ``fit_forest``, sampling and standardising only once."""
    examples_df, scaler = _examples(train, family, label, max_train_rows)
    return (_forest(examples_df, scaler, family, params) for params in param_grid)


def _forest(
    examples_df: DataFrame, scaler: Scaler, family: ModelFamily, shape: ForestParams
) -> Model:
    forest = RandomForestClassifier(
        weightCol="weight",
        numTrees=N_TREES,
        maxDepth=shape.max_depth,
        maxBins=shape.max_bins,
        cacheNodeIds=shape.remember_nodes,
        featureSubsetStrategy=str(features_per_split(len(family.features))),
        seed=SEED,
    ).fit(examples_df)
    class_weights = col("stats")
    trees = _exported_trees(
        examples_df.sparkSession, forest, class_weights[0], class_weights[1]
    )
    return Model(f"{family.name}_{FOREST}", family.name, FOREST, scaler, trees)


def fit_boosted(
    train: DataFrame,
    family: ModelFamily,
    label: str = LABEL,
    max_train_rows: int = MAX_TRAIN_ROWS,
    sizes: Mapping[int, int] | None = None,
) -> Model:
    """Fit gradient-boosted trees and export them with the same node schema as a random forest.

    Each node's weight is split so that the fraction in ``weight_1`` equals its log-odds output, which
    may fall outside [0, 1]. The Gini decrease of these weights is proportional to the variance reduction,
    so scoring, feature importances and contributions can reuse the forest implementation.
    """
    examples_df, scaler = _examples(train, family, label, max_train_rows, sizes)
    ensemble = GBTClassifier(
        weightCol="weight",
        maxIter=BOOSTING_ITERATIONS,
        maxDepth=BOOSTING_DEPTH,
        stepSize=BOOSTING_STEP,
        maxBins=FINE_BINS,
        seed=SEED,
    ).fit(examples_df)
    weight = col("stats")[0]
    weighted_output = col("stats")[1]
    # MLlib's margin is half the log-odds.
    weighted_log_odds = (
        2 * get(lit(list(ensemble.treeWeights)), "treeID") * weighted_output
    )
    trees = _exported_trees(
        train.sparkSession, ensemble, weight - weighted_log_odds, weighted_log_odds
    )
    return Model(f"{family.name}_{BOOSTED}", family.name, BOOSTED, scaler, trees)


def fit_logistic_regression(
    train: DataFrame, family: ModelFamily, label: str = LABEL
) -> Model:
    """Fit an L2-regularised logistic regression, minimising mean weighted log loss + ``penalty / 2 * ||w||^2``."""
    examples_df, scaler = _examples(train, family, label)
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    ).fit(examples_df)
    coefficients = tuple(lr_model.coefficients.toArray().tolist())
    return Model(
        f"{family.name}_{LINEAR}",
        family.name,
        LINEAR,
        scaler,
        None,
        coefficients,
        lr_model.intercept,
    )
