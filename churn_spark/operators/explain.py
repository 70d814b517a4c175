"""Global and per-customer feature importance for churn models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    first,
    get,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from churn_spark.domain import PREDICTION, PROBABILITY, SEED, FeatureImportance
from churn_spark.functions.text import caption
from churn_spark.models.classifiers import Classifier, as_classifier
from churn_spark.models.model import LINEAR, Model
from churn_spark.models.scoring import feature_contributions, score
from churn_spark.models.storage import ModelTables
from churn_spark.models.trees import LEAF
from churn_spark.operators.features import drop_incomplete, select_features
from churn_spark.session import materialize, create_local_df

N_TOP_FACTORS = 2
_SHUFFLE_RING_SIZE = 4096


def _impurity_importances(nodes: DataFrame) -> DataFrame:
    """Compute the Gini importance per model and ``feature_no``, normalized per tree and averaged over trees."""
    tree_key = ["model_name", "tree_no"]
    weight_0 = F.col("weight_0")
    weight_1 = F.col("weight_1")
    impurities = nodes.withColumn(
        "impurity", 2 * weight_0 * weight_1 / (weight_0 + weight_1)
    )

    def select_child_impurity(side: str) -> DataFrame:
        return impurities.select(
            *tree_key,
            F.col("node_no").alias(f"{side}_no"),
            F.col("impurity").alias(side),
        )

    gains = (
        impurities.filter(F.col("feature_no") != LEAF)
        .join(select_child_impurity("left"), [*tree_key, "left_no"])
        .join(select_child_impurity("right"), [*tree_key, "right_no"])
        .groupBy(*tree_key, "feature_no")
        .agg(F.sum(F.col("impurity") - F.col("left") - F.col("right")).alias("gain"))
    )
    shares = (
        gains.repartition("model_name")
        .withColumn("tree_gain", F.sum("gain").over(Window.partitionBy(*tree_key)))
        .filter(F.col("tree_gain") > 0)
        .groupBy("model_name", "feature_no")
        .agg(F.sum(F.col("gain") / F.col("tree_gain")).alias("share"))
    )
    # Shares sum to 1 within each tree, so the total per model equals its tree count.
    n_trees = F.round(F.sum("share").over(Window.partitionBy("model_name")))
    return shares.select(
        "model_name", "feature_no", (F.col("share") / n_trees).alias("gini_share")
    )


def with_impact_pct(
    ranked: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``impact_pct``, each top factor's percentage of the total over its group's top factors.

    Factors that lower the risk count as zero. The percentage is null if no factor raises the risk.
    """
    top_value = when(
        F.col("factor_rank") <= N_TOP_FACTORS, greatest(F.col(value_col), lit(0.0))
    )
    top_total = F.sum(top_value).over(Window.partitionBy(*group_cols))
    return ranked.withColumn("impact_pct", 100 * try_divide(top_value, top_total))


def rank_model_features(tables: ModelTables) -> DataFrame:
    """Rank each model's features by importance, using the model tables directly to scale to any number of models."""
    importance = when(F.col("kind") == LINEAR, F.abs("coefficient")).otherwise(
        coalesce("gini_share", lit(0.0))
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        desc("importance"), "feature_no"
    )
    ranked = (
        tables.features.join(tables.bundles, "model_name")
        .join(_impurity_importances(tables.nodes), ["model_name", "feature_no"], "left")
        .withColumn("importance", importance)
        .select(
            "model_name",
            "feature",
            caption(F.col("feature")).alias("caption"),
            "importance",
            row_number().over(rank_window).alias("factor_rank"),
        )
    )
    return with_impact_pct(ranked, "importance", ["model_name"])


def _sort_contributions_desc(
    features: Sequence[str], contributions: Sequence[Column]
) -> Column:
    """Build an array of ``feature``/``contribution`` structs, largest first, with ties broken by feature order."""
    entries = [
        struct(
            -value,
            lit(feature_no),
            lit(feature).alias("feature"),
            value.alias("contribution"),
        )
        for feature_no, (feature, value) in enumerate(
            zip(features, contributions, strict=True)
        )
    ]
    return sort_array(array(*entries))


def _with_contributions(df: DataFrame, model: Model) -> tuple[DataFrame, list[Column]]:
    explained = drop_incomplete(df, model.features).withColumn(
        "_credits", feature_contributions(model)
    )
    return explained, [
        F.col("_credits")[feature_no] for feature_no in range(len(model.features))
    ]


def compute_feature_contributions(df: DataFrame, model: Model) -> DataFrame:
    """Explode each complete row into one row per ``feature``, with its ``contribution`` and ``factor_rank``."""
    explained, contributions = _with_contributions(df, model)
    ranked = explained.select(
        *df.columns, posexplode(_sort_contributions_desc(model.features, contributions))
    )
    return ranked.select(
        *df.columns,
        "col.feature",
        "col.contribution",
        (F.col("pos") + 1).alias("factor_rank"),
    )


def top_features_by_group(df: DataFrame, model: Model, group_col: str) -> DataFrame:
    """Return each group's count of complete rows (``n_rows``) and its top two ``features`` by total contribution."""
    explained, contributions = _with_contributions(df, model)
    ranked_features = _sort_contributions_desc(
        model.features, [F.sum(col) for col in contributions]
    )["feature"]
    return explained.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        F.slice(ranked_features, 1, N_TOP_FACTORS).alias("features"),
    )


def _with_one_feature_replaced(
    df: DataFrame, model: Model | Classifier, feature_no: Column, value: Column
) -> DataFrame:
    return df.withColumns(
        {
            name: when(feature_no == i, value).otherwise(F.col(name))
            for i, name in enumerate(model.features)
        }
    )


def permutation_importance(
    df: DataFrame,
    model: Model | Classifier,
    key_cols: Sequence[str],
    n_repeats: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Compute, per feature, the mean fraction of the model's predictions that change when it is permuted.

    To avoid a global sort, each repeat hashes the rows into buckets of a few thousand, orders each bucket by
    hash and shifts its values cyclically by one row. This permutes the whole column, with every other row
    equally likely to supply the new value. Rows whose value is unchanged are not rescored.
    """
    model = as_classifier(model, model.features)
    inputs = select_features(
        drop_incomplete(df, model.features), model.features, keep=key_cols
    )
    baseline = materialize(
        model.predict(inputs).select(
            *inputs.columns, F.col(PREDICTION).alias("baseline")
        )
    )
    n_rows = baseline.count()
    n_buckets = max(1, math.ceil(n_rows / _SHUFFLE_RING_SIZE))
    bucketed = (
        baseline.withColumn("repeat", explode(lit(list(range(n_repeats)))))
        .withColumn("draw", xxhash64(lit(seed), "repeat", *key_cols))
        .withColumn("ring", pmod("draw", lit(n_buckets)))
    )
    window = Window.partitionBy("repeat", "ring").orderBy("draw")
    feature_array = array(*model.features)
    permuted = (
        bucketed.withColumn(
            "donor",
            coalesce(
                lead(feature_array).over(window), first(feature_array).over(window)
            ),
        )
        .select(
            *model.features,
            "baseline",
            posexplode("donor").alias("feature_no", "value"),
        )
        .filter(F.col("value") != get(feature_array, "feature_no"))
    )
    change_counts = (
        model.predict(
            _with_one_feature_replaced(
                permuted, model, F.col("feature_no"), F.col("value")
            )
        )
        .groupBy("feature_no")
        .agg(count_if(F.col(PREDICTION) != F.col("baseline")).alias("n_changed"))
    )
    feature_names = create_local_df(
        df.sparkSession, enumerate(model.features), "feature_no int, feature string"
    )
    return feature_names.join(change_counts, "feature_no", "left").select(
        "feature",
        lit(n_rows).cast("long").alias("n_customers"),
        (coalesce("n_changed", lit(0)) / max(n_rows * n_repeats, 1)).alias(
            "importance"
        ),
    )


def rank_feature_importances(
    df: DataFrame, classifier: Classifier, key_cols: Sequence[str]
) -> list[FeatureImportance]:
    """Rank features by built-in importance, falling back to permutation importance. Ties keep feature order."""
    importances = classifier.importances
    if importances is None:
        by_feature = dict(
            permutation_importance(df, classifier, key_cols)
            .select("feature", "importance")
            .collect()
        )
        importances = [by_feature[name] for name in classifier.features]
    factors = [
        FeatureImportance(name, float(value))
        for name, value in zip(classifier.features, importances, strict=True)
    ]
    return sorted(factors, key=lambda factor: -factor.importance)


def partial_dependence(
    df: DataFrame, model: Model, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Aggregate predictions per feature and ``grid_value``, with the feature set to that value in all complete rows."""
    grid_points = [
        (name, model.features.index(name), float(value))
        for name in grid
        for value in grid[name]
    ]
    grid_structs = [
        struct(lit(i).alias("feature_no"), lit(value).alias("grid_value"))
        for _, i, value in grid_points
    ]
    exploded = drop_incomplete(df, model.features).select(
        *model.features, inline(array(*grid_structs))
    )
    prediction_stats = (
        score(
            _with_one_feature_replaced(
                exploded, model, F.col("feature_no"), F.col("grid_value")
            ),
            model,
        )
        .groupBy("feature_no", "grid_value")
        .agg(
            count("*").alias("n_rows"),
            avg(PROBABILITY).alias("mean_probability"),
            F.sum(PREDICTION).alias("n_flagged"),
        )
    )
    grid_df = create_local_df(
        df.sparkSession,
        grid_points,
        "feature string, feature_no int, grid_value double",
    )
    return (
        grid_df.join(prediction_stats, ["feature_no", "grid_value"], "left")
        .fillna(0, ["n_rows", "n_flagged"])
        .select("feature", "grid_value", "n_rows", "mean_probability", "n_flagged")
    )
