"""Storage and scoring for per-company random forests.

The number of companies grows with the data, so these models are kept in two distributed tables, separate from
the shared models: ``company_model_features`` (feature order and scaler per company) and ``company_forest_nodes``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from churn_spark.domain import PREDICTION, PROBABILITY, WEEKLY
from churn_spark.functions.numbers import all_finite
from churn_spark.models.leaves import LeafAggregator
from churn_spark.models.model import FOREST, Model, Scaler
from churn_spark.models.scoring import predict_label, score
from churn_spark.models.storage import collect_bounded, load_model
from churn_spark.models.trees import NODE_SCHEMA, Trees
from churn_spark.operators.joins import salted_left_join
from churn_spark.session import materialize, create_local_df
from churn_spark.sources.store import Commit, Store
from churn_spark.sources.tables import has_table, table_path

# Approximate limit on how many of a company's rows a task scores at once (about 5 MB).
MAX_ROWS_PER_TASK = 100_000

OWN, SHARED = "own", "shared"

_SCHEMAS = {
    "company_model_features": "company_id bigint, feature_no int, feature string, mean double, scale double",
    "company_forest_nodes": f"company_id bigint, {NODE_SCHEMA}",
}


class CompanyModels(NamedTuple):
    features: DataFrame
    nodes: DataFrame


def save_company_models(commit: Commit, nodes_df: DataFrame) -> CompanyModels:
    """Overwrite the per-company forests with ones trained on unscaled weekly features and return the saved tables."""
    features_table, nodes_table = _SCHEMAS
    nodes_df = commit.replace(nodes_table, nodes_df.hint("rebalance", "company_id"))
    feature_names = posexplode(lit(list(WEEKLY.features))).alias(
        "feature_no", "feature"
    )
    identity_scaling = {"mean": lit(0.0), "scale": lit(1.0)}
    features_df = (
        nodes_df.select("company_id")
        .distinct()
        .select("*", feature_names)
        .withColumns(identity_scaling)
    )
    return CompanyModels(commit.replace(features_table, features_df), nodes_df)


def read_company_models(spark: SparkSession, path: str) -> CompanyModels:
    """Read the latest committed per-company models, falling back to plain Parquet and then to empty tables."""
    store = Store(spark, path)

    def read_model_table(name: str, schema: str) -> DataFrame:
        if name in store:
            return store.read(name)
        if has_table(spark, path, name):
            return spark.read.schema(schema).parquet(table_path(path, name))
        return create_local_df(spark, [], schema)

    return CompanyModels(
        *(read_model_table(name, schema) for name, schema in _SCHEMAS.items())
    )


def load_company_model(spark: SparkSession, path: str, company_id: int) -> Model:
    """Load a company's weekly model, falling back to the shared model if it has none."""
    features_df, nodes_df = (
        df.filter(F.col("company_id") == company_id)
        for df in read_company_models(spark, path)
    )
    scaler_rows = (
        features_df.orderBy("feature_no").select("feature", "mean", "scale").collect()
    )
    if not scaler_rows:
        return load_model(spark, path, WEEKLY)
    scaler = Scaler(*zip(*scaler_rows, strict=True))
    trees = Trees.from_table(collect_bounded(nodes_df))
    return Model(
        f"{WEEKLY.name}_{FOREST}_company_{company_id}",
        WEEKLY.name,
        FOREST,
        scaler,
        trees,
    )


def _score_shard(customers: pa.Table, forest: pa.Table) -> pa.Table:
    trees = Trees.from_table(forest)
    flat_features = (
        customers["point"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    leaf_sums = LeafAggregator(trees, trees.outputs[np.newaxis])(
        flat_features.reshape(-1, len(WEEKLY.features))
    )[:, 0]
    return customers.append_column(PROBABILITY, pa.array(leaf_sums / trees.count))


def score_by_company(
    df: DataFrame,
    models: CompanyModels,
    shared_model: Model,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Score each row with its company's forest, falling back to ``shared_model``, and add ``model_scope``.

    ``df`` must be materialised. Each company is sharded by row count and its forest is replicated to every shard.
    """
    scaler = sort_array(
        collect_list(struct("feature_no", "feature", "mean", "scale"))
    ).alias("scaler")
    companies_df = materialize(
        df.groupBy("company_id")
        .agg(ceil(count("*") / max_rows_per_task).alias("n_shards"))
        .join(models.features.groupBy("company_id").agg(scaler), "company_id")
    )
    feature_map = create_map(
        *[
            col
            for name in WEEKLY.features
            for col in (lit(name), F.col(name).cast("double"))
        ]
    )
    scaled_features = transform(
        "scaler", lambda x: (feature_map[x["feature"]] - x["mean"]) / x["scale"]
    ).alias("point")
    shard = pmod(xxhash64("customer_id"), "n_shards").alias("shard")
    sharded_df = materialize(
        salted_left_join(df, companies_df, "company_id", "customer_id").select(
            *df.columns, scaled_features, shard
        )
    )
    forests_df = models.nodes.join(
        companies_df.drop("scaler"), "company_id"
    ).withColumn("shard", explode(sequence(lit(0).cast("long"), F.col("n_shards") - 1)))
    probability = when(all_finite(WEEKLY.features), F.col(PROBABILITY))
    company_scored_df = (
        sharded_df.filter(F.col("shard").isNotNull())
        .groupBy("company_id", "shard")
        .cogroup(forests_df.groupBy("company_id", "shard"))
        .applyInArrow(
            _score_shard, f"{sharded_df.schema.toDDL()}, {PROBABILITY} double"
        )
        .withColumns(
            {
                PROBABILITY: probability,
                PREDICTION: predict_label(probability),
                "model_scope": lit(OWN),
            }
        )
    )
    fallback_df = score(
        sharded_df.filter(F.col("shard").isNull()), shared_model
    ).withColumn("model_scope", lit(SHARED))
    return company_scored_df.unionByName(fallback_df).drop("point", "shard")
