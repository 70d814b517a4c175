"""Save and load model bundles.

A bundle is stored in three small tables: ``model_bundles`` (one row per model), ``model_features`` (ordered
features with scaler statistics and coefficients) and ``forest_nodes`` (tree nodes). Externally and locally
trained models share this format, which can be queried with SQL and avoids pickling.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churn_spark.domain import ModelFamily
from churn_spark.models.model import LINEAR, Model, Scaler
from churn_spark.models.trees import NODE_SCHEMA, Trees
from churn_spark.session import run_in_parallel, create_local_df
from churn_spark.sources.store import Commit, Store
from churn_spark.sources.tables import has_table, table_path

# Models are serialised to every scoring task, so limit each one to about 250 MB.
MAX_NODES = 5_000_000

_SCHEMAS = {
    "model_bundles": "model_name string, family string, kind string, intercept double, saved_at timestamp_ntz",
    "model_features": (
        "model_name string, feature_no int, feature string, mean double, scale double, coefficient double"
    ),
    "forest_nodes": f"model_name string, {NODE_SCHEMA}",
}


class ModelTables(NamedTuple):
    bundles: DataFrame
    features: DataFrame
    nodes: DataFrame


class ModelFolder:
    """Read the models in a directory, whether committed by jobs or stored as three plain Parquet tables.

    A committed model overrides only the plain Parquet model with the same name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        store = Store(spark, path)
        self._live = store.notes.get("live_models", {})
        dfs_by_table = {
            name: [store.read(f"{family}/{name}") for family in self._live]
            for name in _SCHEMAS
        }
        if not self._live or has_table(spark, path, "model_bundles"):
            committed_names = [
                row.model_name
                for df in dfs_by_table["model_bundles"]
                for row in df.collect()
            ]
            for name, schema in _SCHEMAS.items():
                parquet_df = spark.read.schema(schema).parquet(table_path(path, name))
                dfs_by_table[name].append(
                    parquet_df.filter(~col("model_name").isin(committed_names))
                )
        self.tables = ModelTables(
            *(reduce(DataFrame.unionByName, dfs) for dfs in dfs_by_table.values())
        )

    def live(self, family: ModelFamily) -> Model:
        """Load the family's most recently published model, defaulting to ``<family>_forest``."""
        return self.named(self._live.get(family.name, f"{family.name}_forest"))

    def named(self, name: str) -> Model:
        if (model := _read_model_from_tables(self.tables, name)) is None:
            raise LookupError(f"No model named {name!r} in {self._path}")
        return model

    def of_family(self, family: ModelFamily) -> list[Model]:
        """Load the family's shared models. Each is read separately, so the size limit applies per model."""
        names = (
            self.tables.bundles.filter(col("family") == family.name)
            .select("model_name")
            .collect()
        )
        return run_in_parallel(
            self._spark, self.named, sorted(name for (name,) in names)
        )


def collect_bounded(rows: DataFrame) -> pa.Table:
    """Collect a model table to the driver as Arrow, raising if it has more than ``MAX_NODES`` rows."""
    table = rows.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise ValueError(f"The model has more than {MAX_NODES:,} nodes")
    return table


def _read_model_from_tables(tables: ModelTables, name: str) -> Model | None:
    filtered_dfs = [df.filter(col("model_name") == name) for df in tables]
    bundles, features, nodes = run_in_parallel(
        tables.bundles.sparkSession, collect_bounded, filtered_dfs
    )
    return (
        _build_model(bundles.to_pylist()[0], features.sort_by("feature_no"), nodes)
        if bundles.num_rows
        else None
    )


def _build_model(bundle: dict, features: pa.Table, nodes: pa.Table) -> Model:
    name = bundle["model_name"]
    is_linear = bundle["kind"] == LINEAR
    has_nulls = any(column.null_count for column in features.columns + nodes.columns)
    if has_nulls or not features.num_rows or not (is_linear or nodes.num_rows):
        raise ValueError(f"Model {name!r} is incomplete")
    columns = {column: tuple(values) for column, values in features.to_pydict().items()}
    return Model(
        name=name,
        family=bundle["family"],
        kind=bundle["kind"],
        scaler=Scaler(columns["feature"], columns["mean"], columns["scale"]),
        trees=None if is_linear else Trees.from_table(nodes),
        coefficients=columns["coefficient"] if is_linear else (),
        intercept=bundle["intercept"],
    )


def load_model(spark: SparkSession, path: str, family: ModelFamily) -> Model:
    """Load the family's live model from the directory at ``path``."""
    return ModelFolder(spark, path).live(family)


def _to_feature_rows(model: Model) -> Iterable[tuple]:
    coefficients = model.coefficients or (0.0,) * len(model.features)
    feature_params = zip(
        model.features,
        model.scaler.means,
        model.scaler.scales,
        coefficients,
        strict=True,
    )
    return [
        (model.name, feature_no, *values)
        for feature_no, values in enumerate(feature_params)
    ]


def to_tables(spark: SparkSession, models: Sequence[Model]) -> ModelTables:
    bundle_schema, feature_schema, node_schema = _SCHEMAS.values()
    saved_at = datetime.now(UTC).replace(tzinfo=None)
    bundle_rows = [
        (model.name, model.family, model.kind, model.intercept, saved_at)
        for model in models
    ]
    node_tables = [
        model.trees.to_table().add_column(
            0, "model_name", pa.repeat(model.name, len(model.trees.tree))
        )
        for model in models
        if model.trees
    ]
    return ModelTables(
        create_local_df(spark, bundle_rows, bundle_schema),
        create_local_df(
            spark,
            [row for model in models for row in _to_feature_rows(model)],
            feature_schema,
        ),
        (
            spark.createDataFrame(pa.concat_tables(node_tables))
            if node_tables
            else create_local_df(spark, [], node_schema)
        ),
    )


def write_models(
    commit: Commit, spark: SparkSession, live: Model, *others: Model, **record
) -> None:
    """Overwrite the family's saved models with ``live`` and ``others``, and set ``live`` as its serving model.

    All other models are unchanged. ``record`` holds training metadata and is stored in ``commit.notes``
    under the family name. The live model is read back and its fingerprint verified first, so a bundle
    that would give different predictions is never published.
    """
    tables = to_tables(
        spark, [live, *(model for model in others if model.name != live.name)]
    )
    named_dfs = [
        (f"{live.family}/{name}", df.coalesce(1))
        for name, df in zip(_SCHEMAS, tables, strict=True)
    ]
    reloaded = _read_model_from_tables(
        ModelTables(
            *run_in_parallel(spark, lambda entry: commit.replace(*entry), named_dfs)
        ),
        live.name,
    )
    if reloaded is None or reloaded.fingerprint != live.fingerprint:
        raise OSError(f"Model {live.name!r} does not read back as it was written")
    commit.notes.setdefault("live_models", {})[live.family] = live.name
    commit.notes[live.family] = record


def save_model(store: Store, live: Model, *others: Model, **record) -> None:
    """Publish the models by running :func:`write_models` in a new commit."""
    with store.commit() as commit:
        write_models(commit, store.spark, live, *others, **record)
