"""Parallel training of one random forest per company, for any number of companies.

MLlib runs a series of Spark jobs per model, which does not scale to thousands of companies. Here a company's trees
are split across a few groups, and each group draws its own bootstrap samples, so rows are not shuffled once per tree.
Companies too large for a single task grow their trees one level per aggregation, keyed by company, tree, node,
feature and bin. Sampling is hash-based and counts are integers, so both strategies produce the same forest, which
depends only on that company's rows.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asinh,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from churn_spark.domain import CUSTOMER_KEY, LABEL, SEED, ModelFamily
from churn_spark.models.fitting import FULL_DEPTH, N_TREES, features_per_split
from churn_spark.models.tree_growth import DRAW_STEPS, TreeGrower
from churn_spark.models.trees import LEAF, NODE_SCHEMA
from churn_spark.session import materialize

# Maximum number of a company's rows that one task holds in memory (about 140 MB).
MAX_ROWS_PER_TASK = 2_000_000

# A company's trees are split into one group per this many rows. All of its rows are replicated to every group.
_ROWS_PER_GROUP = 10_000
_MAX_GROUPS = 10
# Each task grows trees in batches of about this many (row, tree) pairs.
_PAIRS_AT_ONCE = 200_000
# Bin width is about 0.1% of the value, regardless of the data, which bounds the number of bins per node.
_BINS_PER_E_FOLD = 1000
_NODE = ["company_id", "tree_no", "node_no"]
_SIDES = {"left": 1, "right": 2}


def _bootstrap_sample(rows: DataFrame, family: ModelFamily) -> DataFrame:
    """Assign each row to the root of every tree that samples it, with its Poisson bootstrap count in ``draws``."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(SEED), "customer_id", "tree_no"), 11) / 2.0**53
    )
    feature_values = array(*[col(name).cast("double") for name in family.features])
    # Fix the partition count, because Spark would size the partitions before the explode multiplies the rows.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.select(*CUSTOMER_KEY, LABEL, feature_values.alias("values"))
        .repartition(n_partitions, *CUSTOMER_KEY)
        .withColumn("tree_no", explode(sequence(lit(0), lit(N_TREES - 1))))
        .withColumns(
            {
                "node_no": lit(0),
                "draws": sum(
                    (uniform >= cdf_value).cast("int") for cdf_value in DRAW_STEPS
                ),
            }
        )
        .filter(uniform >= DRAW_STEPS[0])
        .drop("customer_id")
    )


def _bin_index(value: Column) -> Column:
    return floor(asinh(value) * _BINS_PER_E_FOLD)


def _impurity(side: str) -> Column:
    retained_weight, churned_weight = (
        col(f"{side}_{label}") * col(f"class_weight_{label}") for label in (0, 1)
    )
    return try_divide(
        retained_weight * churned_weight, retained_weight + churned_weight
    )


def _find_best_splits(
    samples: DataFrame, class_weights: DataFrame, family: ModelFamily
) -> DataFrame:
    """Return each node's sample counts by class and its best ``split`` on a random subset of its non-constant features."""
    value = col("value")
    feature_window = Window.partitionBy(*_NODE, "feature_no").orderBy("bin")
    histogram = (
        samples.select(
            *_NODE, LABEL, "draws", posexplode("values").alias("feature_no", "value")
        )
        .groupBy(*_NODE, "feature_no", _bin_index(value).alias("bin"))
        .agg(
            *[
                F.sum(col("draws") * (col(LABEL) == label).cast("int")).alias(
                    f"n_{label}"
                )
                for label in (0, 1)
            ],
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .join(class_weights, ["company_id", "tree_no"])
    )
    cumulative_window = feature_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = feature_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_splits = histogram.withColumns(
        {
            f"left_{label}": F.sum(f"n_{label}").over(cumulative_window)
            for label in (0, 1)
        }
        | {f"all_{label}": F.sum(f"n_{label}").over(total_window) for label in (0, 1)}
        | {"threshold": (col("greatest") + lead("least").over(feature_window)) / 2}
    ).withColumns(
        {
            f"right_{label}": col(f"all_{label}") - col(f"left_{label}")
            for label in (0, 1)
        }
    )
    count_cols = [f"{side}_{label}" for side in _SIDES for label in (0, 1)]
    split = struct(
        (_impurity("left") + _impurity("right")).alias("impurity"),
        "feature_no",
        "threshold",
        *count_cols,
    )
    node_cols = [*_NODE, "all_0", "all_1", "class_weight_0", "class_weight_1"]
    best_per_feature = candidate_splits.groupBy(*node_cols, "feature_no").agg(
        F.min(when(col("threshold").isNotNull(), split)).alias("split")
    )
    split_with_random_key = struct(
        xxhash64(lit(SEED), "tree_no", "node_no", "feature_no").alias("lot"), "split"
    )
    randomised_splits = sort_array(
        collect_list(when(col("split").isNotNull(), split_with_random_key))
    )["split"]
    return best_per_feature.groupBy(*node_cols).agg(
        array_min(
            F.slice(randomised_splits, 1, features_per_split(len(family.features)))
        ).alias("split")
    )


def _child_node_no(side: str) -> Column:
    return 2 * col("node_no") + _SIDES[side]


def _is_splittable(side: str) -> Column:
    """Return whether the child contains both classes and has not reached the maximum depth."""
    has_both_classes = (col(f"split.{side}_0") > 0) & (col(f"split.{side}_1") > 0)
    return has_both_classes & (_child_node_no(side) < 2**FULL_DEPTH - 1)


def _route_to_children(samples: DataFrame, splits: DataFrame) -> DataFrame:
    """Move each sample to its child node, dropping samples that reach a leaf."""
    splittable_children = [
        when(_is_splittable(side), _child_node_no(side)).alias(side) for side in _SIDES
    ]
    samples_with_splits = samples.join(
        splits.select(
            *_NODE, "split.feature_no", "split.threshold", *splittable_children
        ),
        _NODE,
    )
    child_no = when(
        get("values", "feature_no") <= col("threshold"), col("left")
    ).otherwise(col("right"))
    return (
        samples_with_splits.withColumn("node_no", child_no)
        .dropna(subset="node_no")
        .select(*samples.columns)
    )


def _build_node_rows(splits: DataFrame) -> DataFrame:
    """Build node table rows for each evaluated node and its leaf children."""
    leaf_fields = {
        "feature_no": lit(LEAF),
        "threshold": lit(0.0),
        "left_no": lit(LEAF),
        "right_no": lit(LEAF),
    }
    split_values = [
        col("split.feature_no"),
        col("split.threshold"),
        *map(_child_node_no, _SIDES),
    ]
    is_split = col("split").isNotNull()

    def build_node(
        node_no: Column, fields: dict[str, Column], count_prefix: str
    ) -> Column:
        weights = {
            f"weight_{label}": col(f"{count_prefix}_{label}")
            * col(f"class_weight_{label}")
            for label in (0, 1)
        }
        return struct(
            *[
                value.alias(name)
                for name, value in ({"node_no": node_no} | fields | weights).items()
            ]
        )

    node_fields = {
        name: when(is_split, value).otherwise(leaf_fields[name])
        for name, value in zip(leaf_fields, split_values, strict=True)
    }
    leaves = [
        when(
            is_split & ~_is_splittable(side),
            build_node(_child_node_no(side), leaf_fields, f"split.{side}"),
        )
        for side in _SIDES
    ]
    nodes = array_compact(
        array(build_node(col("node_no"), node_fields, "all"), *leaves)
    )
    return splits.select("company_id", "tree_no", inline(nodes))


def _grow_by_aggregation(train: DataFrame, family: ModelFamily) -> DataFrame:
    weight_exprs = [
        (count("*") / greatest(2 * count_if(col(LABEL) == label), lit(1))).alias(
            f"class_weight_{label}"
        )
        for label in (0, 1)
    ]
    # Replicate the weights per tree, so that a large company is spread over many join keys to avoid skew.
    tree_no = explode(sequence(lit(0), lit(N_TREES - 1)))
    class_weights = materialize(
        train.groupBy("company_id").agg(*weight_exprs).withColumn("tree_no", tree_no)
    )
    samples = materialize(_bootstrap_sample(train, family))
    splits_per_level = []
    while not (splits_per_level and samples.isEmpty()):
        splits_per_level.append(
            materialize(_find_best_splits(samples, class_weights, family))
        )
        samples = materialize(_route_to_children(samples, splits_per_level[-1]))
    return _build_node_rows(reduce(DataFrame.unionByName, splits_per_level))


def _grow_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    company_id, group_no, n_groups = key
    rows = pa.Table.from_batches(batches)
    values, bins = (
        np.stack([field.to_numpy() for field in rows[name].flatten()])
        for name in ("values", "bins")
    )
    grower = TreeGrower(
        values,
        bins,
        rows[LABEL].to_numpy(),
        rows["row_hash"].to_numpy(),
        rows["seed_hash"][0].as_py(),
    )
    tree_nos = np.arange(group_no.as_py(), N_TREES, n_groups.as_py())
    trees_per_batch = math.ceil(_PAIRS_AT_ONCE / len(rows))
    for start in range(0, len(tree_nos), trees_per_batch):
        nodes = pa.concat_tables(
            grower.grow(tree_nos[start : start + trees_per_batch])
        ).combine_chunks()
        yield from nodes.add_column(
            0, "company_id", pa.repeat(company_id, len(nodes))
        ).to_batches()


def _grow_in_groups(
    train: DataFrame, sizes: DataFrame, family: ModelFamily
) -> DataFrame:
    feature_values = {name: col(name).cast("double") for name in family.features}
    rows = train.join(sizes, "company_id").select(
        col("company_id").cast("long"),
        least(ceil(col("n_rows") / _ROWS_PER_GROUP), lit(_MAX_GROUPS))
        .cast("int")
        .alias("n_groups"),
        LABEL,
        struct(*[value.alias(name) for name, value in feature_values.items()]).alias(
            "values"
        ),
        struct(
            *[
                _bin_index(value).cast("int").alias(name)
                for name, value in feature_values.items()
            ]
        ).alias("bins"),
        xxhash64(lit(SEED), "customer_id").alias("row_hash"),
        xxhash64(lit(SEED)).alias("seed_hash"),
    )
    group_cols = ["company_id", "group_no", "n_groups"]
    # Fix the partition count, because Spark would size the partitions by bytes rather than by compute cost.
    n_partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("group_no", explode(sequence(lit(0), col("n_groups") - 1)))
        .repartition(n_partitions, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(_grow_group, f"company_id bigint, {NODE_SCHEMA}")
    )


def fit_company_forests(
    train: DataFrame, family: ModelFamily, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Fit a bootstrapped, class-balanced Gini forest per company and return its nodes with their ``company_id``.

    The trees split on the raw features, and node k has children 2k + 1 and 2k + 2. Every row is used;
    ``max_rows_per_task`` only controls how the work is distributed.
    """
    sizes = materialize(train.groupBy("company_id").agg(count("*").alias("n_rows")))
    is_large = col("n_rows") > max_rows_per_task
    nodes = _grow_in_groups(train, sizes.filter(~is_large), family)
    large_companies = sizes.filter(is_large)
    if large_companies.isEmpty():
        return nodes
    return nodes.unionByName(
        _grow_by_aggregation(
            train.join(large_companies, "company_id", "left_semi"), family
        )
    )
