"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005)."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrays_zip,
    col,
    lit,
    ln,
    xxhash64,
    zip_with,
)

from churn_spark.llm.tables import quoted_col, deterministic_uniform, with_row_numbers

Shards = int | Mapping[int, float]


def rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the highest-scoring shard for a key. ``shards`` is a shard count or a mapping of shard id to weight.

    Each shard scores ``weight / -ln(u)``, where ``u`` is a uniform hash of the key and shard id, so it receives
    keys in proportion to its weight. Scores are independent, so adding, removing or reweighting a shard only
    moves keys into or out of that shard. Keys are hashed as strings, so widening the key type does not change
    assignments. Null is treated as an ordinary key.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0)
        if isinstance(shards, int)
        else dict(sorted(shards.items()))
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("Shard weights must be finite, not negative and not all zero")
    shard_ids = lit(list(weights))
    key_hashes = array_repeat(xxhash64(key.cast("string"), lit(seed)), len(weights))
    exp_samples = zip_with(
        key_hashes,
        shard_ids,
        lambda key_hash, shard_id: -ln(deterministic_uniform(key_hash, shard_id)),
    )
    scores = zip_with(
        lit([float(weight) for weight in weights.values()]),
        exp_samples,
        lambda weight, sample: weight / sample,
    )
    return array_max(arrays_zip(scores.alias("bid"), shard_ids.alias("shard")))["shard"]


def assign_shards(
    df: DataFrame, key_col: str, shards: Shards, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard in a deterministic pseudorandom order.

    All rows are preserved, and existing ``shard`` or ``slot`` columns are replaced. Rows with equal or null keys
    get the same shard and different slots. No task has to hold an entire shard. Empty input gives an empty result.
    """
    key = quoted_col(key_col)
    sharded_df = df.withColumn("shard", rendezvous_shard(key, shards, seed))
    hashable_cols = [
        quoted_col(name).cast("string") if "map<" in dtype else quoted_col(name)
        for name, dtype in df.dtypes
    ]
    sort_keys = [xxhash64(lit(seed), key.cast("string")), xxhash64(*hashable_cols)]
    return with_row_numbers(sharded_df, sort_keys, "slot", group=col("shard"))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by ``shard`` with each file sorted by ``slot``."""
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)
