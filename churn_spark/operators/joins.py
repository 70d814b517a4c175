"""Salted joins for skewed keys, and table diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

_NUM_SALT_BUCKETS = 1024


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup``, which must be unique on ``join_key``, salting by ``spread_by`` to mitigate skew.

    Each lookup row is replicated only to the salts that occur for its key (just one for a rare key), so
    ``lookup`` may be as large as ``df``. ``df`` is read twice and should be materialized.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALT_BUCKETS)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def compute_changeset(
    stored: DataFrame, current: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes (flagged ``is_gone``) that turn ``stored`` into ``current``."""
    values = struct(*[name for name in current.columns if name not in key_cols])
    joined = stored.select(*key_cols, values.alias("old")).join(
        current.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    changed = joined.filter(~col("old").eqNullSafe(col("new")))
    return changed.select(*key_cols, "new.*", col("new").isNull().alias("is_gone"))
