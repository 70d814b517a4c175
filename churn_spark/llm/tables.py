"""Intermediate tables on shared storage, and DataFrame helpers used by several operators."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    xxhash64,
)

from churn_spark.session import materialize, new_scratch_path, create_local_df

MAX_BROADCAST_ROWS = 300_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups and frequent size checks limit reader and writer memory, even when individual values are large.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}
_working_tables: ContextVar[list["Table"]] = ContextVar("working_tables")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class MaterialisedRows:
    """A DataFrame computed once and stored under ``spark.checkpoint.dir``, so it survives executor loss."""

    rows: DataFrame
    count: int

    @property
    def lookup(self) -> DataFrame:
        """The rows, assumed narrow, for use as the smaller side of a join.

        Small tables are broadcast. Larger ones get no hint and use a regular shuffle join, which lets
        adaptive query execution split skewed keys across tasks.
        """
        return broadcast(self.rows) if self.count <= MAX_BROADCAST_ROWS else self.rows


class Checkpoint(MaterialisedRows):
    """A reliable checkpoint for keys and counts, with far less per-task overhead than Parquet.

    If checkpoint cleaning is enabled, Spark deletes the files once they are no longer referenced.
    Rows are counted during the write: ``count`` is the total and ``n_marked`` counts those where ``marked`` is true.
    """

    def __init__(self, rows: DataFrame, marked: str | None = None):
        # Observe by name: once a session has used an Observation, Spark cannot serialise the MLlib models fitted in it.
        observed = rows.observe("written", F.count("*"), count_if(marked or lit(False)))
        with _eager_shuffle_cleanup(rows.sparkSession):
            self.rows = materialize(observed)
        metrics = observed._jdf.queryExecution().observedMetrics().apply("written")
        self.count = metrics.getLong(0)
        self.n_marked = metrics.getLong(1)


class Table(MaterialisedRows):
    """A large DataFrame stored as Parquet in a new directory, for compression, column pruning and on-demand deletion.

    With ``bucket_by``, joins on that column do not shuffle the table again.
    """

    def __init__(self, rows: DataFrame, purpose: str, bucket_by: str | None = None):
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, purpose)
        _working_tables.get([]).append(self)
        with _eager_shuffle_cleanup(self._spark):
            self.rows = (
                self._write_buckets(rows, bucket_by) if bucket_by else self._write(rows)
            )

    @classmethod
    def built_by(cls, build: Callable[[], DataFrame], purpose: str) -> Self:
        """Materialise the result of ``build``, then delete the intermediate tables it created."""
        intermediate_tables = []
        token = _working_tables.set(intermediate_tables)
        try:
            rows = build()
        finally:
            _working_tables.reset(token)
        result = cls(rows, purpose)
        for table in intermediate_tables:
            table.discard()
        return result

    def _write(self, rows: DataFrame) -> DataFrame:
        rows.write.options(**_PARQUET_OPTIONS).parquet(self._folder)
        return self._spark.read.schema(rows.schema).parquet(self._folder)

    def _write_buckets(self, rows: DataFrame, bucket_col: str) -> DataFrame:
        """Write a bucketed table. Its catalog entry is only needed until the table is resolved, and is then dropped."""
        table_name = f"buckets_{uuid.uuid4().hex}"
        n_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartition(n_buckets, bucket_col).write.bucketBy(
            n_buckets, bucket_col
        )
        writer.saveAsTable(table_name, "parquet", path=self._folder, **_PARQUET_OPTIONS)
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    def discard(self) -> None:
        """Delete this table's directory. Call only after all downstream results have been written."""
        self._remove(self._folder)

    def _remove(self, directory: str) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(directory)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


class PartitionedTable(Table):
    """A table partitioned by its integer column ``share``, to be processed and deleted one partition at a time."""

    def _write(self, rows: DataFrame) -> DataFrame:
        rows.write.options(**_PARQUET_OPTIONS).partitionBy("share").parquet(
            self._folder
        )
        return self._spark.read.schema(rows.schema).parquet(self._folder)

    def discard_share(self, partition_value: int) -> None:
        self._remove(f"{self._folder}/share={partition_value:d}")


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    struct_col = unique_column_name(rows, "fields")
    return flatten_struct(rows.withColumn(struct_col, struct), struct_col)


def flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    return rows.withColumns(
        {
            field: col(struct_col)[field]
            for field in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_lookup(
    rows: DataFrame, join_key: Column, table: MaterialisedRows
) -> DataFrame:
    """Left join on the first column of ``table`` and add its other columns, replacing any of the same name."""
    lookup_key_col, *value_cols = table.rows.columns
    key_col = unique_column_name(rows, "key")
    struct_col = unique_column_name(rows, "fields")
    lookup_df = table.lookup.select(
        col(lookup_key_col).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    return flatten_struct(
        rows.withColumn(key_col, join_key)
        .join(lookup_df, key_col, "left")
        .drop(key_col),
        struct_col,
    )


def deterministic_uniform(*inputs: Column) -> Column:
    """Return a pseudo-random number strictly between 0 and 1 that depends only on the inputs."""
    return (shiftrightunsigned(xxhash64(*inputs), 12) + 0.5) / float(1 << 52)


def deduplicate_by_id(rows: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Keep one row per id, choosing the greatest ``value_col``. Rows with a null id are all kept.

    Finding duplicate ids scans only the id column, and only rows with those ids are aggregated.
    """
    row_id = quoted_col(id_col)
    duplicate_id_col = unique_column_name(rows, "repeated_id")
    id_counts = (
        rows.filter(row_id.isNotNull()).groupBy(row_id.alias(duplicate_id_col)).count()
    )
    duplicate_ids = Checkpoint(id_counts.filter("count > 1").select(duplicate_id_col))
    if not duplicate_ids.count:
        return rows
    join_condition = row_id == col(duplicate_id_col)
    sort_key = F.struct(quoted_col(value_col), xxhash64(to_json(F.struct("*"))))
    duplicates_df = rows.join(duplicate_ids.lookup, join_condition, "semi").select(
        row_id.alias("id"), F.struct("*").alias("row"), sort_key.alias("preference")
    )
    deduplicated_df = (
        duplicates_df.groupBy("id")
        .agg(max_by("row", "preference").alias("row"))
        .select("row.*")
    )
    return rows.join(duplicate_ids.lookup, join_condition, "anti").union(
        deduplicated_df
    )


def with_row_numbers(
    rows: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    group: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each ``group``, ascending by ``order_by``.

    ``group`` must be a low-cardinality integer. Rows are range-partitioned, with ties allowed to span partitions,
    and each task numbers its own partition. Only row counts and start ids are collected, once per task and group.
    """
    sort_cols = ["group", *(f"key_{index}" for index in range(len(order_by)))]
    sort_exprs = [lit(0) if group is None else group, *order_by]
    keyed_df = rows.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in zip(sort_cols, sort_exprs, strict=True)),
    )
    partitioned_df = keyed_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_cols, "origin")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
        "row",
        "group",
        spark_partition_id().alias("piece"),
        monotonically_increasing_id().alias("serial"),
    )
    numbered_df = Table(sorted_df, "positions").rows
    partition_stats = (
        numbered_df.groupBy("group", "piece")
        .agg(F.min("serial"), F.count("*"))
        .collect()
    )
    running_counts, offsets = Counter(), []
    for group_id, partition_id, min_serial, row_count in sorted(partition_stats):
        offsets.append((group_id, partition_id, running_counts[group_id] - min_serial))
        running_counts[group_id] += row_count
    offsets_df = create_local_df(
        rows.sparkSession, offsets, "group long, piece int, shift long"
    )
    struct_col = unique_column_name(rows, "fields")
    joined_df = numbered_df.join(broadcast(offsets_df), ["group", "piece"])
    return flatten_struct(
        joined_df.select(
            "row.*",
            F.struct(F.expr("serial + shift").alias(output_col)).alias(struct_col),
        ),
        struct_col,
    )
