"""Partitioned JDBC reads from a relational database."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OPTION_PREFIX = "spark.churn.jdbc."
_HISTOGRAM_BUCKETS = 2048
# Enough refinement passes to narrow the full 64-bit id range down to single values.
_MAX_SPLITS = 6


class _ColumnStats(NamedTuple):
    least: int
    greatest: int
    n_rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_task: int = 1_000_000
    max_connections: int = 32

    @classmethod
    def from_session(cls, spark: SparkSession, url: str) -> Self:
        """Create a source with options from the session's ``spark.churn.jdbc.<option>`` settings."""
        settings = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(OPTION_PREFIX)
        }
        return cls(
            url,
            {
                name.removeprefix(OPTION_PREFIX): value
                for name, value in settings.items()
            },
        )

    def read(
        self, spark: SparkSession, table_or_query: str, schema: str, split_by: str
    ) -> DataFrame:
        """Read a table or ``SELECT`` query with the column names and types in ``schema``.

        The read is range-partitioned on the integer column ``split_by``. Every row is read exactly once,
        including rows where that column is null. Filters on the result are pushed down to the database.
        """
        target_schema = StructType.fromDDL(schema)
        is_query = len(table_or_query.split()) > 1
        relation = f"({table_or_query}) given_rows" if is_query else table_or_query
        df = spark.read.jdbc(
            self.url,
            f"(SELECT {', '.join(target_schema.names)} FROM {relation}) declared_rows",
            predicates=_build_range_predicates(
                split_by, self._cut_points(spark, relation, split_by)
            ),
            properties=self._properties(),
        ).toDF(*target_schema.names)
        return df.select(
            *[df[column.name].cast(column.dataType) for column in target_schema]
        )

    def _properties(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}

    def _ask(self, spark: SparkSession, query: str) -> list:
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._properties()
        ).collect()

    def _split(
        self,
        spark: SparkSession,
        relation: str,
        column: str,
        buckets: list[_ColumnStats],
    ) -> list[_ColumnStats]:
        """Split each histogram bucket into equal-width sub-buckets using a single query."""
        predicates = [
            f"{column} BETWEEN {bucket.least} AND {bucket.greatest}"
            for bucket in buckets
        ]
        widths = [
            (bucket.greatest - bucket.least) // _HISTOGRAM_BUCKETS + 1
            for bucket in buckets
        ]

        def build_case_expr(values: Iterable[int]) -> str:
            branches = [
                f"WHEN {predicate} THEN {value}"
                for predicate, value in zip(predicates, values, strict=True)
            ]
            return f"CASE {' '.join(branches)} END"

        query = (
            f"SELECT MIN(id) AS lo, MAX(id) AS hi, COUNT(*) AS n FROM (SELECT {column} AS id, "
            f"{build_case_expr(range(len(buckets)))} AS span_no, FLOOR({column} / {build_case_expr(widths)}) AS bucket "
            f"FROM {relation} WHERE {' OR '.join(predicates)}) bucketed GROUP BY span_no, bucket"
        )
        return [_ColumnStats(*map(int, row)) for row in self._ask(spark, query)]

    def _cut_points(self, spark: SparkSession, relation: str, column: str) -> list[int]:
        """Return partition boundaries that balance row counts, using a histogram computed in the database.

        With equal-width ranges, a few outlier ids would skew nearly all rows into one task, so oversized
        buckets are split repeatedly until they are small enough or contain a single value.
        """
        ((min_value, max_value, n_rows),) = self._ask(
            spark,
            f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n FROM {relation}",
        )
        n_tasks = min(math.ceil(n_rows / self.rows_per_task), self.max_connections)
        if n_tasks < 2:
            return []
        buckets, target_size = {
            _ColumnStats(int(min_value), int(max_value), int(n_rows))
        }, int(n_rows) / n_tasks
        for _ in range(_MAX_SPLITS):
            if oversized := [
                b
                for b in buckets
                if b.n_rows > target_size / 8 and b.least < b.greatest
            ]:
                buckets = buckets.difference(oversized).union(
                    self._split(spark, relation, column, oversized)
                )
        boundaries, rows_in_range = [], 0
        for bucket in sorted(buckets):
            if rows_in_range >= target_size:
                boundaries.append(bucket.least)
                rows_in_range = 0
            rows_in_range += bucket.n_rows
        return boundaries


def _build_range_predicates(column: str, boundaries: list[int]) -> list[str]:
    """Build non-overlapping predicates that together cover every value, including null."""
    if not boundaries:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {boundaries[-1]}",
    ]
