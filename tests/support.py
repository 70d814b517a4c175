"""Test helpers for building small tables, running DuckDB queries and comparing results."""

import hashlib
import math
import shutil
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churn_spark.sources.files import FileSystem
from churn_spark.sources.tables import SCHEMAS
from churn_spark.sources.text_service import TextService

# Cutoff timestamp of the sample tables.
AS_OF = datetime(2025, 8, 24, 6)
MODEL_TABLES = ("model_bundles", "model_features", "forest_nodes")


def _coerce_value(value, data_type: pa.DataType):
    """Coerce a test literal so dates and timestamps can be written as ISO strings and decimals as plain numbers."""
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def create_arrow_table(table_or_schema: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_schema, table_or_schema))
    )
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table_or_schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_or_schema, rows),
        SCHEMAS.get(table_or_schema, table_or_schema),
    )


def make_source(
    folder: Path, models_from: str | None = None, **tables: Iterable[Sequence]
) -> str:
    """Write the given tables to a source directory, optionally copying the model tables from another source."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    for name in MODEL_TABLES if models_from else ():
        shutil.copyfile(f"{models_from}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def run_sql(source: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert rows are equal, ignoring order: floats to nine significant digits, other values by exact value and type."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    result: DataFrame, source: str, query: str, may_be_empty: bool = False
) -> None:
    columns, rows = run_sql(source, query)
    assert rows or may_be_empty, "the tables give the statement nothing to return"
    assert result.columns == columns
    assert_same_rows(result, rows)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force over every (churned, retained) pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1, np.newaxis] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def make_digest_service(fails_on_zero: bool = False) -> TextService:
    """Create a fake text service that returns the prompt's MD5 digest and optionally fails if it starts with 0."""

    def fake_service(
        system: str, prompt: str, max_tokens: int, temperature: float
    ) -> str:
        digest = hashlib.md5(prompt.encode()).hexdigest()
        if fails_on_zero and digest.startswith("0"):
            raise ConnectionError("rehearsed outage")
        return f"  advice:{digest} "

    return fake_service


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(number: int = 1, after_writing: bool = False):
    """Inject a crash just before or after the n-th commit becomes visible, and assert that the block raises it."""
    original_create_text = FileSystem.create_text
    commits = []

    def create_text_or_crash(fs: FileSystem, name: str, text: str) -> None:
        commits.extend([name] if fs.root.endswith("_commits") else [])
        should_crash = fs.root.endswith("_commits") and len(commits) == number
        if after_writing or not should_crash:
            original_create_text(fs, name, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystem, "create_text", create_text_or_crash)
        yield
