"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÀB Àb\0 a\N{NO-BREAK SPACE}b",
    "x" * 70_000,
    "again " * 3000,
]
# Intermediate column names used by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "bucket chance copy count doc draw fields findings group id key node origin piece plan rank row unit weight a.b"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def tokenize_text(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {})
    )


def create_text_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_names]),
    )


def extra_columns_preserved(rows: Iterable[Row]) -> bool:
    return all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row[0]: row for row in df.collect()}
