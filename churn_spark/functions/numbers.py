"""Column expressions for parsing, validating and formatting numbers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, try_divide, when

SCORE_DECIMALS = 6

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value.cast("double")) < float("inf"), lit(False))


def all_finite(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, (is_finite(col(name)) for name in columns))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid.

    A plain cast is too lenient: it also accepts ``7d``, ``0x1p3`` and ``NaN``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def format_plain_number(value: Column) -> Column:
    """Format a number in plain notation, e.g. ``15000000.0`` instead of ``1.5E7``, unless its magnitude is extreme."""
    number = value.cast("double")
    default_text = number.cast("string")
    plain_text = regexp_replace(
        number.try_cast("decimal(38,22)").cast("string"), r"(?<=[0-9])0+$", ""
    )
    return when(
        default_text.contains("E") & F.abs(number).between(1e-4, 1e15), plain_text
    ).otherwise(default_text)


def round_score(probability: Column) -> Column:
    """Round a probability to the precision used for ranking, giving at most 1,000,001 distinct values."""
    return F.round(probability, SCORE_DECIMALS)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
