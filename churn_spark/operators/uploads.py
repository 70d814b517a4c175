"""Validate and score CSV uploads. Each input row holds an entire file with its own header.

The task that reads an upload only splits it into lines. These are repartitioned in parts of bounded
size, so even an upload containing a third of all records is parsed, scored and written in parallel.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_repeat,
    col,
    concat,
    count_if,
    element_at,
    exists,
    explode,
    first,
    format_string,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from churn_spark.domain import LIFETIME, PREDICTION, PROBABILITY
from churn_spark.functions import csv_text
from churn_spark.functions.numbers import all_finite, parse_number
from churn_spark.functions.text import join_matching_names
from churn_spark.models.model import Model
from churn_spark.models.scoring import score
from churn_spark.sources.csv_parts import format_part_name, write_parts

ACCEPTED = "ok"
# In priority order. An upload is accepted or rejected as a whole, using the first status that matches any line.
STATUSES = ("empty", "malformed", "missing_column", "bad_value", ACCEPTED)
TEXT_COLUMNS = ("customer_id", "note")
LINES_PER_PART = 5000

_CHUNK_KEY = ["upload_id", "part_no"]
_UPLOAD_METADATA_COLUMNS = [
    "upload_id",
    "file_name",
    "is_malformed",
    "width",
    "position",
    "missing_columns",
]


def with_header_layout(
    df: DataFrame, header: Column, features: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Parse the header and add its ``width``, the ``position`` of each expected column, and ``missing_columns``."""
    header_names = col("_names")
    positions = [
        (array_position(header_names, name) - 1).cast("int").alias(name)
        for name in (*features, *text_cols, PREDICTION)
    ]
    layout = {
        "width": size(header_names),
        "position": struct(*positions),
        "missing_columns": join_matching_names(
            {name: ~array_contains(header_names, name) for name in sorted(features)}
        ),
    }
    parsed = df.withColumn(
        "_names", transform(csv_text.split_fields(header), csv_text.unquote)
    )
    return parsed.withColumns(layout).drop("_names")


def _split_uploads(
    uploads: DataFrame, features: Sequence[str], lines_per_part: int
) -> DataFrame:
    """Split each upload's ``records`` into one or more parts, each starting with the header.

    An upload with an unclosed quote or a missing column is rejected early, so only its header is emitted.
    """
    content = col("content")
    records = col("records")
    split = uploads.withColumns(
        {
            "records": csv_text.split_records(content),
            "has_open_quote": csv_text.has_unclosed_quote(content),
        }
    )
    has_missing_columns = col("missing_columns") != ""
    has_extra_fields = exists(
        records, lambda record: size(csv_text.split_fields(record)) > col("width")
    )
    n_lines = when(col("has_open_quote") | has_missing_columns, 1).otherwise(
        size(records)
    )
    part_starts = sequence(lit(2), greatest(n_lines, lit(2)), lit(lines_per_part))
    part_size = when(n_lines > 1, lines_per_part).otherwise(0)
    parts = transform(
        part_starts,
        lambda start: concat(
            F.slice(records, 1, 1), F.slice(records, start, part_size)
        ),
    )
    return (
        with_header_layout(split, get(records, 0), features, TEXT_COLUMNS)
        .withColumn(
            "is_malformed",
            col("has_open_quote") | (has_missing_columns & has_extra_fields),
        )
        .select(
            *_UPLOAD_METADATA_COLUMNS, posexplode(parts).alias("part_no", "records")
        )
        .repartition(*_CHUNK_KEY)
    )


def _unquote_or_null(field: Column) -> Column:
    return when((field != "") & (field != '""'), csv_text.unquote(field))


def with_text_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each ``record`` into raw ``fields`` and extract ``columns`` as strings, null if empty or missing."""
    raw_values = array(*[get("fields", col("position")[name]) for name in columns])
    return (
        lines.withColumn("fields", csv_text.split_fields(col("record")))
        .withColumn(
            "texts", when(col("line_no") > 0, transform(raw_values, _unquote_or_null))
        )
        .withColumns({name: get("texts", i) for i, name in enumerate(columns)})
        .drop("texts")
    )


def parse_lines(
    uploads: DataFrame,
    features: Sequence[str] = LIFETIME.features,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Parse uploads into one row per non-empty line, with features as doubles and a 1-based index into ``STATUSES``.

    Line 0 is the header and is present in every part, even for an empty upload. Columns are matched by exact
    name, using the first occurrence of a duplicate name. Missing trailing fields are treated as empty.
    """
    line_no = when(
        col("offset") > 0, col("part_no") * lines_per_part + col("offset")
    ).otherwise(0)
    lines = _split_uploads(uploads, features, lines_per_part).select(
        "*", posexplode_outer("records").alias("offset", "record")
    )
    untyped = with_text_columns(
        lines.withColumn("line_no", line_no), (*features, *TEXT_COLUMNS)
    )

    def count_non_null_features() -> Column:
        return reduce(
            operator.add, (col(name).isNotNull().cast("int") for name in features)
        )

    typed = untyped.withColumns(
        {"n_texts": count_non_null_features()}
        | {name: parse_number(col(name)) for name in features}
    )
    status = (
        when(col("is_malformed") | (size("fields") > col("width")), "malformed")
        .when(col("record").isNull(), "empty")
        .when(col("missing_columns") != "", "missing_column")
        .when(count_non_null_features() < col("n_texts"), "bad_value")
        .otherwise(ACCEPTED)
    )
    validated = typed.withColumn(
        "status_no", array_position(lit(list(STATUSES)), status).cast("int")
    )
    return validated.drop("records", "offset", "is_malformed", "n_texts")


def validate_uploads(
    lines: DataFrame, features: Sequence[str] = LIFETIME.features, **extra_aggs: Column
) -> DataFrame:
    """Return one row per upload with its ``status`` and, if accepted, ``n_records`` and ``n_incomplete``.

    ``malformed`` means an unclosed quote or a record with more fields than the header, and ``bad_value`` a
    feature that is neither empty nor a finite number. ``extra_aggs`` are additional aggregates over the lines.
    """
    status = element_at(lit(list(STATUSES)), F.min("status_no"))
    is_record = col("line_no") > 0
    counts = {
        "n_records": count_if(is_record),
        "n_incomplete": count_if(is_record & ~all_finite(features)),
    }
    upload_statuses = lines.groupBy("upload_id", "file_name", "missing_columns").agg(
        status.alias("status"),
        F.max("part_no").alias("last_part_no"),
        *[
            when(status == ACCEPTED, count).alias(name)
            for name, count in (counts | extra_aggs).items()
        ],
    )
    return upload_statuses.withColumn(
        "missing_columns",
        when(col("status") == "missing_column", col("missing_columns")),
    )


def filter_rejected_uploads(upload_statuses: DataFrame) -> DataFrame:
    rejected = upload_statuses.filter(col("status") != ACCEPTED)
    return rejected.select(
        "upload_id", "file_name", col("status").alias("reason"), "missing_columns"
    )


def filter_accepted_lines(lines: DataFrame, upload_statuses: DataFrame) -> DataFrame:
    """Return the lines of accepted uploads. The join key includes ``part_no`` to avoid skew from large uploads."""
    part_no = explode(sequence(lit(0), "last_part_no")).alias("part_no")
    return lines.join(
        upload_statuses.filter(col("status") != ACCEPTED).select("upload_id", part_no),
        _CHUNK_KEY,
        "left_anti",
    )


def score_lines(lines: DataFrame, model: Model) -> DataFrame:
    """Add ``churn_prediction`` and ``csv_line``, the output CSV line.

    The output line is the original text padded to the header width. The prediction overwrites an existing
    prediction column, or is appended if there is none.
    """
    width = col("width")
    existing_index = col("position")[PREDICTION]
    prediction_field = when(col("line_no") == 0, PREDICTION).otherwise(
        col(PREDICTION).cast("string")
    )
    prediction_index = when(existing_index >= 0, existing_index).otherwise(width)
    padded_fields = concat("fields", array_repeat(lit(""), width - size("fields")))
    output_fields = concat(
        F.slice("fields", 1, prediction_index),
        array(prediction_field),
        F.slice("fields", prediction_index + 2, width),
    )
    csv_line = when(col("record").isNotNull(), array_join(output_fields, ",", ""))
    scored = (
        score(lines, model)
        .withColumn("fields", padded_fields)
        .withColumn("csv_line", csv_line)
    )
    return scored.drop("position", "width", "record", "fields", PROBABILITY)


def select_typed_records(lines: DataFrame, *extra_cols: str) -> DataFrame:
    records = lines.filter(col("line_no") > 0)
    return records.select(
        "upload_id", "customer_id", *LIFETIME.features, "note", *extra_cols
    )


def to_part_file_records(lines: DataFrame, directory: Column) -> DataFrame:
    """Convert scored lines to records for ``<directory>/part-<n>.csv``, partitioned by file and sorted by line number."""
    file_window = (
        Window.partitionBy("file")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines.withColumn(
        "file", concat(directory, lit("/"), format_part_name(col("part_no")))
    ).select(
        "file",
        first("csv_line").over(file_window).alias("header"),
        when(col("line_no") > 0, col("csv_line")).alias("record"),
    )


def write_scored_uploads(lines: DataFrame, path: str) -> int:
    """Write each part of the scored uploads to ``upload_id=<id>/part-<n>.csv`` and return the number of files."""
    return write_parts(
        to_part_file_records(lines, format_string("upload_id=%d", "upload_id")), path
    ).count()
