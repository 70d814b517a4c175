"""Distributed scoring of CSV files of any size, each with its own header.

Quoted values may contain line breaks, so a task reading a split cannot find record boundaries on its own.
In a well-formed file, however, a line starts a record if and only if an even number of quotes precedes it,
which a cumulative sum can determine. Reading, scoring and writing therefore parallelize with file size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
)

from churn_spark.domain import PREDICTION
from churn_spark.functions.numbers import parse_number
from churn_spark.models.model import Model
from churn_spark.operators import uploads
from churn_spark.operators.ranking import BUCKET_COL, with_cumulative_sums
from churn_spark.session import materialize

TEXT_COLUMNS = ("customer_id", "segment", "note")
RECORDS_PER_PART = 20_000

_CHUNK_KEY = ["file_name", "part_no"]


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Assemble each file's lines into records numbered by ``line_no`` (header is 0), skipping unquoted empty lines."""
    line = col("line")
    window_kwargs = {"order": ["line_key"], "groups": ["file_name"]}
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    counted = with_cumulative_sums(
        materialize(lines.withColumn(BUCKET_COL, col("split_start"))),
        {"quotes": n_quotes},
        **window_kwargs,
    )
    is_record_start = (col("quotes_so_far") - n_quotes) % 2 == 0
    flagged = counted.filter(~is_record_start | ~line.isin("", "\r")).select(
        *lines.columns, is_record_start.cast("int").alias("starts")
    )
    flagged = materialize(flagged.withColumn(BUCKET_COL, col("split_start")))
    sorted_lines = sort_array(collect_list(struct("split_start", "line_key", "line")))[
        "line"
    ]
    return (
        with_cumulative_sums(flagged, {"records": col("starts")}, **window_kwargs)
        .groupBy(
            "file_name", (col("records_so_far") - 1).alias("line_no"), "records_in_all"
        )
        .agg(
            regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "").alias("record")
        )
    )


def score_export_lines(
    lines: DataFrame, model: Model, records_per_part: int = RECORDS_PER_PART
) -> DataFrame:
    """Return one row per record and per part header, with its raw string columns, prediction and ``csv_line``.

    Records without five finite features get no prediction. Raises ``ValueError`` if a file lacks a feature column.
    """
    records = materialize(parse_csv_records(lines))
    headers = uploads.with_header_layout(
        records.filter("line_no = 0"), col("record"), model.features, TEXT_COLUMNS
    )
    if invalid_header := headers.filter(col("missing_columns") != "").first():
        raise ValueError(
            f"Missing columns in {invalid_header.file_name}: {invalid_header.missing_columns}"
        )
    if headers.count() < len(lines.inputFiles()):
        raise ValueError("Missing columns: one of the files has no header")

    last_part_no = floor(greatest(col("records_in_all") - 2, lit(0)) / records_per_part)
    part_no = explode(sequence(lit(0).cast("long"), last_part_no))
    part_headers = headers.drop("missing_columns").withColumn("part_no", part_no)
    data_rows = records.filter("line_no > 0").withColumn(
        "part_no", floor((col("line_no") - 1) / records_per_part)
    )
    with_layout = data_rows.join(
        part_headers.select(*_CHUNK_KEY, "width", "position"), _CHUNK_KEY
    ).unionByName(part_headers)
    feature_exprs = {name: parse_number(col(name)) for name in model.features} | {
        "as_sent": struct(*model.features)
    }
    raw_fields = uploads.with_text_columns(
        with_layout, (*model.features, *TEXT_COLUMNS)
    )
    scored = uploads.score_lines(raw_fields.withColumns(feature_exprs), model)
    return scored.select(
        *_CHUNK_KEY, "line_no", "csv_line", *TEXT_COLUMNS, "as_sent.*", PREDICTION
    )
