"""Read and write spreadsheet-style CSV: a header row, doubled quotes and preserved whitespace."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    parse_url,
    replace,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    to_csv,
    url_decode,
    xxhash64,
)

from churn_spark.session import create_local_df
from churn_spark.sources.csv_parts import format_part_name, overwrite_parts
from churn_spark.sources.files import FileSystem

_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files with headers. File name order preserves the sort order."""
    df.write.csv(path, **_CSV_DIALECT_OPTIONS)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share the same header, with all columns as strings."""
    return spark.read.csv(
        path, multiLine=True, enforceSchema=False, **_CSV_DIALECT_OPTIONS
    )


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in order to ``part-00000.csv`` onwards, each with a header, overwriting existing part files."""
    header = lit(",".join(df.columns)).alias("header")
    record = to_csv(
        struct("*"), {name: str(value) for name, value in _CSV_DIALECT_OPTIONS.items()}
    ).alias("record")
    records_df = (
        create_local_df(df.sparkSession, [(None,)], "record string")
        if df.isEmpty()
        else df.select(record)
    )
    overwrite_parts(
        records_df.select(
            format_part_name(spark_partition_id()).alias("file"), header, "record"
        ),
        path,
    )


def _decode_url_path(url: Column) -> Column:
    return url_decode(replace(parse_url(url, lit("PATH")), lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.csv`` file, or all of them under a directory, as one row per ``line``. Large files are split.

    ``file_name`` is relative to the directory. Sort by ``(split_start, line_key)`` to restore a file's line order.
    """
    raw_df = spark.read.text(path, lineSep="\n", **_CSV_LISTING_OPTIONS)
    file_path = _decode_url_path(col("_metadata.file_path"))
    root = _decode_url_path(lit(FileSystem(spark, path).uri.rstrip("/")))
    relative_path = nullif(substr(file_path, length(root) + 2), lit(""))
    return raw_df.select(
        coalesce(relative_path, substring_index(file_path, "/", -1)).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_key"),
        col("value").alias("line"),
    )


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.csv`` file under ``path`` as one upload row. The files may have different headers.

    ``upload_id`` is a hash of the file path, so it is stable across runs.
    """
    raw_df = spark.read.load(path, "binaryFile", **_CSV_LISTING_OPTIONS)
    files_df = raw_df.select(
        col("_metadata.file_path").alias("url"), col("content").cast("string")
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so they are reported as rejected.
    placeholder_rows = [
        (url, "") for url in raw_df.inputFiles() if url.lower().endswith(".csv")
    ]
    listed_df = create_local_df(spark, placeholder_rows, "url string, content string")

    def to_uploads(df: DataFrame) -> DataFrame:
        file_path = _decode_url_path(col("url"))
        return df.select(
            shiftrightunsigned(xxhash64(file_path), 1).alias("upload_id"),
            substring_index(file_path, "/", -1).alias("file_name"),
            "content",
        )

    return to_uploads(files_df).unionByName(
        to_uploads(listed_df).join(to_uploads(files_df), "upload_id", "left_anti")
    )
