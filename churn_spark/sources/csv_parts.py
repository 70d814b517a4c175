"""Write CSV files whose names and headers are derived from the data.

Spark's CSV writer uses one header for all files and generates the file names, so here each task writes its
files directly. The input has one row per pre-quoted ``record``, with its target ``file`` and that file's
``header``. A file's rows must be contiguous within one partition; a null record produces a header-only file.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, make_valid_utf8

from churn_spark.sources.files import FileSystem

_PART_NAME_PATTERN = re.compile(r"part-\d{5,}\.csv")


def format_part_name(part_number: Column) -> Column:
    return format_string("part-%05d.csv", part_number)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return filesystem, root.rstrip("/")


def _write_file_atomically(
    filesystem: fs.FileSystem, path: str, lines: Iterable[str | None]
) -> None:
    """Write to a temporary file and rename it, so readers and task retries never see a partial file."""
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        stream.writelines(f"{line}\n".encode() for line in lines if line is not None)
    filesystem.move(temp_path, path)


def write_parts(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Return a lazy DataFrame, one row per ``file``, that writes the files under ``output_dir`` when evaluated."""
    uri = FileSystem(records_df.sparkSession, output_dir).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open(uri)
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        for (name, header), file_rows in groupby(rows, key=lambda row: row[:2]):
            _write_file_atomically(
                filesystem,
                f"{root}/{name}",
                chain([header], (row[2] for row in file_rows)),
            )
            yield pa.record_batch({"file": [name], "header": [header]})

    utf8_df = records_df.select(
        "file", *[make_valid_utf8(name).alias(name) for name in ("header", "record")]
    )
    return utf8_df.mapInArrow(write_partition, "file string, header string")


def overwrite_parts(records_df: DataFrame, output_dir: str) -> None:
    """Overwrite the numbered part files of a previous run in place, so that output paths stay stable.

    Nothing is deleted: stale part files in the directories written to are truncated to just the header.
    Writes are atomic per file but not across files; rerun after an interruption to restore consistency.
    """
    written = dict(write_parts(records_df, output_dir).collect())
    filesystem, root = _open(FileSystem(records_df.sparkSession, output_dir).uri)
    for parent, header in {
        posixpath.dirname(name): header for name, header in written.items()
    }.items():
        for info in filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root, parent))
        ):
            if (
                _PART_NAME_PATTERN.fullmatch(info.base_name)
                and posixpath.join(parent, info.base_name) not in written
            ):
                _write_file_atomically(filesystem, info.path, [header])
