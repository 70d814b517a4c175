"""Pack many small records into a few rows for efficient shuffling.

With one Spark row per word, per-row overhead would dominate both run time and storage. A packed row holds all
of a task's records for one bucket: a ``bucket`` id and one binary column per field.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Records = dict[str, np.ndarray]

RECORDS_PER_BUCKET = 600_000
# Type marker for count fields, which are serialised in the narrowest dtype that fits. The first field cannot be one.
COUNT = "count"


def packed_schema(fields: Iterable[str]) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in fields)])


def count_records(records: Records) -> int:
    return len(next(iter(records.values())))


def take(records: Records, indices: np.ndarray) -> Records:
    """Return the records at the given indices."""
    return {name: values.take(indices, axis=0) for name, values in records.items()}


def concat_records(batches: Sequence[Records]) -> Records:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def rebatch_records(
    batches: Iterable[Records], batch_size: int = RECORDS_PER_BUCKET
) -> Iterator[Records]:
    """Combine records into batches of about ``batch_size``, so that packing produces fewer, larger rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += count_records(batch)
        if n_buffered >= batch_size:
            yield concat_records(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield concat_records(buffer)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def argsort_buckets(buckets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the bucket ids. Downcasting lets NumPy use radix sort for small ids."""
    return np.argsort(_downcast(buckets), kind="stable")


def pack_records(
    records: Records, buckets: np.ndarray, count_fields: Collection[str] = ()
) -> pa.RecordBatch:
    """Pack records into one row per bucket, downcasting ``count_fields``. Bucket ids must be non-negative."""
    sort_indices = argsort_buckets(buckets)
    buckets = buckets[sort_indices].astype(np.int64)
    offsets = run_offsets(buckets)
    columns = {"bucket": pa.array(buckets[offsets[:-1]])}
    for name, values in records.items():
        values = (_downcast(values) if name in count_fields else values).take(
            sort_indices
        )
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).cast(pa.binary())
    return pa.record_batch(columns)


def _values(column: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    start, end = np.frombuffer(column.buffers()[1], np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(column.buffers()[2][start:end], dtype)


def _decode_counts(column: pa.Array, records_per_row: np.ndarray) -> np.ndarray:
    widths = pc.binary_length(column).to_numpy() // records_per_row
    counts = np.empty(records_per_row.sum(), np.int64)
    for width in np.unique(widths):
        counts[np.repeat(widths == width, records_per_row)] = _values(
            column.filter(widths == width), f"<u{width}"
        )
    return counts


def unpack_records(
    packed_rows: pa.Table | pa.RecordBatch, fields: Mapping[str, np.typing.DTypeLike]
) -> Records:
    columns = {
        name: pa.table(packed_rows)[name].cast(pa.large_binary()).combine_chunks()
        for name in fields
    }
    first_field = next(iter(fields))
    records_per_row = (
        pc.binary_length(columns[first_field]).to_numpy()
        // np.dtype(fields[first_field]).itemsize
    )
    return {
        name: (
            _decode_counts(columns[name], records_per_row)
            if dtype == COUNT
            else _values(columns[name], dtype)
        )
        for name, dtype in fields.items()
    }
