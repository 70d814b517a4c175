"""Sorted hash arrays: lookup files that tasks write to shared storage and workers query through a memory map.

Each hash is split into two parts. Its leading bits select a small bucket through a directory of offsets,
and only its fingerprint is stored. Values are dictionary-encoded using the smallest integer type that fits.
"""

import shutil
import tempfile
import uuid
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from churn_spark.llm.parcels import argsort_buckets, run_offsets
from churn_spark.llm.words import combine_hashes, counts_to_offsets

# Number of fingerprints compared per probe. A bucket holds four on average.
_PROBE_LENGTH = 8


def _runs(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def write_hash_array(
    folder: str,
    hashes: np.ndarray,
    values: np.ndarray,
    fingerprint_dtype: type = np.uint32,
) -> str:
    """Write one row of non-negative integers per hash and return the file name. Hashes must be ascending and unique.

    Each task attempt writes to a unique file, so a retry never encounters a partially written one.
    """
    num_buckets = len(hashes) // 4 + 1
    codes = (
        pa.array(combine_hashes(*values.astype(np.uint64).T))
        .dictionary_encode()
        .indices.to_numpy()
    )
    # The last code is a sentinel for the all-zero row returned on a lookup miss.
    distinct_values = np.zeros((codes.max() + 2, values.shape[1]), np.int64)
    distinct_values[codes] = values
    columns = {
        "directory": counts_to_offsets(
            np.bincount(_runs(hashes, num_buckets), minlength=num_buckets)
        ).astype(np.int32),
        "fingerprints": np.pad(hashes.astype(fingerprint_dtype), (0, _PROBE_LENGTH)),
        "codes": np.append(codes, len(distinct_values) - 1).astype(
            np.min_scalar_type(len(distinct_values))
        ),
        "values": distinct_values.ravel().astype(
            np.min_scalar_type(distinct_values.max())
        ),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(column)], column)
            for name, column in columns.items()
        }
    )
    name = f"{uuid.uuid4().hex}.arrow"
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root)
    with filesystem.open_output_stream(f"{root}/{name}") as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return name


def _memory_map_file(folder: str, name: str) -> pa.MemoryMappedFile:
    """Memory-map a local or mounted file in place, or a remote file through a temporary local copy."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{root}/{name}")
    with filesystem.open_input_stream(
        f"{root}/{name}"
    ) as remote_stream, tempfile.NamedTemporaryFile() as local_copy:
        shutil.copyfileobj(remote_stream, local_copy)
        local_copy.flush()
        return pa.memory_map(local_copy.name)


class HashArray:
    """A memory-mapped hash array file. Workers on a host share its pages, which the OS evicts under memory pressure."""

    def __init__(self, folder: str, name: str):
        with _memory_map_file(folder, name) as file:
            columns = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]
        self._directory, self._fingerprints, self._codes, self._values = columns

    def _probe(
        self, positions: np.ndarray, query_fingerprints: np.ndarray
    ) -> np.ndarray:
        """Return each fingerprint's offset from its start position, or ``_PROBE_LENGTH`` if not in the probe window."""
        fingerprints = self._fingerprints
        windows = np.ndarray(
            len(fingerprints) - _PROBE_LENGTH + 1,
            f"V{_PROBE_LENGTH * fingerprints.itemsize}",
            fingerprints,
            strides=fingerprints.strides,
        )
        match_mask = (
            windows[positions].view(fingerprints.dtype)
            == np.repeat(query_fingerprints, _PROBE_LENGTH)
        ).view("<u8")
        return np.bitwise_count((match_mask - np.uint64(1)) & ~match_mask) >> 3

    def get(self, hashes: np.ndarray, width: int) -> np.ndarray:
        buckets = _runs(hashes, len(self._directory) - 1)
        query_fingerprints = hashes.astype(self._fingerprints.dtype)
        positions = self._directory.take(buckets).astype(np.int64)
        bucket_ends = self._directory[1:].take(buckets)
        offsets = self._probe(positions, query_fingerprints)
        positions += offsets
        pending = np.flatnonzero((offsets == _PROBE_LENGTH) & (positions < bucket_ends))
        while len(pending):
            offsets = self._probe(positions[pending], query_fingerprints[pending])
            positions[pending] += offsets
            pending = pending[
                (offsets == _PROBE_LENGTH) & (positions[pending] < bucket_ends[pending])
            ]
        return self._values.reshape(-1, width).take(
            self._codes.take(np.where(positions < bucket_ends, positions, -1)), axis=0
        )


class ShardedHashArray:
    """Hash array files keyed by shard ID, each memory-mapped on first access."""

    def __init__(self, folder: str, files: Mapping[int, str], width: int):
        self._folder = folder
        self._files = files
        self._width = width
        self._opened = {}

    def get(self, hashes: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Look up each hash in its given shard and return its row of values, or zeros if it is missing."""
        sort_order = argsort_buckets(shards)
        shard_results = [np.zeros((0, self._width), np.uint8)]
        hashes = hashes.take(sort_order)
        shards = shards.take(sort_order)
        for start, end in pairwise(run_offsets(shards).tolist()):
            shard_results.append(self._get_from(int(shards[start]), hashes[start:end]))
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(sort_order))
        return np.concatenate(shard_results).take(inverse_order, axis=0)

    def _get_from(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        if shard not in self._files:
            return np.zeros((len(hashes), self._width), np.uint8)
        if shard not in self._opened:
            self._opened[shard] = HashArray(self._folder, self._files[shard])
        return self._opened[shard].get(hashes, self._width)
