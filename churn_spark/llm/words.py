"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts.

Every separator is an ASCII character, so splitting on bytes gives the same words as splitting on characters.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so that every output bit depends on all input bits."""
    mixed = values + _HASH_STEP
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map values uniformly to ``[0, n_buckets)`` with multiply-shift hashing, which is faster than modulo."""
    bucket_ids = values * _HASH_STEP
    bucket_ids >>= 32
    bucket_ids *= np.uint64(n_buckets)
    bucket_ids >>= 32
    return bucket_ids.astype(np.uint32)


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into a single, order-dependent hash per element."""
    combined = first.copy()
    for hashes in others:
        combined *= _HASH_STEP
        combined += hashes
    return mix_hashes(combined)


def sliding_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(length - 1, np.uint64)])
    return combine_hashes(
        *(padded[shift : shift + len(hashes)] for shift in range(length))
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run ``values[offsets[i]:offsets[i + 1]]``. The runs must cover all values and may be empty."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 14
) -> Iterator[slice]:
    """Yield slices of a batch that keep temporary arrays small. A text over ``max_bytes`` gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                ends, (ends[start - 1] if start else 0) + max_bytes, "right"
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, with a space before each and eight after the last, and each text's offset."""
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    prefixed = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), space
    )
    offsets = np.frombuffer(prefixed.buffers()[1], np.int64, len(texts) + 1)
    return b"".join([prefixed.buffers()[2][: offsets[-1]], b" " * 8]), offsets


class TokenizedTexts(NamedTuple):
    """A tokenised batch of texts. Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` starts at word ``offsets[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray
    byte_kinds: np.ndarray

    @property
    def kinds(self) -> np.ndarray:
        """The 1-based index of each word's character class in the tokenizer."""
        return self.byte_kinds[self.starts]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from all of its bytes, read in eight-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hashes(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        block_lengths = np.minimum(
            np.repeat(lengths[long_words], n_tail_blocks) - block_offsets, 8
        )
        tail_blocks = (
            blocks[np.repeat(self.starts[long_words], n_tail_blocks) + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        hashes[long_words] = mix_hashes(
            hashes[long_words]
            + run_sums(
                mix_hashes(mix_hashes(tail_blocks) + block_offsets.view(np.uint64)),
                counts_to_offsets(n_tail_blocks),
            )
        )
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        word_lists = pa.LargeListArray.from_arrays(
            counts_to_offsets(keep_mask)[self.offsets],
            words_and_separators.take(2 * np.flatnonzero(keep_mask)),
        )
        return (
            pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )


class WordTokenizer:
    """Splits texts into words: maximal runs of bytes from one of the given character classes. Null texts have none."""

    def __init__(self, *char_classes: bytes, lower: bool = False):
        self._lower = lower
        self._kinds = bytes(
            next(
                (
                    class_id
                    for class_id, pattern in enumerate(char_classes, 1)
                    if re.fullmatch(pattern, bytes([byte]))
                ),
                0,
            )
            for byte in range(256)
        )

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        data, byte_offsets = concat_text_bytes(texts)
        class_ids = np.frombuffer(data.translate(self._kinds), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        offsets = np.searchsorted(starts, byte_offsets)
        return TokenizedTexts(
            data.lower() if self._lower else data,
            starts,
            ends,
            offsets,
            byte_offsets + 1,
            class_ids,
        )


NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"

split_at_spaces = WordTokenizer(NOT_SPACE)
split_lower_at_spaces = WordTokenizer(NOT_SPACE, lower=True)


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for a null text."""

    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            split_at_spaces(texts[row_slice]).counts
            for row_slice in iter_batch_slices(texts)
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return arrow_udf(count_words, "long")(text)
