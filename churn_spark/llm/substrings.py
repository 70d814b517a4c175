"""Repeated passage detection by prefix doubling (Karp, Miller and Rosenberg, 1972).

Only the shortest windows are hashed from the text. A window of twice the length can repeat only if all its
sub-windows do, so each level extends the previous level's candidates and hashes a longer window by combining
the hashes of its two halves. Each level needs two shuffles: by hash to find repeats, and by document to extend them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, size

from churn_spark.llm.parcels import (
    RECORDS_PER_BUCKET,
    Records,
    rebatch_records,
    pack_records,
    packed_schema,
    run_offsets,
    take,
    unpack_records,
)
from churn_spark.llm.tables import Table, quoted_col, deduplicate_by_id
from churn_spark.llm.words import (
    combine_hashes,
    mix_hashes,
    concat_ranges,
    run_sums,
    iter_batch_slices,
    sliding_hashes,
    split_at_spaces,
)

# ``check`` extends the hash (``name``) to 128 bits on the final level. Before that, a collision only adds a candidate.
_WINDOW_FIELDS = {
    "name": np.uint64,
    "check": np.uint64,
    "doc": np.int64,
    "start": np.int32,
}
_PACKED_WINDOW_SCHEMA = packed_schema(_WINDOW_FIELDS)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BYTES_PER_WORD = 6
# Broadcast up to this many spans (8 bytes each, plus 50 per document) to avoid shuffling the texts.
_MAX_BROADCAST_SPANS = 1_000_000
# The first level has a window per word position. Splitting its hashes across passes reduces peak shuffle storage.
_MAX_PASSES = 3
_BUCKETS_PER_PASS = 64


@dataclass(frozen=True)
class _WindowLevel:
    """One window length. The final level (``decides``) keeps only the occurrences of a window after its first."""

    length: int
    buckets: int
    decides: bool

    def _runs(self, windows: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return sort indices that group equal windows (earliest first on the final level) and the group sizes."""
        keys = [
            windows[field]
            for field in (("name", "check") if self.decides else ("name",))
        ]
        order = (
            np.lexsort([windows["start"], windows["doc"], *keys])
            if self.decides
            else np.argsort(keys[0])
        )
        return order, np.diff(run_offsets(*(key[order] for key in keys)))

    def _home(self, windows: Records) -> np.ndarray:
        return mix_hashes(windows["doc"].view(np.uint64)) % self.buckets

    def send(self, windows: Records) -> pa.RecordBatch:
        """Route at most two windows per hash to that hash's bucket, so that no hash becomes a hot key.

        The rest are known repeats and are routed to their document's bucket, offset by the bucket count.
        Which two are chosen depends on the input order, so a retried task must supply the same order.
        """
        order, group_sizes = self._runs(windows)
        known_repeats = order[concat_ranges(0, group_sizes) >= 2]
        bucket_ids = windows["name"] % self.buckets
        bucket_ids[known_repeats] = self.buckets + self._home(
            take(windows, known_repeats)
        )
        return pack_records(windows, bucket_ids)

    def judge(self, packed_windows: pa.Table) -> pa.Table:
        """Filter one bucket to its repeated windows and route them to their documents' buckets."""
        windows = unpack_records(packed_windows, _WINDOW_FIELDS)
        if packed_windows["bucket"][0].as_py() < self.buckets:
            order, group_sizes = self._runs(windows)
            is_repeat = (
                concat_ranges(0, group_sizes) > 0
                if self.decides
                else np.repeat(group_sizes > 1, group_sizes)
            )
            windows = take(windows, np.sort(order[is_repeat]))
        return pa.table(pack_records(windows, self._home(windows)))


def _filter_repeated_windows(windows_df: DataFrame, level: _WindowLevel) -> Table:
    return Table(
        windows_df.groupBy("bucket").applyInArrow(
            lambda packed_windows: level.judge(packed_windows), _PACKED_WINDOW_SCHEMA
        ),
        "windows",
    )


def _unpack_in_text_order(packed_windows: pa.Table) -> Records:
    windows = unpack_records(packed_windows, _WINDOW_FIELDS)
    encoded = pa.array(windows["doc"]).dictionary_encode()
    doc_ranks = np.argsort(np.argsort(encoded.dictionary.to_numpy())).take(
        encoded.indices.to_numpy()
    )
    return take(windows, np.argsort(doc_ranks << 32 | windows["start"]))


def _build_initial_windows(
    texts: DataFrame, level: _WindowLevel, pass_index: int, n_passes: int
) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> Records:
        words = split_at_spaces(batch["text"])
        window_counts = np.maximum(words.counts - level.length + 1, 0)
        positions = concat_ranges(words.offsets[:-1], window_counts)
        word_hashes = words.hashes()
        window_hashes = sliding_hashes(word_hashes, level.length)[positions]
        windows = {
            "name": window_hashes,
            "check": (
                sliding_hashes(mix_hashes(word_hashes), level.length)[positions]
                if level.decides
                else np.zeros_like(window_hashes)
            ),
            "doc": np.repeat(batch["doc"].to_numpy(), window_counts),
            "start": concat_ranges(0, window_counts).astype(np.int32),
        }
        return take(
            windows,
            np.flatnonzero(window_hashes % level.buckets % n_passes == pass_index),
        )

    def route_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            level.send,
            rebatch_records(
                extract_windows(batch[row_slice])
                for batch in batches
                for row_slice in iter_batch_slices(batch["text"])
            ),
        )

    return texts.sortWithinPartitions("doc").mapInArrow(
        route_windows, _PACKED_WINDOW_SCHEMA
    )


def _extend_windows(repeats: DataFrame, shift: int, level: _WindowLevel) -> DataFrame:
    def extend_bucket(packed_windows: pa.Table) -> pa.Table:
        windows = _unpack_in_text_order(packed_windows)
        hashes = windows["name"]
        doc_ids = windows["doc"]
        starts = windows["start"]
        contiguous = np.flatnonzero(
            (doc_ids[shift:] == doc_ids[:-shift])
            & (starts[shift:] == starts[:-shift] + shift)
        )
        right_hashes = hashes[contiguous + shift]
        extended = take(windows, contiguous) | {
            "name": combine_hashes(hashes[contiguous], right_hashes)
        }
        return pa.table(
            level.send(
                extended | {"check": right_hashes} if level.decides else extended
            )
        )

    return repeats.groupBy("bucket").applyInArrow(extend_bucket, _PACKED_WINDOW_SCHEMA)


def _iter_window_levels(
    texts: DataFrame, min_length: int, max_length: float, bucket_records: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its repeated windows, until none remain or ``max_length`` is reached.

    A level's tables are deleted once the next level has been materialised.
    """
    if min_length < 1:
        raise ValueError("A window needs at least one word")
    texts = texts.filter("doc IS NOT NULL")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    level = _WindowLevel(
        min_length,
        math.ceil(text_bytes / _BYTES_PER_WORD / bucket_records),
        min_length == max_length,
    )
    n_passes = min(_MAX_PASSES, math.ceil(level.buckets / _BUCKETS_PER_PASS))
    tables = [
        _filter_repeated_windows(
            _build_initial_windows(texts, level, pass_index, n_passes), level
        )
        for pass_index in range(n_passes)
    ]
    while True:
        repeats = reduce(DataFrame.union, [table.rows for table in tables])
        yield level.length, repeats
        if level.decides or repeats.isEmpty():
            return
        length = min(2 * level.length, max_length)
        shift, level = length - level.length, replace(
            level, length=length, decides=length == max_length
        )
        previous_tables, tables = tables, [
            _filter_repeated_windows(_extend_windows(repeats, shift, level), level)
        ]
        for table in previous_tables:
            table.discard()


def _merge_covered_spans(packed_windows: pa.Table, length: int) -> pa.Table:
    windows = _unpack_in_text_order(packed_windows)
    doc_ids, starts = windows["doc"], windows["start"]
    span_offsets = run_offsets(
        doc_ids, np.cumsum(np.diff(starts, prepend=starts[0]) > length)
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts[span_offsets[:-1]], starts[span_offsets[1:] - 1] + length],
        ["start", "end"],
    )
    span_doc_ids = doc_ids[span_offsets[:-1]]
    doc_offsets = run_offsets(span_doc_ids)
    return pa.table(
        {
            "doc": span_doc_ids[doc_offsets[:-1]],
            "spans": pa.ListArray.from_arrays(doc_offsets, merged_spans),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        words = split_at_spaces(chunk["text"])
        spans = chunk["spans"].flatten()
        starts = spans.field("start").to_numpy()
        ends = spans.field("end").to_numpy()
        doc_word_offsets = np.repeat(
            words.offsets[:-1], chunk["spans"].value_lengths().to_numpy()
        )
        removed_mask = np.zeros(len(words.starts), np.int64)
        removed_mask[concat_ranges(doc_word_offsets + starts, ends - starts)] = 1
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_words": words.counts,
                "n_removed": run_sums(removed_mask, words.offsets),
                "removed_spans": chunk["spans"],
                "kept_text": words.joined(removed_mask == 0),
            }
        )


def _select_unique_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = documents.select(
        quoted_col(id_col).cast("long").alias("doc"),
        quoted_col(text_col).cast("string").alias("text"),
    )
    return deduplicate_by_id(texts, "doc", "text")


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 50,
    initial_window_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_records: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by integer id, then by start position. The window length doubles from
    ``initial_window_words``; in the last step the two halves overlap if necessary. Returns the id, ``n_words``,
    ``n_removed``, ``removed_spans`` (word positions, end exclusive) and ``kept_text`` (the remaining
    words, joined by single spaces).

    Null or blank texts have no words, and long texts are never truncated. Rows with a null id are excluded
    from matching. Rows that share an id are deduplicated, keeping the lexicographically greatest text.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = _select_unique_texts(documents, id_col, text_col)
    *_, (length, repeats) = _iter_window_levels(
        texts, min(initial_window_words, window_words), window_words, bucket_records
    )
    spans = repeats.groupBy("bucket").applyInArrow(
        lambda packed_windows: _merge_covered_spans(packed_windows, length),
        f"doc long, spans {_SPANS_TYPE}",
    )
    spans = Table(spans, "spans").rows
    can_broadcast = (
        spans.agg(F.sum(size("spans"))).first()[0] or 0
    ) <= _MAX_BROADCAST_SPANS
    texts_with_spans = texts.join(
        spans.hint("broadcast" if can_broadcast else "shuffle_hash"), "doc", "left"
    )
    texts_with_spans = texts_with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    cleaned_df = texts_with_spans.mapInArrow(
        _remove_spans,
        f"doc long, n_words long, n_removed long, removed_spans {_SPANS_TYPE}, kept_text string",
    )
    return cleaned_df.withColumnRenamed("doc", id_col)


def find_longest_repeats(
    documents: DataFrame,
    initial_window_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure repeat lengths by doubling the window until nothing repeats, to help choose a window size for removal.

    Returns the id and ``repeat_words`` of each document that has a repeat: the largest window length
    (``initial_window_words`` times a power of two) at which one of its windows occurs at least twice in the corpus.
    Null or blank texts and null or duplicate ids are handled as in ``remove_repeated_passages``.
    """

    def get_distinct_doc_ids(packed_windows: pa.Table) -> pa.Table:
        return pa.table(
            {"doc": np.unique(unpack_records(packed_windows, _WINDOW_FIELDS)["doc"])}
        )

    docs_per_level = [
        Table(
            repeats.groupBy("bucket").applyInArrow(get_distinct_doc_ids, "doc long"),
            "owners",
        ).rows.withColumn("words", lit(length))
        for length, repeats in _iter_window_levels(
            _select_unique_texts(documents, id_col, text_col),
            initial_window_words,
            math.inf,
            RECORDS_PER_BUCKET,
        )
    ]
    return (
        reduce(DataFrame.union, docs_per_level)
        .groupBy(col("doc").alias(id_col))
        .agg(F.max("words").alias("repeat_words"))
    )
