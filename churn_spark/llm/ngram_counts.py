"""Count a corpus's n-grams for Kneser-Ney smoothing and store them, unpruned, in sorted hash arrays.

Words are counted and assigned ids first. The highest-order n-grams are then counted from the text, and each
lower order from the distinct n-grams of the order above, which gives the continuation counts. Counts are
pre-aggregated within each task before the shuffle, and every shuffle is keyed on the hash of a full n-gram
or context, so frequent words and phrases do not become hot keys.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churn_spark.llm.hash_arrays import ShardedHashArray, write_hash_array
from churn_spark.llm.parcels import (
    RECORDS_PER_BUCKET,
    COUNT,
    Records,
    concat_records,
    rebatch_records,
    pack_records,
    packed_schema,
    run_offsets,
    take,
    unpack_records,
)
from churn_spark.llm.tables import Table, PartitionedTable
from churn_spark.llm.words import (
    mix_hashes,
    counts_to_offsets,
    concat_ranges,
    iter_batch_slices,
    split_lower_at_spaces,
    hash_to_bucket,
)

# Hashes of the start and end tokens. START is also the start token's word id, and unknown words have id 0.
START, END, _FIRST_WORD = 1, 2, 3

_WORD_FIELDS = {"key": np.uint64, "count": COUNT}
# Per context: the total count of the words that follow it, and how many of them have a count of 1, 2, or 3 and above.
_CONTEXT_FIELDS = {
    "key": np.uint64,
    "count": COUNT,
    "ones": COUNT,
    "twos": COUNT,
    "more": COUNT,
}
_COUNT_FIELDS = ("count", "ones", "twos", "more")
_FILE_ROW_SCHEMA = "bucket long, file string, summary array<long>"
_VALUE_WIDTHS = {"words": 2, "grams": 1, "contexts": 4}
# N-grams are counted in multiple passes to reduce peak shuffle storage. Shuffle data is several times the
# input size at any scale, so fewer passes are used only when the corpus has fewer shards than this.
_MAX_PASSES = 5


@dataclass
class NgramCounts:
    """File locations and summary statistics of n-gram counts. ``count_of_counts[n]`` covers counts 1 to 4."""

    folder: str
    order: int
    word_shards: int
    passes: int = 1
    shards: int = 1
    tokens: int = 0
    vocabulary: int = 0
    count_of_counts: dict[int, list[int]] = field(default_factory=dict)
    files: dict[tuple[str, int], dict[int, str]] = field(default_factory=dict)

    def array(self, kind: str, order: int = 0) -> ShardedHashArray:
        return ShardedHashArray(
            self.folder, self.files.get((kind, order), {}), _VALUE_WIDTHS[kind]
        )

    def share_of(self, previous_words: np.ndarray) -> np.ndarray:
        """Return each n-gram's pass index, based on its penultimate word, which its context and suffix also contain."""
        return hash_to_bucket(previous_words, self.passes)

    def shard_of(self, keys: np.ndarray, pass_indices: np.ndarray | int) -> np.ndarray:
        return pass_indices * self.shards + hash_to_bucket(keys, self.shards)


def hash_tokens(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, the positions of the word and end tokens, and the number of those positions per text.

    Each text is padded with ``order - 1`` start tokens and one end token.
    """
    chunks = (
        split_lower_at_spaces(texts[batch_slice])
        for batch_slice in iter_batch_slices(texts)
    )
    word_hashes, counts = map(
        np.concatenate,
        zip(*((words.hashes(), words.counts) for words in chunks), strict=True),
    )
    offsets = counts_to_offsets(counts + order)
    hashes = np.full(offsets[-1], START, np.uint64)
    hashes[concat_ranges(offsets[:-1] + order - 1, counts)] = word_hashes
    hashes[offsets[1:] - 1] = END
    return hashes, concat_ranges(offsets[:-1] + order - 1, counts + 1), counts + 1


def look_up_words(
    hashes: np.ndarray, words: ShardedHashArray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word id and count of each distinct token, and each input token's index into those arrays."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct_hashes = encoded.dictionary.to_numpy()
    word_ids, counts = words.get(distinct_hashes, distinct_hashes % n_shards).T
    return (
        np.where(distinct_hashes == START, START, word_ids).astype(np.uint32),
        counts,
        encoded.indices.to_numpy().astype(np.intp),
    )


def extended_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one word."""
    return mix_hashes(keys + words)


def hash_ngrams(words: list[np.ndarray], size: int) -> np.ndarray:
    """Hash ``size`` sequences of word ids, given as one array per position. Empty sequences hash to 0."""
    return reduce(extended_keys, words, np.zeros(size, np.uint64))


def _sum_by_key(records: Records) -> Records:
    """Group records by key and sum their count fields. The result is sorted by ascending key."""
    sort_indices = np.argsort(records["key"])
    offsets = run_offsets(records["key"].take(sort_indices))
    first_indices = sort_indices.take(offsets[:-1])
    return {
        name: (
            np.diff(counts_to_offsets(values.take(sort_indices)).take(offsets))
            if name in _COUNT_FIELDS
            else values.take(first_indices)
        )
        for name, values in records.items()
    }


def _sum_batches_by_key(batches: Iterable[Records]) -> Records:
    """Sum counts by key incrementally, so memory scales with the number of distinct keys rather than the input size."""
    chunks = rebatch_records(batches, 2 * RECORDS_PER_BUCKET)
    return reduce(
        lambda acc, chunk: _sum_by_key(concat_records([acc, chunk])),
        chunks,
        _sum_by_key(next(chunks)),
    )


def _ngram_fields(order: int) -> dict[str, type | str]:
    return {f"word_{position}": np.uint32 for position in range(order)} | {
        "count": COUNT
    }


def _build_ngram_records(words: list[np.ndarray], counts: np.ndarray) -> Records:
    return dict(zip(_ngram_fields(len(words)), [*words, counts], strict=True)) | {
        "key": hash_ngrams(words, len(counts))
    }


def _pack_ngrams(counts: NgramCounts, ngrams: Records, order: int) -> pa.RecordBatch:
    ngrams = _sum_by_key(ngrams)
    pass_indices = counts.share_of(ngrams[f"word_{order - 2}"]) if order > 1 else 0
    return pack_records(
        ngrams, counts.shard_of(ngrams.pop("key"), pass_indices), _COUNT_FIELDS
    )


def _build_file_row(shard: int, file_name: str, summary: list[int]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": [shard],
            "file": [file_name],
            "summary": pa.array([summary], pa.list_(pa.int64())),
        }
    )


def _register_shard_files(
    counts: NgramCounts, kind: str, order: int, file_rows: DataFrame
) -> Counter:
    """Register each shard's file in ``counts`` and return the element-wise sum of the shard summaries."""
    totals = Counter()
    for shard, file_name, summary in file_rows.select(
        "bucket", "file", "summary"
    ).collect():
        counts.files.setdefault((kind, order), {})[shard] = file_name
        totals.update(dict(enumerate(summary)))
    return totals


def _count_words(counts: NgramCounts, texts: DataFrame) -> None:
    def count_tokens(chunk: pa.Array) -> Records:
        distinct_hashes, frequencies = np.unique(
            hash_tokens(chunk, 1)[0], return_counts=True
        )
        return {"key": distinct_hashes, "count": frequencies}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            count_tokens(batch["text"][batch_slice])
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        )
        return (
            pack_records(words, words["key"] % counts.word_shards, _COUNT_FIELDS)
            for words in map(_sum_by_key, rebatch_records(partial_counts))
        )

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = _sum_batches_by_key(
            unpack_records(batch, _WORD_FIELDS) for batch in batches
        )
        shard = key[0].as_py()
        word_ids = (
            _FIRST_WORD + shard + counts.word_shards * np.arange(len(words["key"]))
        )
        if word_ids[-1] >= 1 << 32:
            raise OverflowError(
                "The corpus has more distinct words than 32 bits can number"
            )
        file_name = write_hash_array(
            counts.folder,
            words["key"],
            np.column_stack([word_ids, words["count"]]),
            np.uint64,
        )
        yield _build_file_row(shard, file_name, [len(word_ids), words["count"].sum()])

    packed_df = texts.mapInArrow(count_partition, packed_schema(_WORD_FIELDS))
    shard_files = Table(
        packed_df.groupBy("bucket").applyInArrow(write_shard, _FILE_ROW_SCHEMA),
        "word-files",
    )
    totals = _register_shard_files(counts, "words", 0, shard_files.rows)
    counts.vocabulary, counts.tokens = totals[0], totals[1]
    shard_files.discard()


def _count_highest_order_ngrams(counts: NgramCounts, texts: DataFrame) -> DataFrame:
    def extract_ngrams(chunk: pa.Array, words: ShardedHashArray) -> Records:
        hashes, positions, _ = hash_tokens(chunk, counts.order)
        distinct_ids, _, inverse_indices = look_up_words(
            hashes, words, counts.word_shards
        )
        word_ids = distinct_ids.take(inverse_indices)
        columns = [
            word_ids.take(positions - lag) for lag in reversed(range(counts.order))
        ]
        return _build_ngram_records(columns, np.ones(len(positions), np.uint8))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = counts.array("words")
        chunks = (
            extract_ngrams(batch["text"][batch_slice], words)
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"], 1 << 20)
        )
        return (
            _pack_ngrams(counts, ngrams, counts.order)
            for ngrams in rebatch_records(chunks)
        )

    packed_df = texts.mapInArrow(
        count_partition, packed_schema(_ngram_fields(counts.order))
    )
    return packed_df.withColumn("share", floor(col("bucket") / counts.shards))


def _store_contexts(counts: NgramCounts, order: int, packed_df: DataFrame) -> None:
    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        contexts = _sum_batches_by_key(
            unpack_records(batch, _CONTEXT_FIELDS) for batch in batches
        )
        file_name = write_hash_array(
            counts.folder, contexts.pop("key"), np.column_stack(list(contexts.values()))
        )
        yield _build_file_row(key[0].as_py(), file_name, [])

    by_shard = packed_df.select("bucket", *_CONTEXT_FIELDS).groupBy("bucket")
    shard_files = Table(
        by_shard.applyInArrow(write_shard, _FILE_ROW_SCHEMA), "context-files"
    )
    _register_shard_files(counts, "contexts", order, shard_files.rows)
    shard_files.discard()


def _store_ngram_order(
    counts: NgramCounts, order: int, pass_index: int, packed_df: DataFrame
) -> Table:
    """Write one order's n-grams and contexts for a single pass, and return a table containing their packed suffixes."""
    fields = _ngram_fields(order)
    binary_columns_ddl = ", ".join(
        f"{name} binary" for name in _ngram_fields(order) | _CONTEXT_FIELDS
    )
    schema = StructType.fromDDL(f"{_FILE_ROW_SCHEMA}, {binary_columns_ddl}")
    empty_table = to_arrow_schema(schema).empty_table()

    def write_shard(shard: int, ngrams: Records) -> Iterator[pa.RecordBatch]:
        *words, count = (ngrams[name] for name in fields)
        # An n-gram with a second start token is just a padded lower-order n-gram.
        is_full_order = words[1] != START if order > 1 else np.ones(len(count), bool)
        file_name = write_hash_array(counts.folder, ngrams["key"], count[:, np.newaxis])
        yield _build_file_row(
            shard,
            file_name,
            [
                np.count_nonzero(is_full_order & (count == frequency))
                for frequency in (1, 2, 3, 4)
            ],
        )
        count_masks = count == 1, count == 2, count > 2
        contexts = _sum_by_key(
            dict(
                zip(
                    _CONTEXT_FIELDS,
                    [hash_ngrams(words[:-1], len(count)), count, *count_masks],
                    strict=True,
                )
            )
        )
        yield pack_records(
            contexts, counts.shard_of(contexts["key"], pass_index), _COUNT_FIELDS
        )
        if order > 1:
            # No word precedes a start token, so a suffix that begins with one keeps its raw count.
            yield _pack_ngrams(
                counts,
                _build_ngram_records(words[1:], np.where(is_full_order, 1, count)),
                order - 1,
            )

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unpacked = (unpack_records(batch, fields).values() for batch in batches)
        for output in write_shard(
            key[0].as_py(),
            _sum_batches_by_key(
                _build_ngram_records(words, count) for *words, count in unpacked
            ),
        ):
            yield from pa.concat_tables(
                [empty_table, pa.table(output)], promote_options="default"
            ).to_batches()

    output_table = Table(
        packed_df.select("bucket", *fields)
        .groupBy("bucket")
        .applyInArrow(process_shard, schema),
        "ngrams",
    )
    totals = _register_shard_files(
        counts, "grams", order, output_table.rows.where("file IS NOT NULL")
    )
    previous_totals = counts.count_of_counts.get(order, [0] * 4)
    counts.count_of_counts[order] = [
        previous + totals[index] for index, previous in enumerate(previous_totals)
    ]
    _store_contexts(counts, order, output_table.rows.where("key IS NOT NULL"))
    return output_table


def _union_suffixes(tables: list[Table]) -> DataFrame:
    return reduce(
        DataFrame.union, [table.rows.where("word_0 IS NOT NULL") for table in tables]
    )


def count_ngrams(
    texts: DataFrame,
    order: int,
    folder: str,
    records_per_shard: int = RECORDS_PER_BUCKET,
) -> NgramCounts:
    """Count all n-grams of up to ``order`` tokens in the column ``text``, and store them under ``folder``."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    counts = NgramCounts(
        folder, order, word_shards=math.ceil(text_bytes / (100 * records_per_shard))
    )
    _count_words(counts, texts)
    total_shards = max(1, math.ceil(counts.tokens / records_per_shard))
    counts.passes = min(_MAX_PASSES, total_shards)
    counts.shards = math.ceil(total_shards / counts.passes)
    highest_order_table = PartitionedTable(
        _count_highest_order_ngrams(counts, texts), "ngrams"
    )
    bigram_tables = []
    for pass_index in range(counts.passes):
        current_table = _store_ngram_order(
            counts,
            order,
            pass_index,
            highest_order_table.rows.where(col("share") == pass_index),
        )
        highest_order_table.discard_share(pass_index)
        for lower_order in range(order - 1, 1, -1):
            consumed_table = current_table
            current_table = _store_ngram_order(
                counts, lower_order, pass_index, _union_suffixes([current_table])
            )
            consumed_table.discard()
        bigram_tables.append(current_table)
    for consumed_table in [
        *bigram_tables,
        _store_ngram_order(counts, 1, 0, _union_suffixes(bigram_tables)),
    ]:
        consumed_table.discard()
    return counts
