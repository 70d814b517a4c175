"""Detect and remove benchmark contamination in training text by streaming it through suffix automata."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from churn_spark.llm.automaton import SuffixAutomaton
from churn_spark.llm.tables import Table, quoted_col, flatten_struct, unique_column_name
from churn_spark.llm.words import (
    ALPHANUMERIC,
    WordTokenizer,
    TokenizedTexts,
    iter_batch_slices,
    sliding_hashes,
)

BLOCK_BYTES = 1 << 20
BLOCKS_PER_PASS = 8

_split = WordTokenizer(ALPHANUMERIC, lower=True)
_MATCH_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>, "
    "hit_spans array<struct<start: long, end: long>>, clean_text string"
)


@dataclass
class _DocumentMatches:
    """Benchmark matches for one document. Spans are half-open ranges of word positions."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest_match: int = 0

    def merged_spans(self) -> list[list[int]]:
        merged = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged


class _BenchmarkBlock:
    """A suffix automaton over a size-bounded subset of the benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _split(items["text"].combine_chunks())
        hashes = words.hashes()
        self._item_ids = items["item_id"].to_pylist()
        self._automaton = SuffixAutomaton(
            [item.tolist() for item in np.split(hashes, words.offsets[1:-1])],
            window_words,
        )
        self._shortest = int(
            words.counts.min(where=words.counts > 0, initial=window_words)
        )
        self._seen = np.zeros(1 << (16 * len(hashes)).bit_length(), bool)
        self._seen[
            np.concatenate([hashes, sliding_hashes(hashes, 2)]) % len(self._seen)
        ] = True

    def _stretches(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate word ranges that pass the prefilter and are long enough to contain a window.

        A match cannot span a bigram that occurs in no item, so the automaton can restart at such bigrams and
        skip short ranges between them. False positives in the unigram/bigram filter only cause extra scanning.
        """
        slot_mask = np.uint64(len(self._seen) - 1)
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:] = ~self._seen.take(
            (sliding_hashes(hashes, 2) & slot_mask).view(np.int64)
        )
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        long_ranges = np.flatnonzero(lengths >= self._shortest)
        # A false-positive bigram can put an unknown word before a match, so only single-word ranges use the unigram filter.
        candidates = long_ranges[
            (lengths[long_ranges] > 1)
            | self._seen[hashes[boundaries[long_ranges]] & slot_mask]
        ]
        return zip(
            boundaries[candidates].tolist(),
            boundaries[candidates + 1].tolist(),
            strict=True,
        )

    def scan(
        self,
        words: TokenizedTexts,
        hashes: np.ndarray,
        matches_by_row: dict[int, _DocumentMatches],
    ) -> None:
        entry_ranges_by_row = defaultdict(set)
        for start, end in self._stretches(words, hashes):
            row = int(np.searchsorted(words.offsets, start, "right")) - 1
            matches = self._automaton.matches(hashes[start:end].tolist())
            for span_end, (state, match_length) in enumerate(
                matches, start - int(words.offsets[row]) + 1
            ):
                for window_size, entry_range in self._automaton.windows(
                    state, match_length
                ):
                    matches_by_row[row].spans.append((span_end - window_size, span_end))
                    matches_by_row[row].longest_match = max(
                        matches_by_row[row].longest_match, match_length
                    )
                    entry_ranges_by_row[row].add(entry_range)
        for row, entry_ranges in entry_ranges_by_row.items():
            matches_by_row[row].item_ids.update(
                self._item_ids[item_index]
                for item_index in self._automaton.items(entry_ranges)
            )


def _summarize_matches(
    matches: _DocumentMatches, words: TokenizedTexts, row: int, text: bytes
) -> dict:
    spans = matches.merged_spans()
    batch_spans = np.array(spans) + words.offsets[row]
    byte_offset = words.byte_offsets[row]
    clean_starts = [0, *words.ends[batch_spans[:, 1] - 1] - byte_offset]
    clean_ends = [*words.starts[batch_spans[:, 0]] - byte_offset, len(text)]
    return {
        "n_hit": sum(end - start for start, end in spans),
        "longest_match": matches.longest_match,
        "item_ids": sorted(matches.item_ids - {None}),
        "hit_spans": list(map(tuple, spans)),
        "clean_text": b"".join(
            text[start:end] for start, end in zip(clean_starts, clean_ends, strict=True)
        ).decode(errors="replace"),
    }


def _scan_texts(
    texts: pa.Array, previous_matches: pa.StructArray, blocks: Sequence[_BenchmarkBlock]
) -> list[dict]:
    words = _split(texts)
    matches_by_row = defaultdict(_DocumentMatches)
    for row in np.flatnonzero(previous_matches.flatten()[1].fill_null(0)).tolist():
        previous = previous_matches[row].as_py()
        spans = [(span["start"], span["end"]) for span in previous["hit_spans"]]
        matches_by_row[row] = _DocumentMatches(
            spans, set(previous["item_ids"]), previous["longest_match"]
        )
    hashes = words.hashes()
    for block in blocks:
        block.scan(words, hashes, matches_by_row)
    empty_summary = {"n_hit": 0, "longest_match": 0, "item_ids": [], "hit_spans": []}
    return [
        {"n_words": word_count}
        | (
            _summarize_matches(
                matches_by_row[row], words, row, texts[row].as_buffer().to_pybytes()
            )
            if row in matches_by_row
            else empty_summary
        )
        for row, word_count in enumerate(words.counts.tolist())
    ]


def _accumulate_matches(
    text: Column,
    previous_matches: Column,
    blocks: Sequence[_BenchmarkBlock],
    schema: StructType,
) -> Column:
    """Merge the matches from ``blocks`` with the previous matches. ``clean_text`` is null if nothing matched."""
    arrow_type = to_arrow_type(schema)

    def find_matches(texts: pa.Array, previous: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    _scan_texts(texts[batch_slice], previous[batch_slice], blocks),
                    arrow_type,
                )
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF a second time.
    return arrow_udf(find_matches, schema).asNondeterministic()(text, previous_matches)


def _iter_benchmark_blocks(
    items_df: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Lazily collect and yield the benchmark items in blocks of about ``block_bytes`` of text."""
    items_df = items_df.where("text IS NOT NULL").distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / block_bytes
    )
    for block_index in range(num_blocks):
        yield _BenchmarkBlock(
            items_df.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
            ).toArrow(),
            window_words,
        )


def _with_matches(
    documents_df: DataFrame,
    matches_col: str,
    text_col: str,
    blocks: Iterator[_BenchmarkBlock],
) -> DataFrame:
    """Add a struct column of matches, scanning at most ``BLOCKS_PER_PASS`` blocks per pass to bound worker memory."""
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    df = documents_df.withColumn(matches_col, lit(None).cast(schema))
    for pass_index, pass_blocks in enumerate(batched(blocks, BLOCKS_PER_PASS)):
        df = Table(df, "findings").rows if pass_index else df
        df = df.withColumn(
            matches_col,
            _accumulate_matches(
                quoted_col(text_col).cast("string"),
                col(matches_col),
                pass_blocks,
                schema,
            ),
        )
    return df


def _select_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    return benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    )


def with_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with the word spans that match benchmark items, without shuffling the documents.

    A match is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter.
    ``benchmark_df`` has ``item_id`` and ``text`` columns. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased.

    Adds or replaces ``n_words``, ``n_hit``, ``hit_spans`` (half-open ranges of word positions), ``item_ids``
    (sorted strings), ``longest_match`` (the longest word sequence shared with a single matched item) and
    ``clean_text`` (the text with the spans removed, otherwise unchanged).

    No rows are dropped and each text is scanned in full. A null text has zero words and stays null. Items
    without words match nothing, duplicate items count once, and items with a null ID match but are omitted
    from ``item_ids``.
    """
    matches_col = unique_column_name(documents_df, "findings")
    annotated_df = _with_matches(
        documents_df,
        matches_col,
        text_col,
        _iter_benchmark_blocks(
            _select_benchmark_items(benchmark_df), window_words, block_bytes
        ),
    )
    clean_text = coalesce(col(matches_col)["clean_text"], quoted_col(text_col))
    return flatten_struct(
        annotated_df.withColumn(
            matches_col, col(matches_col).withField("clean_text", clean_text)
        ),
        matches_col,
    )


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    max_coverage: float = 0.5,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Remove the spans detected by ``with_contamination`` from each document. Clean rows are unchanged.

    A document is dropped if the spans cover more than ``max_coverage`` of its words. If ``length_col`` is
    given, it is updated with the new character count of each modified text.
    """
    matches_col = unique_column_name(documents_df, "findings")
    annotated_df = _with_matches(
        documents_df,
        matches_col,
        text_col,
        _iter_benchmark_blocks(
            _select_benchmark_items(benchmark_df), window_words, BLOCK_BYTES
        ),
    )
    matches = col(matches_col)
    filtered_df = annotated_df.where(
        matches["n_hit"] <= max_coverage * matches["n_words"]
    )
    if length_col:
        filtered_df = filtered_df.withColumn(
            length_col, coalesce(length(matches["clean_text"]), quoted_col(length_col))
        )
    return filtered_df.withColumn(
        text_col, coalesce(matches["clean_text"], quoted_col(text_col))
    ).drop(matches_col)
