import random

import numpy as np
import pyarrow as pa
import pytest

from churn_spark.llm import substrings
from churn_spark.llm.parcels import pack_records
from churn_spark.llm.substrings import find_longest_repeats, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_text_df,
    add_conflicting_columns,
    tokenize_text,
)
from tests.support import assert_same_rows


def reference_deduplicate_substrings(rows, window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = tokenize_text(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            removed_positions.update(
                range(start, start + window_size) if window in seen else ()
            )
            seen.add(window)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return results


@pytest.mark.parametrize(("window", "first"), [(20, 5), (13, 2), (4, 5)])
def test_deduplication_matches_sequential_reference(spark, window, first):
    rng = random.Random(window)
    shared_words = generate_words(0, 60)
    overlapping_docs = [
        generate_words(seed, 9)
        + shared_words[seed : seed + rng.randrange(10, 30)]
        + generate_words(-seed, 3)
        for seed in range(1, 40)
    ]
    small_vocab_docs = [rng.choices("ab", k=150) for _ in range(20)]
    texts = [
        *map(" \n".join, overlapping_docs + small_vocab_docs),
        " ".join(shared_words).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    result = remove_repeated_passages(
        create_text_df(spark, rows), window, first, bucket_records=300
    )
    assert_same_rows(
        result.drop("removed_spans"), reference_deduplicate_substrings(rows, window)
    )


def test_reports_removed_spans_with_null_ids_and_duplicate_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "x a b c y b c d")]
    result = (
        remove_repeated_passages(
            add_conflicting_columns(create_text_df(spark, rows), "spans"), 3, 1
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.removed_spans, row.kept_text) for row in result] == [
        (None, [], "a b c d"),
        (1, [], "a b c d"),
        (2, [(1, 4), (5, 8)], "x y"),
    ]


def test_prefix_doubling_continues_until_no_repeats_remain(spark):
    words = [f"u{i}" for i in range(40)]
    rows = [
        (1, " ".join(words[:30])),
        (2, " ".join(words[:17])),
        (3, " ".join(words[25:34])),
        (4, "all its own words"),
    ]
    assert_same_rows(
        find_longest_repeats(create_text_df(spark, rows), 4), [(1, 16), (2, 16), (3, 4)]
    )


def test_window_order_is_deterministic_across_task_retries():
    rng = np.random.default_rng(0)
    windows = {
        name: rng.permutation(500).astype(dtype)
        for name, dtype in substrings._WINDOW_FIELDS.items()
    }
    packed = pa.table(pack_records(windows, rng.integers(0, 9, 500)))
    first_attempt, second_attempt = (
        substrings._unpack_in_text_order(packed.take(order))
        for order in (np.arange(9), np.arange(9)[::-1])
    )
    assert all((first_attempt[name] == second_attempt[name]).all() for name in windows)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_text_df(spark, [])).collect() == []
