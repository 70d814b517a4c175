import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from churn_spark.llm.automaton import SuffixAutomaton
from churn_spark.llm.decontamination import decontaminate, with_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    create_text_df,
    add_conflicting_columns,
    tokenize_text,
)
from tests.support import assert_same_rows, create_df, get_physical_plan

ITEM_SCHEMA = "item_id long, text string"
token_sequences = st.lists(st.integers(0, 2), max_size=12)


def get_ngrams(words, size: int) -> set[tuple]:
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def find_matches_brute_force(words, items, window: int) -> set[tuple]:
    """Return ``(item_index, start, end)`` for every window of ``words`` found in an item, by exhaustive search."""
    window_sizes = [min(window, len(item)) for item in items]
    return {
        (item_index, start, start + size)
        for item_index, (item, size) in enumerate(zip(items, window_sizes, strict=True))
        for start in range(len(words) - size + 1)
        if size and tuple(words[start : start + size]) in get_ngrams(item, size)
    }


@given(st.lists(token_sequences, max_size=5), token_sequences, st.integers(1, 5))
def test_automaton_finds_longest_matches_and_all_windows(items, words, window):
    automaton = SuffixAutomaton(items, window)
    actual_matches = set()
    for end, (state, match_length) in enumerate(automaton.matches(words), 1):
        suffix_lengths = [
            size
            for size in range(end + 1)
            for item in items
            if tuple(words[end - size : end]) in get_ngrams(item, size)
        ]
        assert match_length == max(suffix_lengths, default=0)
        actual_matches |= {
            (item_index, end)
            for item_index in automaton.items(
                handle for _, handle in automaton.windows(state, match_length)
            )
        }
    assert actual_matches == {
        (item_index, end)
        for item_index, _, end in find_matches_brute_force(words, items, window)
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_contamination_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)

    def random_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "7"]) + rng.choice([" ", ", ", "_"])
            for _ in range(length)
        )

    def tokenize(text: str | None) -> list[str]:
        return tokenize_text(text, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    items = [*(random_text(length) for length in range(3, 18)), None, "?!", "One"]
    rows = list(
        enumerate([*(random_text(length) for length in range(60)), *EDGE_CASE_TEXTS])
    )
    expected = []
    for doc_id, document in rows:
        matches = find_matches_brute_force(
            tokenize(document), list(map(tokenize, items)), 5
        )
        hit_positions = {
            position for _, start, end in matches for position in range(start, end)
        }
        expected.append(
            (
                doc_id,
                len(tokenize(document)),
                len(hit_positions),
                sorted({str(item_index) for item_index, _, _ in matches}),
            )
        )
    benchmark = create_df(spark, ITEM_SCHEMA, [*enumerate(items)] * 2)
    result = with_contamination(
        create_text_df(spark, rows), benchmark, 5, block_bytes=block_bytes
    )
    assert_same_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    # Synthetic benchmark item.
    benchmark = create_df(spark, ITEM_SCHEMA, [(None, "what is two and two")])
    contaminated_text = (
        "Él asked:\n“ What IS two-and two? ” and then went on with other matters."
    )
    rows = [
        (1, contaminated_text),
        (2, "what is two and so"),
        (3, None),
        (None, " clean,  as it was "),
        (3, None),
    ]
    cleaned_df = decontaminate(
        add_conflicting_columns(create_text_df(spark, rows), "n_hit"),
        benchmark,
        window_words=4,
    )
    assert get_physical_plan(cleaned_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(cleaned_df)
    result = cleaned_df.collect()
    assert [row[:2] for row in result] == [
        (1, "Él asked:\n“ ? ” and then went on with other matters."),
        *rows[2:],
    ]
    assert extra_columns_preserved(result) and result[0].n_hit == "extra"


def test_empty_tables(spark):
    assert (
        with_contamination(
            create_text_df(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = with_contamination(
        create_text_df(spark, [(1, "a b")]), create_df(spark, ITEM_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (2, 0, [], "a b")


@pytest.mark.parametrize("length", [1, 4, 10, 30])
def test_detects_passage_regardless_of_preceding_word(spark, length):
    # Synthetic benchmark item.
    item = " ".join(f"item{position}" for position in range(length))
    documents = create_text_df(
        spark, [(doc_id, f"other{doc_id} {item} tail") for doc_id in range(500)]
    )
    result = with_contamination(documents, create_df(spark, ITEM_SCHEMA, [(7, item)]))
    assert_same_rows(
        result.select("doc_id", "n_hit", "item_ids"),
        [(doc_id, length, ["7"]) for doc_id in range(500)],
    )
