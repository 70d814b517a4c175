import random
from collections import Counter

import numpy as np
import pytest

from churn_spark.llm.cube import run_flight_phase, run_landing_phase
from churn_spark.llm.mixing import Mixture, allocate_source_targets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    initial_probs = rng.random(30)
    balancing_vars = np.column_stack(
        [np.ones(30), rng.choice([0, 5, 5, 5, 80, 900], 30)]
    )
    final_probs = np.array(
        [
            run_flight_phase(initial_probs, balancing_vars, rng, leave=2)
            for _ in range(3000)
        ]
    )
    assert (
        np.allclose(final_probs @ balancing_vars, initial_probs @ balancing_vars)
        and np.count_nonzero(final_probs % 1, axis=1).max() <= 2
    )
    assert np.abs(final_probs.mean(axis=0) - initial_probs).max() < 0.04


def test_landing_phase_finds_balanced_rounding():
    balancing_vars = np.column_stack([np.ones(4), [100, 200, 300, 400]])
    samples = {
        tuple(
            run_landing_phase(
                np.full(4, 0.5), balancing_vars, np.random.default_rng(seed)
            )
        )
        for seed in range(20)
    }
    assert samples == {(1, 0, 0, 1), (0, 1, 1, 0)}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources_df = create_df(
        spark,
        "source_size long, weight double",
        [(10, 3.0), (150, 2.0), (840, 1.0), (0, 1.0)],
    )
    assert_same_rows(
        allocate_source_targets(sources_df, 1.0, 3.0).select("target"),
        [(30.0,), (450.0,), (520.0,), (0.0,)],
    )


def test_sources_meet_word_and_document_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["B"] * 900 + ["a"] * 300 + ["é"] * 20 + [None] * 200
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    mixture = Mixture([1, 2, 3], block_units=100)
    result = mixture.with_copies(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    ).collect()
    targets = {row.source: row.target for row in result}
    assert targets["a"] == pytest.approx(2 * targets["B"]) and targets[
        None
    ] == pytest.approx(targets["B"])
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in result))
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        sampling_rate = target / source_rows[0].source_size
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 3
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3
            for row in source_rows
        )
    assert_same_rows(
        mixture.with_copies(
            create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows[::-1]).repartition(3)
        ),
        result,
    )


def test_sample_replicates_full_rows_including_edge_cases(spark):
    weighted_rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "twice", None)] * 2,
    ]
    documents_df = add_conflicting_columns(
        create_df(
            spark,
            SOURCE_DOCUMENT_SCHEMA,
            [*weighted_rows, (99, "left " * 50_000, "unweighted")],
        ),
        "size",
        "copies",
    )
    sample_df = Mixture({None: 1}, max_repeats=2).sample(documents_df)
    assert sample_df.columns == documents_df.columns and extra_columns_preserved(
        sample_df.collect()
    )
    assert Counter(row[:3] for row in sample_df.collect()) == Counter(weighted_rows * 2)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_yields_zero_copies(spark, rows):
    assert [
        row[3:]
        for row in Mixture([1])
        .with_copies(create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows))
        .collect()
    ] == [(0, 0, 0.0, 0)] * len(rows)
