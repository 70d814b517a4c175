import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from churn_spark.llm.hash_arrays import ShardedHashArray, write_hash_array
from churn_spark.llm.kneser_ney import (
    discounts,
    load_language_model,
    train_language_model,
    with_perplexity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    generate_words,
    create_text_df,
    add_conflicting_columns,
    tokenize_text,
)

START, END = " start", " end"


class ReferenceModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing, with a single start token."""

    def __init__(self, texts, order: int):
        raw_counts = Counter()
        for text in texts:
            tokens = (START, *tokenize_text(text, lower=True), END)
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tokens[start:end] for start in range(max(0, end - order), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.order = order
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = [
            discounts(
                [counts_of_counts[context_length + 1, count] for count in (1, 2, 3, 4)]
            )
            for context_length in range(order)
        ]

    def probability(self, context: tuple, word: str) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers.get(context)
        discount = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        word_count = counts.get(word, 0)
        discounted_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (
            word_count
            - discount[min(word_count, 3)]
            + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def score(self, text) -> float:
        tokens = (START, *tokenize_text(text, lower=True), END)
        ngram_counts = Counter(
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        )
        return sum(
            count * math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram, count in ngram_counts.items()
        )


@pytest.mark.parametrize(("order", "shard_records"), [(2, 5000), (3, 100), (4, 5000)])
def test_scores_match_reference_model(spark, out, order, shard_records):
    training_texts = (
        [" ".join(generate_words(seed, seed % 50, 300)) for seed in range(100)]
        + EDGE_CASE_TEXTS
        + ["W1 w2"] * 3
    )
    texts = training_texts + [
        " ".join(generate_words(seed, 40, 600)) for seed in range(200, 220)
    ]
    train_language_model(
        create_text_df(spark, enumerate(training_texts)),
        order,
        out,
        shard_records=shard_records,
    )
    documents = add_conflicting_columns(
        create_text_df(spark, [(None, text) for text in texts]), "score"
    )
    scored_rows = with_perplexity(documents, load_language_model(spark, out)).collect()
    reference = ReferenceModel(training_texts, order)
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored_rows
    )
    assert extra_columns_preserved(scored_rows)
    assert sum(
        reference.probability(("w1",) * (order - 1), word)
        for word in [*reference.followers[()], "?"]
    ) == pytest.approx(1)


def test_corpus_with_few_shards_is_counted_in_multiple_passes(spark):
    texts = [" ".join(generate_words(seed, 49, 300)) for seed in range(40)]
    documents = create_text_df(spark, enumerate(texts))
    model = train_language_model(documents, shard_records=1000)
    assert (model.tokens, model.passes, model.shards) == (2000, 2, 1)
    scores = [row.score for row in with_perplexity(documents, model).collect()]
    assert scores == pytest.approx(
        list(map(ReferenceModel(texts, 3).score, texts)), rel=1e-9
    )


def test_discounts_match_hand_computed_values():
    assert discounts([8, 4, 2, 1]).tolist() == [0, 0.5, 1.25, 2]
    assert discounts([8, 0, 2, 1]).tolist() == [0, 0.5, 1, 1.5]


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark):
    model = train_language_model(create_text_df(spark, []))
    (row,) = with_perplexity(create_text_df(spark, [(1, "a b")]), model).collect()
    assert (model.tokens, row.n_tokens, row.n_known, row.base_score, row.score) == (
        0,
        3,
        0,
        0.0,
        0.0,
    )
    assert with_perplexity(create_text_df(spark, []), model).collect() == []


def test_hash_array_returns_stored_values_and_zeros_for_missing_keys(out):
    rng = np.random.default_rng(0)
    hashes = np.unique(rng.integers(0, 2**64, 100_000, np.uint64))
    values = rng.integers(1, 2**40, (len(hashes), 2))
    hash_array = ShardedHashArray(
        out, {3: write_hash_array(out, hashes[1:-1:2], values[1:-1:2])}, 2
    )
    values[::2] = values[-1] = 0
    assert (hash_array.get(hashes, np.full(len(hashes), 3)) == values).all()
    assert not hash_array.get(hashes, np.full(len(hashes), 4)).any()
