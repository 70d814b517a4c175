import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from churn_spark.llm.parcels import COUNT, pack_records, unpack_records
from churn_spark.llm.words import (
    iter_batch_slices,
    split_at_spaces,
    split_lower_at_spaces,
)
from tests.llm.corpus import tokenize_text

text_lists = st.lists(
    st.none() | st.text("aaaaaaAÄé\0\x0b \n", max_size=60), min_size=1, max_size=8
)


@given(text_lists)
def test_hashes_match_only_for_equal_words(batch):
    words = split_lower_at_spaces(pa.array(["left out", *batch], pa.string())[1:])
    expected = [tokenize_text(text, lower=True) for text in batch]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(text_lists)
def test_joining_all_words_normalises_whitespace(batch):
    words = split_at_spaces(pa.array(batch, pa.string()))
    assert words.joined(np.ones(len(words.starts), bool)).to_pylist() == [
        " ".join(tokenize_text(text)) for text in batch
    ]


def test_slices_cover_batch_without_splitting_texts():
    batch = pa.array(["ab", None, "cd", "a long text", "e"])
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_batch_slices(batch, max_bytes=4)
    ] == [(0, 3), (3, 4), (4, 5)]


@given(st.lists(st.integers(0, 70_000), min_size=1))
def test_pack_records_groups_records_by_bucket(buckets):
    packed = pack_records(
        {"place": np.arange(len(buckets), dtype=np.int32)}, np.array(buckets)
    )
    assert packed["bucket"].to_pylist() == sorted(set(buckets))
    for row_idx, bucket in enumerate(packed["bucket"].to_pylist()):
        positions = unpack_records(packed[row_idx : row_idx + 1], {"place": np.int32})[
            "place"
        ]
        assert positions.tolist() == [
            position
            for position, record_bucket in enumerate(buckets)
            if record_bucket == bucket
        ]


def test_variable_width_counts_round_trip():
    count_batches = [[1, 255], [2**40], [300, 1, 2]]
    record_batches = [
        {"key": np.array(counts, np.uint64), "n": np.array(counts)}
        for counts in count_batches
    ]
    packed = pa.Table.from_batches(
        pack_records(batch, np.zeros(len(batch["n"]), int), ["n"])
        for batch in record_batches
    )
    assert [len(payload) for payload in packed["n"].to_pylist()] == [2, 8, 6]
    assert unpack_records(packed, {"key": np.uint64, "n": COUNT})["n"].tolist() == sum(
        count_batches, []
    )
