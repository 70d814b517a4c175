from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from churn_spark.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    create_text_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def test_shard_sizes_follow_weights_and_resharding_moves_only_affected_keys(spark):
    layouts = [8, 9, {0: 1, 1: 3, 5: 0}, {shard: 1 for shard in range(8) if shard != 3}]
    rows = (
        spark.range(20_000)
        .select(*(rendezvous_shard(col("id"), layout) for layout in layouts))
        .collect()
    )
    reassigned = [
        after_add for baseline, after_add, _, _ in rows if after_add != baseline
    ]
    assert set(reassigned) == {8} and len(reassigned) == pytest.approx(
        20_000 / 9, rel=0.08
    )
    assert all(
        (after_remove != baseline) == (baseline == 3)
        for baseline, _, _, after_remove in rows
    )
    assert Counter(row[2] for row in rows) == pytest.approx(
        {0: 5000, 1: 15_000}, rel=0.05
    )


def test_slots_are_contiguous_with_null_skewed_and_duplicate_keys(
    spark, unmerged_partitions, out
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 10),
        *[(None, "no id")] * 5,
        *[(7, "one row")] * 60,
    ]
    sharded_df = assign_shards(
        add_conflicting_columns(create_text_df(spark, rows), "shard", "Slot"),
        "doc_id",
        4,
    )
    result = sharded_df.collect()
    assert Counter(row[:2] for row in result) == Counter(
        rows
    ) and extra_columns_preserved(result)
    for shard in range(4):
        slots = sorted(row.slot for row in result if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(row.doc_id, row.shard) for row in result}) == len(
        {row.doc_id for row in result}
    )
    write_shards(sharded_df, out)
    assert_same_rows(
        spark.read.parquet(out).select("doc_id", "shard", "slot"),
        sharded_df.select("doc_id", "shard", "slot"),
    )


def test_slots_do_not_depend_on_partitioning(spark):
    assert_same_rows(
        assign_shards(spark.range(300, numPartitions=1), "id", 3),
        assign_shards(spark.range(300), "id", 3),
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_text_df(spark, []), "doc_id", 4).collect() == []
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), 0)
