from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_words
from tests.support import create_arrow_table

# Synthetic benchmark item. The spam documents below are also synthetic.
BENCHMARK_ITEM_TEXT = " ".join(generate_words(-1, 30))


def write_source(source_dir, documents, labels) -> str:
    rows = [
        (doc_id, text, None, source, text and len(text), "extra")
        for doc_id, text, source in documents
    ]
    pq.write_table(
        create_arrow_table(f"{DOCUMENT_SCHEMA}, plan string", rows),
        source_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int", labels),
        source_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id long, text string", [(1, BENCHMARK_ITEM_TEXT)]),
        source_dir / "benchmark.parquet",
    )
    return str(source_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {
        doc_id: " ".join(generate_words(doc_id + 2, 300)) for doc_id in range(120)
    }
    documents = [
        (doc_id, text, "large" if doc_id >= 30 else None)
        for doc_id, text in clean_texts.items()
    ]
    documents[3] = (3, f"{clean_texts[3]} {BENCHMARK_ITEM_TEXT}", None)
    documents += [
        (doc_id, "buy $$$ now !!! " * doc_id, None) for doc_id in range(200, 210)
    ]
    documents += [
        (300, clean_texts[1], None),
        (301, f"{clean_texts[2]} w1", None),
        (302, BENCHMARK_ITEM_TEXT, None),
        (303, None, None),
        documents[4],
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id in [*range(0, 120, 2), 200, 201, 202]
    ]
    result = corpus_pipeline.run(
        spark, write_source(tmp_path, documents, labels)
    ).collect()

    copy_counts = Counter(row.doc_id for row in result)
    assert max(copy_counts) < 200
    assert all(
        copy_counts[doc_id] in ((2, 3) if doc_id < 30 else (0, 1))
        for doc_id in clean_texts
    )
    assert sum(copy_counts.values()) == pytest.approx(120, abs=2)
    assert all(
        (row.text.strip(), row.n_chars, row.plan)
        == (clean_texts[row.doc_id], len(row.text), "extra")
        for row in result
    )
    shard_sizes = Counter(row.shard for row in result)
    assert {(row.shard, row.slot) for row in result} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_null_rows(spark, tmp_path, stage):
    source = write_source(tmp_path, [(None, None, None)] * 2, [(None, None)])
    documents_df = spark.read.parquet(f"{source}/documents.parquet")
    result = stage(spark, documents_df, source)
    assert result.columns[:6] == documents_df.columns
    assert result.count() == (
        0
        if stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.mix_sources)
        else 2
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(tmp_path, [], [])).collect() == []
