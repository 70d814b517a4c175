import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churn_spark.llm import jobs, jobs_sql
from churn_spark.llm.__main__ import main
from tests.llm.corpus import collect_by_id
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES_SQL),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES_SQL),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, medium, job, statement):
    assert_matches_sql(job(spark, medium), medium, statement)


def test_perplexity_counts_match_sql_and_model_beats_unigram_on_held_out_texts(
    spark, medium, tmp_path
):
    documents = pq.read_table(f"{medium}/documents.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in documents["doc_id"].to_pylist()
    ]
    pq.write_table(
        documents.append_column("held_out", pa.array(is_held_out)),
        tmp_path / "documents.parquet",
    )
    scored_df = jobs.document_perplexity(spark, medium)
    assert_matches_sql(
        scored_df.drop("score", "perplexity"),
        str(tmp_path),
        jobs_sql.UNIGRAM_SCORES_SQL,
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_language_accuracy_on_held_out_documents(spark, small):
    predictions = jobs.document_languages(spark, small).join(
        jobs.read(spark, small, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )


def test_cli_writes_shard_metadata_for_every_document(spark, small, out):
    main(["document_shards", small, out])
    rows_by_id = collect_by_id(spark.read.parquet(out))
    for document in jobs.read(spark, small, "documents").collect():
        row = rows_by_id.pop(document.doc_id)
        text_bytes = document.text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "key",
        )
        assert 0 <= row.shard < 16 and row.grown_shard in (row.shard, 16)
    assert not rows_by_id
