import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from churn_spark.llm.jobs import read_quality_labels, read
from churn_spark.llm.quality import (
    ImportanceModel,
    fit_importance_model,
    resample,
    with_importance,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    create_text_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

LABEL_SCHEMA = "doc_id long, is_good boolean"


def test_predicts_held_out_labels(spark, medium):
    documents_df = read(spark, medium, "documents")
    labels_df = read_quality_labels(spark, medium)
    model = fit_importance_model(documents_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = with_importance(documents_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate_by_label = dict(
        scored_df.groupBy("is_good").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[True] >= 0.97 and keep_rate_by_label[False] <= 0.1


def test_sampling_is_proportional_to_importance_weights(spark):
    # Three n-grams end at each token, so each token triples the weight.
    model = ImportanceModel(np.full(16, np.log(3) / 3))
    rows = [(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(20_000)]
    result = with_importance(create_text_df(spark, rows), model, size=1000).collect()
    assert sorted(row.draw_rank for row in result) == list(range(20_000))
    sampled_parities = [row.doc_id % 2 for row in result if row.kept]
    assert len(sampled_parities) == 1000 and np.mean(sampled_parities) == pytest.approx(
        0.75, abs=0.04
    )


def test_keeps_all_documents_with_tokens_when_no_labels_are_valid(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    documents_df = add_conflicting_columns(
        create_text_df(spark, rows), "is_good", "kept"
    )
    model = fit_importance_model(
        documents_df,
        create_df(
            spark, LABEL_SCHEMA, [(3, None), (None, True), (4, True), (4, False)]
        ),
    )
    result = resample(documents_df, model).collect()
    assert_same_rows([row[:2] for row in result], rows[3:])
    assert extra_columns_preserved(result) and result[0].kept == "extra"


def test_handles_empty_input(spark):
    documents_df = create_text_df(spark, [])
    assert (
        with_importance(
            documents_df,
            fit_importance_model(documents_df, create_df(spark, LABEL_SCHEMA, [])),
        ).collect()
        == []
    )
