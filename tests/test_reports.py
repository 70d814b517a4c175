"""Tests for the published at-risk report, JSON results and retention advice."""

import csv
import io
import json
import time
import urllib.error
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from churn_spark.domain import (
    LIFETIME,
    PREDICTION,
    WEEKLY,
    FeatureImportance,
    InsufficientDataError,
)
from churn_spark.functions.prompts import build_customer_prompt
from churn_spark.plans import advice, at_risk, scoring, steps
from churn_spark.sources import text_service
from churn_spark.sources.store import Store
from churn_spark.sources.tables import SCORING_ROWS_TABLE, read_table
from tests.support import (
    assert_same_rows,
    make_digest_service,
    create_df,
    make_source,
    stopped_at_commit,
)

REPORT_HEADER = ["customer_id", *WEEKLY.features, "top_factor_1", "top_factor_2"]


def make_recording_service(
    calls_dir: Path, fails_for: str | None = None, identity: str = "recording"
):
    """Return a stub service that writes one file per call, so calls made on executors can be counted."""
    calls_dir.mkdir()

    def service(system: str, prompt: str, max_tokens: int, temperature: float) -> str:
        (calls_dir / uuid.uuid4().hex).write_text(
            json.dumps([prompt, max_tokens, temperature])
        )
        if fails_for and fails_for in prompt:
            raise TimeoutError("too slow")
        return " Call them. \n"

    service.identity = identity
    return service


def read_recorded_calls(calls_dir: Path) -> list[list]:
    return sorted(json.loads(path.read_text()) for path in calls_dir.iterdir())


def read_published_report(spark, output_dir: str) -> tuple[list[list[list[str]]], dict]:
    store = Store(spark, output_dir)
    paths = sorted(Path(output_dir, "report").glob("part*"))
    files = [list(csv.reader(path.read_text().splitlines())) for path in paths]
    return files, json.loads(Path(store.path("summary"), "summary.json").read_text())


@pytest.mark.usefixtures("unmerged_partitions")
def test_report_is_globally_sorted_csv_with_single_advice_call(
    spark, small, tmp_path, out
):
    service = make_recording_service(tmp_path / "calls")
    report_rows = sorted(
        at_risk.next_week_at_risk(
            spark, small, output_dir=out, service=service
        ).collect()
    )
    files, summary = read_published_report(spark, out)
    assert len(files) > 1 and all(lines[0] == REPORT_HEADER for lines in files)
    assert [line for lines in files for line in lines[1:]] == [
        list(map(str, row[1:])) for row in report_rows
    ]
    assert (summary["churn_count"], summary["recommendations"]) == (
        len(report_rows),
        "Call them.",
    )
    assert read_recorded_calls(tmp_path / "calls") == [[summary["prompt"], 300, 0.7]]

    at_risk.next_week_at_risk(spark, small, output_dir=out, keep_company=True)
    files, summary = read_published_report(spark, out)
    assert files[0][0] == ["company_id", *REPORT_HEADER]
    assert summary["recommendations"] == text_service.UNAVAILABLE_NOTICE


def test_empty_report_still_writes_header_and_requests_advice(
    spark, small, tmp_path, out
):
    source = make_source(
        tmp_path / "source",
        small,
        customer_tx_weekly=[(1, 1, "2025-08-17", 30, 3000, 10, 300)],
    )
    service = make_recording_service(tmp_path / "calls", fails_for="- last12weeks_")
    assert (
        at_risk.next_week_at_risk(
            spark, source, output_dir=out, service=service
        ).collect()
        == []
    )
    files, summary = read_published_report(spark, out)
    assert files == [[REPORT_HEADER]]
    assert (
        summary["churn_count"],
        summary["top_factor_1"],
        summary["top_factor_2"],
    ) == (0, "N/A", "N/A")
    assert summary["recommendations"] == "Error generating recommendations: too slow"


@pytest.mark.parametrize("job", [at_risk.next_week_at_risk, at_risk.at_risk_summary])
def test_empty_window_raises_insufficient_data_error(spark, small, job):
    with pytest.raises(InsufficientDataError, match="no row dated"):
        job(spark, small, as_of=datetime(2040, 1, 1))


def test_score_rows_raises_on_missing_feature_column(spark, small, tmp_path):
    df = read_table(spark, small, SCORING_ROWS_TABLE)
    df.drop("avg_order_total_weekly").write.parquet(f"{tmp_path}/scoring_rows.parquet")
    with pytest.raises(ValueError, match="avg_order_total_weekly"):
        scoring.score_rows(spark, str(tmp_path), model_dir=small)


def test_result_records_include_advice_exactly_when_churn_is_predicted(spark, small):
    predictions_df = (
        scoring.score_rows(spark, small).select("row_id", PREDICTION).dropna()
    )
    results = {
        row.row_id: json.loads(row.result)
        for row in steps.result_records(spark, small).collect()
    }
    assert {row_id: result[PREDICTION] for row_id, result in results.items()} == dict(
        predictions_df.collect()
    )
    assert all(
        bool(result["recommendations"]) == result[PREDICTION]
        for result in results.values()
    )


def test_restart_requests_only_failed_or_uncached_prompts(
    spark, lifetime_model, tmp_path, out
):
    lapsed_rows = [
        (n, "same", 400.0 + n % 20, 0.0, 0.0, 0.0, 0.0, None) for n in range(200)
    ]
    skipped_rows = [
        (200, "loyal", 2.0, 2.0, 8.0, 90.0, 360.0, None),
        (201, "gap", None, 0.0, 0.0, 0.0, 0.0, None),
    ]
    df = create_df(spark, SCORING_ROWS_TABLE, lapsed_rows + skipped_rows)

    def run_advice(run_name: str, fails_for: str | None = None):
        client = advice.CachedAdviceClient(
            Store(spark, out),
            make_recording_service(tmp_path / run_name, fails_for),
            prompts_per_wave=10,
        )
        return client.advise(df, "row_id", lifetime_model).toPandas()

    with stopped_at_commit(1, after_writing=True):
        run_advice("stopped", fails_for="407.0")
    resumed_pdf = run_advice("resumed", fails_for="407.0")
    calls = read_recorded_calls(tmp_path / "stopped") + read_recorded_calls(
        tmp_path / "resumed"
    )
    successful_prompts = [prompt for prompt, *_ in calls if "407.0" not in prompt]
    assert (
        len(successful_prompts) == len(set(successful_prompts)) == 19
        and 0 < len(read_recorded_calls(tmp_path / "stopped")) < 20
    )
    assert resumed_pdf.status.value_counts().to_dict() == {
        "ok": 190,
        "failed": 10,
        "skipped": 2,
    }

    recovered_pdf = run_advice("recovered")
    assert len(read_recorded_calls(tmp_path / "recovered")) == 1
    assert recovered_pdf.recommendations.value_counts().to_dict() == {
        "Call them.": 200,
        "": 2,
    }


def test_company_prompts_are_deduplicated_and_cached_per_service(
    spark, medium, tmp_path, out
):
    for name, identity in [("first", "a"), ("again", "a"), ("other", "b")]:
        service = make_recording_service(tmp_path / name, identity=identity)
        prompts = [
            row.prompt
            for row in advice.company_recommendations(
                spark, medium, output_dir=out, service=service
            ).collect()
        ]
    assert len(prompts) > len(set(prompts))
    assert [
        len(read_recorded_calls(tmp_path / name))
        for name in ("first", "again", "other")
    ] == [len(set(prompts)), 0, len(set(prompts))]


def test_service_identity_falls_back_to_service_state():
    first_id, second_id, failing_id = (
        text_service.get_service_identity(make_digest_service(fails))
        for fails in (False, False, True)
    )
    assert first_id == second_id != failing_id


def test_in_flight_calls_do_not_exceed_concurrency_limit(spark, out):
    def slow_service(
        system: str, prompt: str, max_tokens: int, temperature: float
    ) -> str:
        start_time = time.time()
        time.sleep(0.2)
        return f"{start_time} {time.time()}"

    prompts_df = spark.range(12).withColumn("prompt", col("id").cast("string"))
    responses = (
        advice.CachedAdviceClient(Store(spark, out), slow_service, concurrency=2)
        .answer(prompts_df, "id", "role")
        .collect()
    )
    intervals = [tuple(map(float, row.recommendations.split())) for row in responses]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_live_advice_without_hosted_model_returns_notice_instead_of_cached_stub_response(
    spark, small, out
):
    advice.customer_recommendations(
        spark, small, output_dir=out, service=make_digest_service()
    )
    at_risk_df = scoring.score_rows(spark, small).where(col(PREDICTION) == 1)
    expected_df = at_risk_df.select(
        "row_id", lit(text_service.UNAVAILABLE_NOTICE), lit("unavailable")
    )
    assert_same_rows(
        advice.live_retention_advice(spark, small, output_dir=out).drop("prompt"),
        expected_df,
    )


def test_configured_service_is_called_from_executors(spark, small, tmp_path):
    # Stub the endpoint with a local file containing a canned response.
    (tmp_path / "reply.json").write_text(
        '{"choices": [{"message": {"content": " Offer a voucher. "}}]}'
    )
    session = spark.newSession()
    session.conf.set(text_service.URL_SETTING, (tmp_path / "reply.json").as_uri())
    session.conf.set(text_service.MODEL_SETTING, "a-model")
    advice_df = advice.live_retention_advice(session, small)
    assert_same_rows(
        advice_df.select("recommendations", "status").distinct(),
        [("Offer a voucher.", "ok")],
    )
    assert (
        at_risk.at_risk_summary(session, small).first().recommendations
        == "Offer a voucher."
    )


def test_customer_prompt_marks_missing_feature_values(spark):
    factors = [FeatureImportance(LIFETIME.features[0], 0.0625)]
    recency_cols = LIFETIME.features[:1]
    df = create_df(spark, "days_since_last_order bigint", [(70,)])
    partial_prompt, factors_only_prompt = df.select(
        build_customer_prompt(factors, recency_cols), build_customer_prompt(factors, [])
    ).first()
    assert (
        "- Days Since Last Order (Impact: 0.062)" in factors_only_prompt
        and "figures" not in factors_only_prompt
    )
    assert (
        "Days Since Last Order: 70.0\n" in partial_prompt
        and "Average Weekly Order Total: N/A\n" in partial_prompt
    )


def make_hosted_service(
    statuses: list[int], sent_requests: list
) -> text_service.HostedService:
    def fake_send(request, timeout):
        sent_requests.append(request)
        if (status := statuses[len(sent_requests) - 1]) != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", None, None
            )
        return io.BytesIO(
            b'{"choices": [{"message": {"content": " Offer a voucher. "}}]}'
        )

    return text_service.HostedService(
        "https://advice.invalid/chat", "a-model", backoff_seconds=0, send=fake_send
    )


def test_hosted_service_sends_generation_params_and_api_key(monkeypatch):
    # The API key is a dummy value and the HTTP exchange is stubbed.
    monkeypatch.setenv(text_service.API_KEY_ENV_VAR, "not-a-real-key")
    sent_requests = []
    assert text_service.ask(
        make_hosted_service([200], sent_requests), "role", "question"
    ) == ("Offer a voucher.", "ok")
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(sent_requests[0].data) == {
        "model": "a-model",
        "messages": [
            {"role": "system", "content": "role"},
            {"role": "user", "content": "question"},
        ],
        "max_tokens": 300,
        "temperature": 0.7,
    }


@pytest.mark.parametrize(
    ("statuses", "outcome"),
    [([429, 503, 200], "ok"), ([500] * 3, "failed"), ([401], "failed")],
)
def test_hosted_service_retries_only_transient_errors(statuses, outcome):
    sent_requests = []
    assert (
        text_service.ask(
            make_hosted_service(statuses, sent_requests), "role", "question"
        ).status
        == outcome
    )
    assert len(sent_requests) == len(statuses)
