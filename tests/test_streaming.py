"""Tests for streaming jobs: failure recovery, restarts and late-arriving data."""

import random
import threading
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from churn_spark.domain import PROBABILITY
from churn_spark.plans import streams, streams_sql
from churn_spark.sources.store import Store
from churn_spark.sources.tables import FEED_TABLE, REQUESTS_TABLE, UPLOADS_TABLE
from churn_spark.streaming import lapses
from churn_spark.streaming.lapses import LapseAlertJob
from churn_spark.streaming.orders import WeeklyTableJob
from churn_spark.streaming.requests import read_quarantined_requests
from churn_spark.streaming.uploads import UploadScorer
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    AS_OF,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_source,
    stopped_at_commit,
)


@pytest.fixture(scope="module")
def tables() -> dict:
    return generate_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def source(tables, small, tmp_path_factory) -> str:
    return make_source(tmp_path_factory.mktemp("source"), small, **tables)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def write_to_inbox(inbox: str, table: str, rows: list[tuple]) -> None:
    pq.write_table(
        create_arrow_table(table, rows),
        Path(inbox, f"{len(list(Path(inbox).iterdir()))}.parquet"),
    )


def order(
    tx_id: int, placed_at: str | None, amount: float = 100, customer_id: int | None = 1
) -> tuple:
    return tx_id, 1, customer_id, placed_at, amount, 0, 10, AS_OF


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_score_uploads, UPLOADS_TABLE),
        (streams.stream_request_monitor, REQUESTS_TABLE),
        (streams.stream_weekly_upsert, FEED_TABLE),
        (streams.stream_at_risk, FEED_TABLE),
        (streams.stream_lifetime_risk, FEED_TABLE),
        (streams.stream_lapse_alerts, FEED_TABLE),
    ],
)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, tables, source, inbox, out, job, table
):
    write_to_inbox(inbox, table, tables[table][0::3])
    with stopped_at_commit(
        2 if job is streams.stream_at_risk else 1, after_writing=True
    ):
        job(spark, source, inbox=inbox, output_dir=out)
    write_to_inbox(inbox, table, tables[table][1::3])
    with stopped_at_commit():
        job(spark, source, inbox=inbox, output_dir=out)
    write_to_inbox(inbox, table, tables[table][2::3])
    statement = getattr(streams_sql, job.__name__.upper())
    assert_matches_sql(
        job(spark, source, inbox=inbox, output_dir=out), source, statement
    )
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_score, REQUESTS_TABLE),
        (streams.stream_lifetime_risk, FEED_TABLE),
    ],
)
def test_first_run_with_empty_inbox_returns_no_rows(
    spark, tables, source, inbox, out, job, table
):
    assert job(spark, source, inbox=inbox, output_dir=out).collect() == []
    write_to_inbox(inbox, table, tables[table])
    statement = getattr(streams_sql, job.__name__.upper())
    assert_matches_sql(
        job(spark, source, inbox=inbox, output_dir=out), source, statement
    )


def test_job_leaves_session_config_unchanged(spark, source):
    original_conf = spark.conf.getAll
    streams.stream_lapse_alerts(spark, source)
    assert spark.conf.getAll == original_conf


def test_replayed_batch_does_not_duplicate_responses(spark, tables, source, inbox, out):
    write_to_inbox(inbox, REQUESTS_TABLE, tables[REQUESTS_TABLE][0::2])
    streams.stream_score(spark, source, inbox=inbox, output_dir=out)
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in Path(out, "checkpoints/answers/commits").iterdir():
        commit_file.unlink()
    write_to_inbox(inbox, REQUESTS_TABLE, tables[REQUESTS_TABLE][1::2])
    responses = streams.stream_score(spark, source, inbox=inbox, output_dir=out)
    assert_matches_sql(responses, source, streams_sql.STREAM_SCORE)
    quarantined_rows = read_quarantined_requests(Store(spark, out)).collect()
    assert responses.count() + len(quarantined_rows) == len(set(tables[REQUESTS_TABLE]))
    assert all(row.invalid_fields for row in quarantined_rows)


@pytest.mark.parametrize("stop", [2, 3])
def test_interrupted_model_rollover_preserves_existing_responses(
    spark, source, out, stop
):
    with stopped_at_commit(stop):
        streams.stream_model_rollover(spark, source, output_dir=out)
    original_files = {
        path: path.read_bytes() for path in Path(out, "answers").rglob("*.parquet")
    }
    for _ in range(2):
        responses = streams.stream_model_rollover(spark, source, output_dir=out)
        assert_matches_sql(responses, source, streams_sql.STREAM_MODEL_ROLLOVER)
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )


def test_each_upload_is_scored_or_rejected_and_commit_size_is_constant(
    spark, tables, source, inbox, out
):
    for start in range(3):
        write_to_inbox(inbox, UPLOADS_TABLE, tables[UPLOADS_TABLE][start::3])
    status_df = streams.stream_score_uploads(
        spark, source, inbox=inbox, files_per_batch=1, output_dir=out
    )
    scored_ids = [
        (int(path.parent.name.removeprefix("upload_id=")),)
        for path in Path(out, "scored").rglob("*.csv")
    ]
    assert_same_rows(scored_ids, status_df.filter("accepted").select("upload_id"))
    rejected_df = UploadScorer(Store(spark, out), model=None).committed("rejected")
    assert_same_rows(
        rejected_df.select("upload_id"),
        status_df.filter("not accepted").select("upload_id"),
    )
    commit_sizes = [
        path.stat().st_size for path in Path(out, "_commits").glob("*.json")
    ]
    assert commit_sizes == commit_sizes[:1] * 3


def test_redelivered_orders_are_counted_and_quarantined_once(spark, inbox, out):
    for rows in (
        [order(1, "2025-08-18")],
        [order(2, None)],
        [order(1, "2025-08-18"), order(2, None)],
    ):
        write_to_inbox(inbox, FEED_TABLE, rows)
    job = WeeklyTableJob(Store(spark, out))
    assert [row.order_count for row in job.run(inbox, files_per_batch=1).collect()] == [
        1
    ]
    assert_same_rows(job.quarantine().select("tx_id", "reason"), [(2, "missing_time")])
    assert job.store.notes["batch_no"] == 2


def test_at_risk_stream_adds_and_removes_customers(spark, small, tmp_path, inbox, out):
    source = make_source(
        tmp_path / "source",
        small,
        customer_tx_weekly=[(1, 1, "2025-08-17", 1, 10, 0, 1)],
    )

    def get_at_risk_ids() -> list[int]:
        customers = streams.stream_at_risk(spark, source, inbox=inbox, output_dir=out)
        return sorted(row.customer_id for row in customers.collect())

    assert get_at_risk_ids() == [1]
    write_to_inbox(
        inbox,
        FEED_TABLE,
        [
            order(0, "2025-08-20", 5, customer_id=2),
            *(order(n, "2025-08-20") for n in range(1, 12)),
        ],
    )
    assert get_at_risk_ids() == [2]
    with pytest.raises(ValueError, match="another window"):
        streams.stream_at_risk(
            spark, source, inbox=inbox, output_dir=out, as_of=datetime(2025, 8, 31)
        )


def test_restart_with_later_as_of_rescores_inactive_customers(spark, small, inbox, out):
    write_to_inbox(
        inbox, FEED_TABLE, [order(day, f"2025-08-{day:02d}") for day in range(1, 24, 4)]
    )
    current_row, next_year_row = (
        streams.stream_lifetime_risk(
            spark, small, inbox=inbox, output_dir=out, as_of=as_of
        ).first()
        for as_of in (AS_OF, datetime(2026, 8, 24))
    )
    assert current_row.order_count == next_year_row.order_count == 6
    assert current_row[PROBABILITY] < 0.5 < next_year_row[PROBABILITY]


def test_lapse_alert_is_raised_closed_and_retracted(spark, inbox, out):
    def collect_alerts(as_of: datetime) -> list[tuple]:
        return [
            row[2:]
            for row in LapseAlertJob(Store(spark, out), as_of).run(inbox).collect()
        ]

    ordered_at = datetime(2025, 1, 1)
    lapsed_at = datetime(2025, 4, 2)
    returned_at = datetime(2025, 6, 1)
    write_to_inbox(inbox, FEED_TABLE, [order(1, "2025-01-01")])
    assert collect_alerts(datetime(2025, 4, 1, 23, 59)) == []
    assert collect_alerts(lapsed_at) == [(ordered_at, lapsed_at, None)]
    write_to_inbox(inbox, FEED_TABLE, [order(2, "2025-06-01")])
    assert collect_alerts(AS_OF) == [(ordered_at, lapsed_at, returned_at)]
    write_to_inbox(inbox, FEED_TABLE, [order(3, "2025-03-15")])
    assert collect_alerts(AS_OF) == []


def test_state_is_bucketed_and_only_changed_customers_are_rewritten(
    spark, inbox, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(lapses, "_STATE_BUCKETS", 3)
    rng, first_id = random.Random(0), 2**60
    orders = [
        (
            n,
            n % 2,
            first_id + rng.randrange(40),
            AS_OF - timedelta(days=13 * rng.randrange(60)),
            5,
            0,
            0,
            AS_OF,
        )
        for n in range(600)
    ]
    backdated_order = (600, 1, first_id + 1, datetime(2020, 1, 1), 5, 0, 0, AS_OF)
    for batch in (orders[:300], orders[300:], [*orders, backdated_order]):
        write_to_inbox(inbox, FEED_TABLE, batch)
        alerts = LapseAlertJob(Store(spark, out), AS_OF).run(inbox)
    full_source = make_source(
        tmp_path / "all", customer_tx_feed=[*orders, backdated_order]
    )
    assert_matches_sql(alerts, full_source, streams_sql.STREAM_LAPSE_ALERTS)
    rewritten_df = spark.read.parquet(Store(spark, out).folders()["alerts"][-1])
    assert_same_rows(
        rewritten_df.select("company_id", "customer_id").distinct(),
        [backdated_order[1:3]],
    )
    assert (
        spark.read.format("statestore").load(f"{out}/checkpoints/alerts").count() == 3
    )


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, inbox, out):
    def write_file_then_stop_queries() -> None:
        write_to_inbox(inbox, FEED_TABLE, [order(1, "2025-01-01")])
        deadline = time.monotonic() + 120
        while not Store(spark, out).version and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    threading.Thread(target=write_file_then_stop_queries).start()
    assert (
        LapseAlertJob(Store(spark, out), AS_OF)
        .run(inbox, every="200 milliseconds")
        .count()
        == 1
    )
