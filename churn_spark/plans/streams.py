"""Entry points for the streaming jobs.

Each job processes the Parquet files added to ``inbox`` since its last run with the same ``output_dir``, in
micro-batches of ``files_per_batch`` files. If ``every`` is set, it keeps polling for new files. ``inbox``
defaults to the job's table in ``source``, which may be a single file or a directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churn_spark.domain import LIFETIME, PREDICTION, PROBABILITY, WEEKLY
from churn_spark.functions.dates import current_time, timestamp_ntz_literal
from churn_spark.functions.numbers import round_score
from churn_spark.models.scoring import predict_label
from churn_spark.models.storage import ModelFolder, load_model, save_model
from churn_spark.sources.store import Store, get_output_store
from churn_spark.sources.tables import (
    REQUESTS_TABLE,
    WEEKLY_TABLE,
    read_table,
    table_path,
)
from churn_spark.streaming.job import FILES_PER_BATCH, StreamJob
from churn_spark.streaming.lapses import LapseAlertJob
from churn_spark.streaming.orders import AtRiskJob, LifetimeRiskJob, WeeklyTableJob
from churn_spark.streaming.requests import (
    RequestMonitor,
    RequestScorer,
    read_scored_requests,
)
from churn_spark.streaming.uploads import UploadScorer

DEFAULT_ROLLOVER_AT = datetime(2025, 8, 17)


def _run_stream_job(
    job: StreamJob,
    source: str,
    inbox: str | None,
    files_per_batch: int,
    every: str | None,
) -> DataFrame:
    # Spark's file source needs a directory or a glob. Use a glob so that single-file tables also match.
    return job.run(
        inbox or table_path(source, f"{{{job.table}}}"), files_per_batch, every
    )


def stream_score(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score requests as they arrive, producing exactly one response per valid request across restarts."""
    job = RequestScorer(
        get_output_store(spark, output_dir, "answers"),
        load_model(spark, model_dir or source, LIFETIME),
    )
    return _run_stream_job(job, source, inbox, files_per_batch, every).drop(
        "model_name"
    )


def stream_model_rollover(
    spark: SparkSession,
    source: str,
    *,
    rollover_at: datetime = DEFAULT_ROLLOVER_AT,
    old_model: str = "lifetime_linear",
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay a model rollover: stop the scoring stream at ``rollover_at``, publish the live model and restart.

    The stream serves the model found in ``<output_dir>/model`` at startup, initially ``old_model``. No
    request is lost or scored twice, and each response records the model that produced it. Once both
    phases are complete, a rerun reads no further requests from ``source``; use ``stream_score`` to resume
    from ``<output_dir>/inbox``.
    """
    models = ModelFolder(spark, model_dir or source)
    store = get_output_store(spark, output_dir, "answers")
    requests = read_table(spark, source, REQUESTS_TABLE)
    is_before_rollover = col("received_at") < timestamp_ntz_literal(rollover_at)
    serving_store = Store(spark, f"{store.root}/model")
    inbox = f"{store.root}/inbox"
    files_per_batch = max(1, requests.rdd.getNumPartitions())
    phases = [
        (models.named(old_model), is_before_rollover),
        (models.live(LIFETIME), ~is_before_rollover),
    ]
    for model, phase_filter in phases[store.version :]:
        save_model(serving_store, model)
        # Rerunning after an interruption redelivers this phase's requests; the job drops them as duplicates.
        requests.filter(phase_filter).repartition(2 * files_per_batch).write.parquet(
            inbox, mode="append"
        )
        with store.commit(served_by=model.name):
            RequestScorer(store, load_model(spark, serving_store.root, LIFETIME)).run(
                inbox, files_per_batch
            )
    rounded_probability = round_score(col(PROBABILITY))
    return read_scored_requests(store).select(
        "request_id",
        "model_name",
        rounded_probability.alias(PROBABILITY),
        predict_label(rounded_probability).alias(PREDICTION),
    )


def stream_score_uploads(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score CSV uploads as they arrive and return the ledger of accepted and rejected files."""
    job = UploadScorer(
        get_output_store(spark, output_dir, "uploads"),
        load_model(spark, model_dir or source, LIFETIME),
    )
    return _run_stream_job(job, source, inbox, files_per_batch, every)


def stream_request_monitor(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute hourly health metrics for the scoring stream. Late requests update their event-time hour."""
    job = RequestMonitor(
        get_output_store(spark, output_dir, "monitor"),
        load_model(spark, model_dir or source, LIFETIME),
    )
    return _run_stream_job(job, source, inbox, files_per_batch, every)


def stream_weekly_upsert(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert weekly aggregates from the order stream, handling redelivered and late-arriving orders."""
    job = WeeklyTableJob(get_output_store(spark, output_dir, "weekly"))
    return _run_stream_job(job, source, inbox, files_per_batch, every)


def stream_at_risk(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the at-risk list: bootstrap from the weekly table, then rescore customers as their orders arrive."""
    as_of = as_of or current_time()
    weekly = read_table(spark, source, WEEKLY_TABLE)
    model = load_model(spark, model_dir or source, WEEKLY)
    job = AtRiskJob(
        get_output_store(spark, output_dir, "at-risk"), weekly, model, as_of
    )
    return _run_stream_job(job, source, inbox, files_per_batch, every)


def stream_lifetime_risk(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's lifetime summary and churn score from the order stream."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, LIFETIME)
    job = LifetimeRiskJob(get_output_store(spark, output_dir, "risks"), model, as_of)
    return _run_stream_job(job, source, inbox, files_per_batch, every)


def stream_lapse_alerts(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Open an alert when a customer exceeds 90 days without an order, and close it on their next order."""
    as_of = as_of or current_time()
    job = LapseAlertJob(get_output_store(spark, output_dir, "lapses"), as_of)
    return _run_stream_job(job, source, inbox, files_per_batch, every)
