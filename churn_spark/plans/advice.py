"""Jobs that generate customer-level and company-level retention advice."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from churn_spark.domain import LIFETIME, PREDICTION, WEEKLY
from churn_spark.functions.dates import current_time
from churn_spark.functions.prompts import (
    COHORT_SYSTEM_PROMPT,
    CUSTOMER_SYSTEM_PROMPT,
    build_cohort_prompt,
)
from churn_spark.models.model import Model
from churn_spark.models.scoring import score
from churn_spark.models.storage import load_model
from churn_spark.operators import advice
from churn_spark.operators.advice import DEFAULT_CONCURRENCY
from churn_spark.operators.explain import top_features_by_group
from churn_spark.operators.reports import filter_at_risk
from churn_spark.plans.inputs import load_complete_records
from churn_spark.session import materialize, new_scratch_path
from churn_spark.sources.store import Store, get_output_store
from churn_spark.sources.tables import SCORING_ROWS_TABLE, read_table
from churn_spark.sources.text_service import OK, TextService, get_configured_service

# Responses are committed in batches, so an interruption loses at most one batch: about this many calls,
# or 1% of a larger run.
PROMPTS_PER_BATCH = 10_000
_MAX_BATCHES = 100
_RESPONSES_TABLE = "replies"


@dataclass(frozen=True)
class CachedAdviceClient:
    """Client that calls ``service`` (default: the session's configured one) and caches responses in ``store``.

    Prompts are deduplicated and sent only if no successful response from that service is cached, so a
    restart makes only the calls that failed or were never attempted.
    """

    store: Store
    service: TextService | None = None
    concurrency: int = DEFAULT_CONCURRENCY
    prompts_per_wave: int = PROMPTS_PER_BATCH

    def advise(self, df: DataFrame, key_col: str, model: Model) -> DataFrame:
        """Return each row's key and ``churn_prediction``, plus a ``prompt`` and its response for at-risk rows."""
        prompts_df = advice.with_prompts(score(df, model), model).select(
            key_col, PREDICTION, "prompt"
        )
        return self.answer(prompts_df, key_col, CUSTOMER_SYSTEM_PROMPT)

    def answer(
        self, prompts_df: DataFrame, key_col: str, system_prompt: str
    ) -> DataFrame:
        """Add ``recommendations`` and the request ``status`` for each row's ``prompt``, which may be empty."""
        service = self.service or get_configured_service(self.store.spark)
        if service is None:
            return advice.with_fallback_recommendations(prompts_df)
        prompts_df = materialize(
            advice.with_prompt_hash(prompts_df, service, system_prompt)
        )
        pending_df = advice.distinct_prompts(prompts_df)
        if _RESPONSES_TABLE in self.store:
            pending_df = pending_df.join(
                self.store.read(_RESPONSES_TABLE).filter(col("status") == OK),
                "prompt_id",
                "left_anti",
            )
        for batch_df in self._waves(materialize(pending_df)):
            responses_df = advice.fetch_recommendations(
                batch_df, service, system_prompt, self.concurrency
            )
            with self.store.commit() as commit:
                commit.upsert(
                    _RESPONSES_TABLE, responses_df.drop("prompt"), ["prompt_id"]
                )
        return advice.join_recommendations(
            prompts_df, self.store.read(_RESPONSES_TABLE), key_col
        )

    def _waves(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the pending prompts in batches.

        Multiple batches are first written out partitioned by batch, so each scans only its own prompts.
        """
        n_batches = min(
            math.ceil(pending_df.count() / self.prompts_per_wave), _MAX_BATCHES
        )
        if n_batches < 2:
            yield pending_df
            return
        staging_path = new_scratch_path(self.store.spark, "prompts")
        batched_df = pending_df.withColumn(
            "wave", pmod(xxhash64("prompt_id"), lit(n_batches))
        )
        batched_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(
            staging_path
        )
        staged_df = self.store.spark.read.schema(batched_df.schema).parquet(
            staging_path
        )
        for batch_id in range(n_batches):
            yield staged_df.filter(col("wave") == batch_id).drop("wave")


def customer_recommendations(
    spark: SparkSession,
    source: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    service: TextService | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Generate a retention prompt and advice for each at-risk scoring row, tolerating failed calls and restarts.

    ``status`` is ``ok``, ``failed``, ``unavailable`` (no service) or ``skipped`` (not at risk).
    """
    model = load_model(spark, model_dir or source, LIFETIME)
    client = CachedAdviceClient(
        get_output_store(spark, output_dir, "advice"), service, concurrency
    )
    return client.advise(read_table(spark, source, SCORING_ROWS_TABLE), "row_id", model)


def live_retention_advice(
    spark: SparkSession,
    source: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Fetch advice for each at-risk scoring row from the hosted model at ``spark.churn.advice.url``.

    If the URL is not set, no requests are made and each row gets a fallback message and status ``unavailable``.
    """
    recommendations_df = customer_recommendations(
        spark,
        source,
        model_dir=model_dir,
        output_dir=output_dir,
        concurrency=concurrency,
    )
    return filter_at_risk(recommendations_df).drop(PREDICTION)


def company_prompts(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build a strategy prompt per company from the top two contributing features for its at-risk customers."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    at_risk_df = filter_at_risk(
        score(load_complete_records(spark, source, WEEKLY, as_of), model)
    )
    return top_features_by_group(at_risk_df, model, "company_id").select(
        "company_id",
        col("n_rows").alias("churn_count"),
        build_cohort_prompt(col("features")).alias("prompt"),
    )


def company_recommendations(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    service: TextService | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Generate strategy advice for each company with at-risk customers. Identical prompts share one request."""
    as_of = as_of or current_time()
    prompts_df = company_prompts(spark, source, as_of=as_of, model_dir=model_dir)
    store = get_output_store(spark, output_dir, "company-advice")
    recommendations_df = CachedAdviceClient(store, service, concurrency).answer(
        prompts_df, "company_id", COHORT_SYSTEM_PROMPT
    )
    with store.commit() as commit:
        return commit.replace("company_advice", recommendations_df)
