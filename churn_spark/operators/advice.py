"""Retention recommendations for flagged rows. Prompts are deduplicated so that each is sent only once."""

import hashlib
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, when

from churn_spark.domain import PREDICTION
from churn_spark.functions.prompts import build_customer_prompt
from churn_spark.models.model import Model
from churn_spark.operators.joins import salted_left_join
from churn_spark.sources.text_service import (
    UNAVAILABLE,
    UNAVAILABLE_NOTICE,
    TextService,
    ask,
    get_service_identity,
)

SKIPPED = "skipped"

# Default limit on concurrent requests to the text service.
DEFAULT_CONCURRENCY = 64


def with_prompts(scored_df: DataFrame, model: Model) -> DataFrame:
    """Add a ``prompt`` column, populated for flagged rows and an empty string otherwise."""
    prompt = when(
        col(PREDICTION) == 1,
        build_customer_prompt(model.top_factors, scored_df.columns),
    ).otherwise("")
    return scored_df.withColumn("prompt", prompt)


def with_prompt_hash(
    df: DataFrame, service: TextService, system_prompt: str
) -> DataFrame:
    """Add ``prompt_id``, a hash of the inputs that determine a response: service, system prompt and prompt."""
    config_hash = hashlib.sha256(
        repr((get_service_identity(service), system_prompt)).encode()
    ).hexdigest()
    return df.withColumn(
        "prompt_id",
        when(col("prompt") != "", sha2(concat(lit(config_hash), "prompt"), 256)),
    )


def with_fallback_recommendations(df: DataFrame) -> DataFrame:
    """Add fallback ``recommendations`` and ``status`` columns for when no text service is available."""
    has_prompt = col("prompt") != ""
    notice = when(has_prompt, UNAVAILABLE_NOTICE).otherwise("")
    status = when(has_prompt, UNAVAILABLE).otherwise(SKIPPED)
    return df.withColumns({"recommendations": notice, "status": status})


def distinct_prompts(df: DataFrame) -> DataFrame:
    return (
        df.filter(col("prompt_id").isNotNull()).select("prompt_id", "prompt").distinct()
    )


def fetch_recommendations(
    prompts_df: DataFrame, service: TextService, system_prompt: str, concurrency: int
) -> DataFrame:
    """Call the text service for each ``prompt`` and add ``recommendations`` and the request ``status``.

    At most ``concurrency`` requests are in flight at once. Every evaluation of the result calls the
    service again, so write it once and read it back.
    """
    calls_per_task = math.ceil(
        concurrency / prompts_df.sparkSession.sparkContext.defaultParallelism
    )

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                responses = list(
                    pool.map(
                        partial(ask, service, system_prompt),
                        batch["prompt"].to_pylist(),
                    )
                )
                texts = pa.array(
                    [response.recommendations for response in responses], pa.string()
                )
                statuses = pa.array(
                    [response.status for response in responses], pa.string()
                )
                yield batch.append_column("recommendations", texts).append_column(
                    "status", statuses
                )

    schema = f"{prompts_df.schema.toDDL()}, recommendations string, status string"
    return prompts_df.repartition(concurrency // calls_per_task).mapInArrow(
        call_service, schema
    )


def join_recommendations(
    df: DataFrame, responses_df: DataFrame, row_key: str
) -> DataFrame:
    """Join ``recommendations`` and ``status`` on ``prompt_id``. Rows without a prompt get status ``skipped``.

    Single-order customers share a few prompts, which skews the join key, so the join is salted.
    """
    has_prompt = col("prompt_id").isNotNull()
    joined_df = salted_left_join(
        df.filter(has_prompt), responses_df, "prompt_id", spread_by=row_key
    )
    skipped_df = df.filter(~has_prompt).withColumns(
        {"recommendations": lit(""), "status": lit(SKIPPED)}
    )
    return skipped_df.unionByName(joined_df).drop("prompt_id")
