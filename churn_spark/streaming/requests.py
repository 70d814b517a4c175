"""Streaming jobs over JSON scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from churn_spark.domain import PREDICTION, PROBABILITY
from churn_spark.functions.dates import hour_start
from churn_spark.models.model import Model
from churn_spark.models.scoring import score
from churn_spark.operators.requests import distinct_requests
from churn_spark.sources.store import Store
from churn_spark.sources.tables import REQUESTS_TABLE
from churn_spark.streaming.job import StreamJob

_RESPONSE_SCHEMA = (
    f"request_id bigint, received_at timestamp_ntz, model_name string, {PROBABILITY} double, "
    f"{PREDICTION} int, invalid_fields string, outcome string"
)


def _read_responses(store: Store, outcome: str) -> DataFrame:
    return (
        store.spark.read.schema(_RESPONSE_SCHEMA)
        .parquet(f"{store.root}/answers")
        .filter(col("outcome") == outcome)
    )


def read_scored_requests(store: Store) -> DataFrame:
    """Read the valid requests scored by a :class:`RequestScorer`."""
    return _read_responses(store, "scored").drop("invalid_fields", "outcome")


def read_quarantined_requests(store: Store) -> DataFrame:
    """Read the requests quarantined by a :class:`RequestScorer`, with their invalid fields."""
    return _read_responses(store, "quarantined").select(
        "request_id", "received_at", "invalid_fields"
    )


class _RequestJob(StreamJob):
    table = REQUESTS_TABLE

    def __init__(self, store: Store, model: Model):
        super().__init__(store)
        self.model = model

    def _scored_once(self, requests: DataFrame) -> DataFrame:
        return score(distinct_requests(requests, self.model.features), self.model)


class RequestScorer(_RequestJob):
    """Scores each request exactly once, and quarantines invalid requests.

    The state holds only the processed request IDs, so the job can be restarted with a different model.
    Existing responses are left unchanged, and each records the model that produced it.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        responses = self._scored_once(stream).select(
            "request_id",
            "received_at",
            lit(self.model.name).alias("model_name"),
            PROBABILITY,
            PREDICTION,
            "invalid_fields",
            when(col("is_valid"), "scored").otherwise("quarantined").alias("outcome"),
        )
        return {"answers": self._to_files(responses, "answers").partitionBy("outcome")}

    def result(self) -> DataFrame:
        return read_scored_requests(self.store)


class RequestMonitor(_RequestJob):
    """Maintains hourly metrics: request volume, redeliveries, and invalid and flagged request counts."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Every row counts as a delivery, and the first row for each ID also counts as a request.
        requests = self._scored_once(stream).select(
            "received_at", "is_valid", PROBABILITY, PREDICTION
        )
        requests_and_deliveries = requests.unionByName(
            stream.select("received_at"), allowMissingColumns=True
        )
        n_requests = count("is_valid")
        n_deliveries = count_if(col("is_valid").isNull())
        hourly_metrics = requests_and_deliveries.groupBy(
            hour_start(col("received_at")).alias("hour_start")
        ).agg(
            n_requests.alias("n_requests"),
            (n_deliveries - n_requests).alias("n_copies"),
            count_if(~col("is_valid")).alias("n_invalid"),
            count_if(col(PREDICTION) == 1).alias("n_flagged"),
            avg(PROBABILITY).alias("mean_probability"),
        )
        return {
            "hours": self._on_each_batch(
                hourly_metrics,
                lambda commit, batch_df: commit.upsert(
                    "hours", batch_df, ["hour_start"]
                ),
            )
        }

    def result(self) -> DataFrame:
        return self.store.read("hours")
