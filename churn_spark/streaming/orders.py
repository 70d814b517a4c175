"""Streaming jobs over the order feed.

Running aggregates are held in Spark's state store. Each micro-batch emits, scores and writes only the
keys it updates, so its cost scales with the batch size rather than the table size.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from churn_spark.domain import (
    CUSTOMER_KEY,
    PREDICTION,
    WEEK_KEY,
    WINDOW_FEATURE_BY_MEASURE,
)
from churn_spark.functions.dates import window_start
from churn_spark.models.model import Model
from churn_spark.models.scoring import score
from churn_spark.operators import features, rollups
from churn_spark.sources.store import Commit, Store
from churn_spark.sources.tables import FEED_TABLE, SCHEMAS, WEEKLY_TABLE
from churn_spark.streaming.job import StreamJob


class WeeklyTableJob(StreamJob):
    """Incrementally updates the weekly table, and quarantines orders missing a customer or a timestamp."""

    table = FEED_TABLE

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        weekly_totals = rollups.aggregate_orders_by_week(rollups.clean_orders(stream))
        return {
            "weeks": self._on_each_batch(
                weekly_totals,
                lambda commit, batch_df: commit.upsert(
                    WEEKLY_TABLE, batch_df, WEEK_KEY
                ),
            ),
            "quarantine": self._to_files(
                rollups.unattributable_orders(stream), "quarantine"
            ),
        }

    def result(self) -> DataFrame:
        return self.store.read(WEEKLY_TABLE)

    def quarantine(self) -> DataFrame:
        quarantined_orders = self.spark.read.schema(
            f"{SCHEMAS[FEED_TABLE]}, reason string"
        ).parquet(f"{self.store.root}/quarantine")
        return rollups.deduplicate_orders(quarantined_orders)


class AtRiskJob(StreamJob):
    """Maintains the at-risk list, bootstrapping from the weekly table and rescoring customers as orders arrive.

    The sums are specific to one window and the list to one model, so a new week or model requires a new store.
    """

    table = FEED_TABLE

    def __init__(
        self, store: Store, weekly_df: DataFrame, model: Model, as_of: datetime
    ):
        super().__init__(store)
        self.model, self.as_of = model, as_of
        scoring_config = {
            "window_start": window_start(as_of).isoformat(),
            "model": model.fingerprint,
        }
        if "starting_sums" not in store:
            with store.commit(basis=scoring_config) as commit:
                commit.replace(
                    "starting_sums",
                    features.aggregate_trailing_window(weekly_df, as_of),
                )
        elif store.notes["basis"] != scoring_config:
            raise ValueError(
                f"{store.root} holds the list for another window or model: {store.notes['basis']}"
            )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Load the initial sums as a second stream, so they are read once and then held in the state store.
        reader = self.spark.readStream.schema(self.store.read("starting_sums").schema)
        measure_by_feature = {
            feature: measure for measure, feature in WINDOW_FEATURE_BY_MEASURE.items()
        }
        initial_sums = reader.parquet(
            self.store.path("starting_sums")
        ).withColumnsRenamed(measure_by_feature)
        weekly_rows = rollups.as_weekly_rows(
            stream.filter(rollups.has_required_order_fields()), "tx_id"
        )
        orders = rollups.deduplicate_orders(
            features.filter_trailing_weeks(weekly_rows, self.as_of)
        ).select(*initial_sums.columns)
        window_sums = (
            initial_sums.unionByName(orders)
            .groupBy(*CUSTOMER_KEY)
            .agg(*features.window_sum_exprs())
        )
        return {
            "at_risk": self._on_each_batch(
                score(features.cast_money_to_double(window_sums), self.model),
                self._update,
            )
        }

    @staticmethod
    def _update(commit: Commit, rescored_df: DataFrame) -> None:
        commit.upsert(
            "at_risk", rescored_df, CUSTOMER_KEY, remove=~col(PREDICTION).eqNullSafe(1)
        )

    def result(self) -> DataFrame:
        return self.store.read("at_risk").drop(PREDICTION)


class LifetimeRiskJob(StreamJob):
    """Incrementally updates each customer's lifetime summary and churn score.

    Recency changes even without new orders, so starting with a different ``as_of`` or model first rescores everyone.
    """

    table = FEED_TABLE

    def __init__(self, store: Store, model: Model, as_of: datetime):
        super().__init__(store)
        self.model, self.as_of = model, as_of
        self._basis = {"as_of": as_of.isoformat(), "model": model.fingerprint}
        if "risks" in store and store.notes["basis"] != self._basis:
            with store.commit(basis=self._basis) as commit:
                commit.replace("risks", self._scored(store.read("risks")))

    def _scored(self, summary_df: DataFrame) -> DataFrame:
        return score(
            features.with_lifetime_features(summary_df, self.as_of), self.model
        ).drop(*self.model.features)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        risk_scores = self._scored(
            rollups.summarise_orders(rollups.clean_orders(stream))
        )
        return {"risks": self._on_each_batch(risk_scores, self._update)}

    def _update(self, commit: Commit, rescored_df: DataFrame) -> None:
        commit.upsert("risks", rescored_df, CUSTOMER_KEY)
        commit.notes["basis"] = self._basis

    def result(self) -> DataFrame:
        return self.store.read("risks")
