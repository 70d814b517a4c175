"""Lapse alerts, derived by sessionizing each customer's orders.

A session is a maximal run of orders with no lapse between them. The end of each session yields an alert
that is either already due or becomes due if no further order arrives. Sessions only grow and merge, so
updates are idempotent and order-independent, and individual orders do not need to be stored.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lead, lit, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churn_spark.domain import CUSTOMER_KEY, MAX_IDLE_DAYS
from churn_spark.functions.dates import timestamp_ntz_literal
from churn_spark.functions.windows import customer_window
from churn_spark.operators.rollups import has_required_order_fields
from churn_spark.sources.store import Commit, Store
from churn_spark.sources.tables import FEED_TABLE
from churn_spark.streaming.job import StreamJob

LAPSE_AFTER = timedelta(days=MAX_IDLE_DAYS + 1)

# Timestamps are passed to Python as epoch microseconds to avoid time zone conversion.
_MICROSECOND = timedelta(microseconds=1)
_LAPSE = LAPSE_AFTER // _MICROSECOND
# A null company_id is encoded as a flag, because a null would coerce the whole ID column to float.
_OWNER = ["has_company", *CUSTOMER_KEY]
_SPAN_COLUMNS = [*_OWNER, "start", "end"]
_SPANS = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
# Accessing a state entry costs as much as merging thousands of sessions, so customers are hashed into buckets.
# The bucket count must not change when resuming from an existing checkpoint.
_STATE_BUCKETS = 8192


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each customer's first and last order time in fixed windows too short to contain a lapse.

    Per Arrow batch, even the busiest customer sends only four rows per year of orders to the stateful operator.
    """
    for batch in batches:
        order_micros = batch["tx_ts"].cast(pa.int64()).to_numpy()
        orders = pa.table(
            {name: batch[name] for name in _OWNER}
            | {"stretch": order_micros // _LAPSE, "time": order_micros}
        )
        spans = orders.group_by([*_OWNER, "stretch"], use_threads=False).aggregate(
            [("time", "min"), ("time", "max")]
        )
        yield from spans.drop_columns("stretch").rename_columns(
            _SPAN_COLUMNS
        ).to_batches()


def _is_customer_boundary(spans: np.ndarray) -> np.ndarray:
    return np.append(True, (spans[1:, :-2] != spans[:-1, :-2]).any(axis=1))[
        : len(spans)
    ]


def merge_sessions(spans: np.ndarray) -> np.ndarray:
    """Merge each customer's possibly overlapping spans into sessions, splitting only at lapses.

    Each row holds a customer key, a start and an end. With starts and ends sorted independently, each start
    can be compared with the previous row's end, which precedes it unless a span is still open at that point.
    """
    *key_columns, starts, ends = spans.T
    spans = spans[np.lexsort((starts, *key_columns))]
    ends = ends[np.lexsort((ends, *key_columns))]
    is_session_start = _is_customer_boundary(spans) | (
        spans[:, -2] >= np.roll(ends, 1) + _LAPSE
    )
    return np.column_stack(
        [spans[is_session_start, :-1], ends[np.roll(is_session_start, -1)]]
    )


def _filter_changed_customers(
    sessions: np.ndarray, previous_sessions: np.ndarray
) -> np.ndarray:
    """Return all sessions of customers with at least one session that is not in ``previous_sessions``."""
    current_rows, previous_rows = (
        np.frombuffer(rows.tobytes(), f"V{rows.itemsize * rows.shape[1]}").tolist()
        for rows in (sessions, previous_sessions)
    )
    is_unchanged = np.fromiter(map(set(previous_rows).__contains__, current_rows), bool)
    customer_indices = np.cumsum(_is_customer_boundary(sessions))
    return sessions[np.bincount(customer_indices, ~is_unchanged)[customer_indices] > 0]


def _update_session_state(
    _: tuple, stretches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a bucket's new spans into its session state, and emit the sessions of every changed customer."""
    sessions = previous_sessions = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, len(_SPAN_COLUMNS))
    for pdf in stretches:
        sessions = merge_sessions(
            np.concatenate([sessions, pdf.to_numpy(np.int64)[:, 1:]])
        )
    if len(changed_sessions := _filter_changed_customers(sessions, previous_sessions)):
        state.update((sessions.astype("<i8").tobytes(),))
        # Use object dtype, because Spark pads these rows with nulls, which would coerce integers to floats.
        yield pd.DataFrame(changed_sessions, columns=_SPAN_COLUMNS, dtype=object)


def _micros_to_timestamp(name: str) -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + col(name) * lit(_MICROSECOND)


class LapseAlertJob(StreamJob):
    """Maintains each customer's lapse alerts, stored with the time at which they become due.

    An alert is written as soon as the order preceding the inactivity is processed, so customers who never order
    again need no state timeout. A subsequent or late-arriving order closes, postpones or retracts the alert.
    Sessions are held in keyed state, so a micro-batch reads no stored alerts and upserts only changed customers.
    """

    table = FEED_TABLE

    def __init__(self, store: Store, as_of: datetime):
        super().__init__(store)
        self.as_of = as_of

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        company_id = col("company_id")
        orders = stream.where(has_required_order_fields()).select(
            company_id.isNotNull().cast("long").alias("has_company"),
            *CUSTOMER_KEY,
            "tx_ts",
        )
        bucket = pmod(xxhash64(*CUSTOMER_KEY), lit(_STATE_BUCKETS)).alias("bucket")
        spans = (
            orders.fillna(0, ["company_id"])
            .mapInArrow(_stretches, _SPANS)
            .select(bucket, *_SPAN_COLUMNS)
        )
        updated_sessions = spans.groupBy("bucket").applyInPandasWithState(
            _update_session_state,
            _SPANS,
            "spells binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        sessions = updated_sessions.withColumn(
            "company_id", when(col("has_company") == 1, company_id)
        )
        return {"alerts": self._on_each_batch(sessions, self._store_alerts)}

    @staticmethod
    def _store_alerts(commit: Commit, sessions: DataFrame) -> None:
        alerts = sessions.select(
            *CUSTOMER_KEY,
            _micros_to_timestamp("end").alias("last_order_at"),
            (_micros_to_timestamp("end") + LAPSE_AFTER).alias("lapsed_at"),
            lead(_micros_to_timestamp("start"))
            .over(customer_window().orderBy("start"))
            .alias("returned_at"),
        )
        commit.upsert("alerts", alerts, CUSTOMER_KEY)

    def result(self) -> DataFrame:
        """Return the alerts due by ``as_of``. An alert is still open if ``returned_at`` is null."""
        as_of_ts = timestamp_ntz_literal(self.as_of)
        returned_at = col("returned_at")
        due_alerts = self.store.read("alerts").where(col("lapsed_at") <= as_of_ts)
        return due_alerts.withColumn(
            "returned_at", when(returned_at <= as_of_ts, returned_at)
        )
