"""Base class for streaming jobs: file source, checkpointing and exactly-once commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from churn_spark.sources.store import Commit, Store
from churn_spark.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000

_NO_BATCH_ID = -1
# State is unbounded without a watermark, so use RocksDB to keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. Values already set on the session take precedence.

    Queries started inside the block copy the configuration, so they keep these settings after it exits.
    """
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            previous = spark.conf.get(name, None)
            stack.callback(
                *(
                    (spark.conf.set, name, previous)
                    if previous
                    else (spark.conf.unset, name)
                )
            )
            spark.conf.set(name, value)
        yield


class StreamJob(ABC):
    """A streaming job that keeps its output and checkpoints in one store. Reruns resume from the checkpoints."""

    table: ClassVar[str]

    def __init__(self, store: Store):
        self.spark, self.store = store.spark, store
        self._commit_no_rows: Callable[[], None] | None = None

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def run(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> DataFrame:
        """Process the files added to ``input_dir`` since the last run and return the result.

        If ``every`` is set to a trigger interval such as ``"1 minute"``, run until a query fails or is stopped.
        The first run fixes the number of state partitions to the session's number of shuffle partitions.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with ExitStack() as stack:
            queries = []
            with _use_state_store_defaults(self.spark):
                for name, writer in self.writers(reader.parquet(input_dir)).items():
                    checkpoint_dir = f"{self.store.root}/checkpoints/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_dir
                        )
                    )
                    stack.callback(queries[-1].stop)
            # Poll the queries in turn so that a failure in one is raised even while others are still running.
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        if self._commit_no_rows and "batch_no" not in self.store.notes:
            # No input yet: commit an empty batch so that readers find empty tables rather than missing ones.
            self._commit_no_rows()
        return self.result()

    def _on_each_batch(
        self, stream: DataFrame, process_batch: Callable[[Commit, DataFrame], None]
    ) -> DataStreamWriter:
        """Return an idempotent writer that commits once per micro-batch and skips batches replayed on restart."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.store.commit(batch_no=batch_id) as commit:
                process_batch(commit, batch_df)

        def commit_if_new(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self.store.notes.get("batch_no", _NO_BATCH_ID):
                commit_batch(batch_df, batch_id)
            else:
                # The output is already committed, but Spark only saves a batch's state if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        self._commit_no_rows = lambda: commit_batch(
            self.spark.createDataFrame([], stream.schema), _NO_BATCH_ID
        )
        return stream.writeStream.outputMode("update").foreachBatch(commit_if_new)

    def _to_files(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends to a Parquet directory using Spark's exactly-once file sink."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.store.root}/{name}"
        )
