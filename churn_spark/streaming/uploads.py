"""Streaming job that scores uploaded CSV files."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string
from pyspark.sql.streaming import DataStreamWriter

from churn_spark.domain import PREDICTION
from churn_spark.models.model import Model
from churn_spark.operators import uploads
from churn_spark.sources.files import FileSystem
from churn_spark.sources.store import Commit, Store
from churn_spark.sources.tables import UPLOADS_TABLE
from churn_spark.streaming.job import StreamJob


class UploadScorer(StreamJob):
    """Scores uploads as they arrive, writing to ``scored`` (CSV files), ``rejected`` and ``ledger``.

    Each output has a ``batch_no=<n>/attempt=<k>`` partition per micro-batch. A commit records only the latest
    batch and the occasional aborted attempt, so its metadata does not grow with the number of batches.
    """

    table = UPLOADS_TABLE

    def __init__(self, store: Store, model: Model):
        super().__init__(store)
        self.model = model

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        scored_lines = uploads.score_lines(uploads.parse_lines(stream), self.model)
        return {"uploads": self._on_each_batch(scored_lines, self._append)}

    def _append(self, commit: Commit, scored_lines: DataFrame) -> None:
        root = self.store.root
        aborted_attempts = commit.notes.setdefault("stopped_attempts", [])
        for attempt in count():
            partition_dir = f"batch_no={commit.notes['batch_no']}/attempt={attempt}"
            if not FileSystem(self.spark, root).exists(f"ledger/{partition_dir}"):
                break
            aborted_attempts.append(partition_dir)
        count_exprs = {
            "n_scored": F.count(PREDICTION),
            "n_flagged": count_if(col(PREDICTION) == 1),
        }
        scored_lines.persist()
        try:
            uploads.validate_uploads(scored_lines, **count_exprs).write.parquet(
                f"{root}/ledger/{partition_dir}"
            )
            ledger = scored_lines.sparkSession.read.parquet(
                f"{root}/ledger/{partition_dir}"
            )
            uploads.filter_rejected_uploads(ledger).write.parquet(
                f"{root}/rejected/{partition_dir}"
            )
            uploads.write_scored_uploads(
                uploads.filter_accepted_lines(scored_lines, ledger),
                f"{root}/scored/{partition_dir}",
            )
        finally:
            scored_lines.unpersist()

    def committed(self, name: str) -> DataFrame:
        """Read the committed rows of ``ledger`` or ``rejected``, adding each batch's ``folder`` under ``scored``."""
        df = self.spark.read.parquet(f"{self.store.root}/{name}")
        partition_dir = format_string("batch_no=%d/attempt=%d", "batch_no", "attempt")
        metadata = self.store.notes
        is_committed = (col("batch_no") <= metadata["batch_no"]) & ~partition_dir.isin(
            metadata["stopped_attempts"]
        )
        return df.filter(is_committed).withColumn("folder", partition_dir)

    def result(self) -> DataFrame:
        is_accepted = (col("status") == uploads.ACCEPTED).alias("accepted")
        return self.committed("ledger").select(
            "upload_id", is_accepted, "n_records", "n_scored", "n_flagged"
        )
