"""Versioned storage for job output, with atomic commits.

A job writes new directories alongside the existing ones, then adds a numbered commit file that lists
the active directories. Readers use the latest commit, so a job that fails midway leaves the previous
output intact. Nothing is ever overwritten or deleted. A store supports one writer at a time.
A concurrent writer fails on commit, but object stores lack atomic rename, so two simultaneous commits
may both succeed there and the scheduler must prevent overlapping runs.
"""

import copy
import json
import logging
import operator
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, rank
from pyspark.sql.types import StructType

from churn_spark.session import new_scratch_path
from churn_spark.sources.files import FileSystem

log = logging.getLogger(__name__)

# To keep reads cheap, change directories are compacted into one when there are this many. The base table is
# rewritten only when the changes reach the fraction of its rows below, which bounds write amplification.
MAX_CHANGE_FOLDERS = 16
_REWRITE_AT_SHARE = 0.25

_REMOVED = "_removed"
_VERSION = "_version"


class Store:
    """A collection of named datasets under one root directory, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._commits = FileSystem(spark, f"{self.root}/_commits")
        latest_commit = self._commits.last_match("[0-9]*.json")
        initial_state = {"version": 0, "notes": {}, "datasets": {}}
        self._state = (
            json.loads(self._commits.read_text(latest_commit))
            if latest_commit
            else initial_state
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def notes(self) -> dict:
        """Metadata that jobs have recorded with their commits, such as the last applied batch id."""
        return self._state["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._state["datasets"]

    def folders(self) -> dict[str, list[str]]:
        """Return the active directories of each dataset, excluding superseded ones."""
        return {
            name: [
                f"{self.root}/{part['folder']}"
                for part in dataset["parts"] + dataset["changes"]
            ]
            for name, dataset in self._state["datasets"].items()
        }

    def path(self, name: str) -> str:
        """Return the path of a dataset that is stored in a single directory."""
        (path,) = self.folders()[name]
        return path

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(
                f"Nothing named {name!r} has been committed under {self.root}"
            )
        if "schema" not in self._state["datasets"][name]:
            raise TypeError(
                f"{name!r} is not a table; its files are in {self.path(name)}"
            )
        return _read_dataset(self, self._state["datasets"][name])

    @contextmanager
    def commit(self, **notes) -> Iterator["Commit"]:
        """Open a transaction whose writes become visible when the block exits without an error."""
        state = copy.deepcopy(self._state)
        state["version"] += 1
        state["notes"].update(notes)
        commit = Commit(self, state)
        yield commit
        if not commit.is_abandoned:
            state_json = json.dumps(state, indent=1, default=str)
            self._commits.create_text(f"{state['version']:010d}.json", state_json)
            self._state = json.loads(state_json)
            log.info("Committed version %d of %s", self.version, self.root)


class Commit:
    """The pending changes to a store."""

    def __init__(self, store: Store, state: dict):
        self._store = store
        self._version = state["version"]
        self._datasets = state["datasets"]
        self.notes = state["notes"]
        self.is_abandoned = False

    def abandon(self) -> None:
        """Abort the commit, leaving the store unchanged."""
        self.is_abandoned = True

    def new_folder(self, name: str) -> str:
        """Return a new directory path whose contents will replace the dataset. The caller may write any format."""
        part = self._new_part(name)
        self._datasets[name] = {"parts": [part], "changes": []}
        return f"{self._store.root}/{part['folder']}"

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the dataset with ``rows`` and return them, read back from storage."""
        self._datasets.pop(name, None)
        return self.append(name, rows, partition_by)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``rows`` and return only those, read back from storage. The first write sets the partitioning."""
        dataset = self._datasets.setdefault(
            name,
            {
                "schema": rows.schema.toDDL(),
                "partition_by": partition_by,
                "parts": [],
                "changes": [],
            },
        )
        part = self._write(name, rows, dataset["partition_by"])
        dataset["parts"].append(part)
        return _read_dataset(self._store, {**dataset, "parts": [part], "changes": []})

    def replace_where(
        self, name: str, rows: DataFrame, condition: str, partition_by: str
    ) -> None:
        """Replace the stored rows that match a SQL ``condition`` on the partition column with ``rows``."""
        for part in self._datasets.get(name, {}).get("parts", []):
            part["except"].append(condition)
        self.append(name, rows, partition_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: Column | None = None,
    ) -> None:
        """Upsert ``rows`` on a non-null ``key``, writing only those rows (merge-on-read).

        Rows for which ``remove`` is true act as tombstones and delete their key from the dataset.
        """
        is_removed = lit(False) if remove is None else coalesce(remove, lit(False))
        if name not in self._datasets:
            self.replace(name, rows.filter(~is_removed))
            return
        dataset = self._datasets[name]
        dataset["key"] = list(key)
        changes_df = rows.withColumns(
            {_REMOVED: is_removed, _VERSION: lit(self._version)}
        )
        dataset["changes"].append(self._write(name, changes_df, None))
        if len(dataset["changes"]) >= MAX_CHANGE_FOLDERS:
            self._combine_changes(name, dataset)

    def _combine_changes(self, name: str, dataset: dict) -> None:
        dataset["changes"] = [
            self._write(name, _read_latest_changes(self._store, dataset), None)
        ]
        n_base_rows = _read_dataset(self._store, {**dataset, "changes": []}).count()
        if (
            _read_latest_changes(self._store, dataset).count()
            >= _REWRITE_AT_SHARE * n_base_rows
        ):
            self.replace(
                name, _read_dataset(self._store, dataset), dataset["partition_by"]
            )

    def _new_part(self, name: str) -> dict:
        return {
            "folder": f"{name}/v{self._version}-{uuid.uuid4().hex[:8]}",
            "except": [],
        }

    def _write(self, name: str, rows: DataFrame, partition_by: str | None) -> dict:
        part = self._new_part(name)
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        writer = (
            rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else rows.write
        )
        writer.parquet(f"{self._store.root}/{part['folder']}")
        return part


def _scan_parts(store: Store, parts: list[dict], schema: str) -> DataFrame:
    return store.spark.read.schema(schema).parquet(
        *[f"{store.root}/{part['folder']}" for part in parts]
    )


def _read_latest_changes(store: Store, dataset: dict) -> DataFrame:
    """Return the rows from the latest upsert of each changed key."""
    changes_df = _scan_parts(
        store,
        dataset["changes"],
        f"{dataset['schema']}, {_REMOVED} boolean, {_VERSION} int",
    )
    if len(dataset["changes"]) == 1:
        return changes_df
    version_rank = rank().over(
        Window.partitionBy(*dataset["key"]).orderBy(desc(_VERSION))
    )
    return (
        changes_df.withColumn("_age", version_rank)
        .filter(col("_age") == 1)
        .drop("_age")
    )


def _read_dataset(store: Store, dataset: dict) -> DataFrame:
    schema = dataset["schema"]

    def read_active_rows(part: dict) -> DataFrame:
        is_replaced = reduce(operator.or_, map(expr, part["except"]), lit(False))
        return _scan_parts(store, [part], schema).filter(~is_replaced.eqNullSafe(True))

    if dataset["partition_by"]:
        df = reduce(DataFrame.unionByName, map(read_active_rows, dataset["parts"]))
    else:
        df = _scan_parts(store, dataset["parts"], schema)
    if dataset["changes"]:
        unchanged_df = df.join(
            _scan_parts(store, dataset["changes"], schema), dataset["key"], "left_anti"
        )
        df = unchanged_df.unionByName(
            _read_latest_changes(store, dataset)
            .filter(~col(_REMOVED))
            .select(*df.columns)
        )
    return df.select(*StructType.fromDDL(schema).names)


def get_output_store(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> Store:
    """Return the store at ``output_dir``, defaulting to a new scratch store in the shared directory."""
    return Store(spark, output_dir or new_scratch_path(spark, purpose))
