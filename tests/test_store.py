"""Tests for atomic commits and the shared directory setting."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull

from churn_spark.session import SHARED_DIR_SETTING, get_shared_dir
from churn_spark.sources import store as stores
from churn_spark.sources.store import Store
from tests.support import assert_same_rows, create_df, stopped_at_commit


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "k int, v string", pairs)


def test_interrupted_commit_leaves_all_datasets_unchanged(spark, rows, out):
    with Store(spark, out).commit(run=1) as commit:
        commit.replace("a", rows((1, "old")))
    with stopped_at_commit(), Store(spark, out).commit(run=2) as commit:
        commit.replace("a", rows((1, "new")))
        commit.replace("b", rows((2, "new")))
    store = Store(spark, out)
    assert (store.notes, "b" in store) == ({"run": 1}, False)
    assert_same_rows(store.read("a"), [(1, "old")])


def test_replace_preserves_existing_files_and_reader_snapshots(spark, rows, out):
    store = Store(spark, out)
    with store.commit() as commit:
        snapshot_df = commit.replace("a", rows((1, "old")))
    Path(out, "unrelated.txt").write_text("keep")
    files_before = set(Path(out).rglob("*"))
    with store.commit() as commit:
        commit.replace("a", rows())
    assert files_before < set(Path(out).rglob("*"))
    assert (snapshot_df.count(), store.read("a").count()) == (1, 0)


def test_second_concurrent_writer_fails(spark, out):
    first = Store(spark, out)
    second = Store(spark, out)
    with first.commit(writer=1):
        pass
    with pytest.raises(FileExistsError), second.commit(writer=2):
        pass
    assert Store(spark, out).notes == {"writer": 1}


@pytest.mark.parametrize(("n_bystanders", "n_folders"), [(0, 1), (100, 2)])
def test_upsert_replaces_rows_by_key_and_rewrites_table_only_for_large_changes(
    spark, rows, out, monkeypatch, n_bystanders, n_folders
):
    monkeypatch.setattr(stores, "MAX_CHANGE_FOLDERS", 3)
    unchanged_rows = [(100 + n, "z") for n in range(n_bystanders)]
    steps = [
        (
            [(1, "a"), (2, "a"), (2, "b"), (9, None), *unchanged_rows],
            [(1, "a"), (2, "a"), (2, "b")],
        ),
        ([(2, "c"), (3, "c"), (3, "d")], [(1, "a"), (2, "c"), (3, "c"), (3, "d")]),
        ([(1, None), (3, None)], [(2, "c")]),
        ([(1, "back")], [(1, "back"), (2, "c")]),
    ]
    for changes, expected in steps:
        with Store(spark, out).commit() as commit:
            commit.upsert("a", rows(*changes), ["k"], remove=isnull("v"))
        assert_same_rows(Store(spark, out).read("a"), expected + unchanged_rows)
    assert len(Store(spark, out).folders()["a"]) == n_folders


def test_reading_uncommitted_dataset_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        Store(spark, out).read("a")


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_dir_setting():
    assert (
        get_shared_dir(
            make_fake_session("yarn", {SHARED_DIR_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
            get_shared_dir(make_fake_session(master, {}))
