"""Tests for atomic table commits and scratch directories on shared storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from fluidledger.session import run_concurrently
from fluidledger.sources import filesystem
from fluidledger.sources.scratch import materialize, scratch_folder, scratch_scope
from fluidledger.sources.store import TableStore
from tests.support.compare import collect_sorted_rows


def test_only_committed_tables_are_read(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    first_writer.write("numbers", spark.range(2))
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("numbers")
    first_writer.commit(made_by="first")

    uncommitted_writer = TableStore(spark, str(tmp_path))
    uncommitted_writer.write("numbers", spark.range(5))
    reader = TableStore(spark, str(tmp_path))
    assert collect_sorted_rows(reader.read("numbers")) == [(0,), (1,)]
    assert reader.notes == {"made_by": "first"}
    assert reader.unused_folders() == uncommitted_writer.folders("numbers")


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_write_overwrites_and_append_adds_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", spark.range(9))
    store.write("numbers", spark.range(1))
    store.append("numbers", spark.range(2))
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (0,), (1,)]


def test_append_triggers_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fluidledger.sources.store.FOLD_EVERY", 2)
    store = TableStore(spark, str(tmp_path))
    folder_counts = []
    for _ in range(5):
        store.append(
            "sum", spark.range(1, 2), lambda df: df.selectExpr("sum(id) AS id")
        )
        folder_counts.append(len(store.folders("sum")))
    assert folder_counts == [1, 1, 2, 1, 2] and collect_sorted_rows(
        store.read("sum")
    ) == [(1,), (4,)]


def test_store_opens_latest_committed_version(spark, tmp_path):
    for version in range(10):
        store = TableStore(spark, str(tmp_path))
        assert store.version == version
        store.commit()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.conf.get("spark.sql.warehouse.dir")
    )
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dirs = [scratch_folder(spark, "inside")]
        scoped_dirs += run_concurrently(
            spark, lambda: scratch_folder(spark, "threaded")
        )
        assert all(filesystem.exists(spark, folder) for folder in scoped_dirs)
    assert not any(filesystem.exists(spark, folder) for folder in scoped_dirs)
    assert filesystem.exists(spark, unscoped_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_preserves_column_names_that_need_quoting(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("rows", spark.range(1).selectExpr("id AS `a.b`", "'x' AS `two words`"))
    store.commit()
    stored_df = TableStore(spark, str(tmp_path)).read("rows")
    assert stored_df.first().asDict() == {"a.b": 0, "two words": "x"}
