"""Tests for table stores, the shared scratch directory and databases."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows, session_settings
from touchline.sources import scratch
from touchline.sources.store import MissingTableError, TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_snapshot_is_isolated_from_later_replace(spark, store):
    before = store.replace({"a": spark.range(1), "b": spark.range(1)})
    store.replace({"a": store.read("a").selectExpr("cast(id + 5 AS string) AS text")})
    assert_rows(before.read("a"), [(0,)])
    assert_rows(store.read("a"), [("5",)])
    assert_rows(store.read("b"), [(0,)])


def test_staged_files_are_invisible_until_committed(spark, store):
    store.stage("a", spark.range(1))
    with pytest.raises(MissingTableError, match="lacks a"):
        store.read("a")


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    stale_snapshot = store.snapshot()
    store.replace({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_snapshot.commit({"a": store.stage("a", spark.range(9))})
    assert store.read("a").count() == 1


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    store.append("a", spark.range(1))
    store.append("a", spark.range(1, 2).selectExpr("'x' AS note", "id"))
    with pytest.raises(TypeError, match="column id"):
        store.append("a", spark.range(1).selectExpr("'x' AS id"))
    assert_rows(store.read("a"), [(0, None), (1, "x")])


def test_temporary_table_uses_checkpoint_dir_and_cleans_up(spark, tmp_path):
    unrelated_file = tmp_path / "someone_elses.txt"
    unrelated_file.write_text("kept")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with scratch.temporary_table(spark, spark.range(3)) as table:
                assert table.count() == 3
                assert all(
                    tmp_path in Path(urlparse(f).path).parents
                    for f in table.inputFiles()
                )
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_append_compacts_small_folders_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("touchline.sources.store.MAX_FOLDERS", 4)
    store = TableStore(spark, str(tmp_path))
    (large_folder,) = (
        store.append("numbers", spark.range(0, 50_000, 1, 1)).tables["numbers"].folders
    )
    for number in range(50_000, 50_009):
        snapshot = store.append("numbers", spark.range(number, number + 1, 1, 1))
        assert (
            large_folder in (folders := snapshot.tables["numbers"].folders)
            and len(folders) < 4
        )
    assert sorted(store.read("numbers").toArrow()["id"].to_pylist()) == list(
        range(50_009)
    )


def test_stored_tables_are_compressed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    (folder,) = store.stage("numbers", spark.range(0, 100_000, 1, 1)).folders
    assert (store.root / folder).size() < 200_000
