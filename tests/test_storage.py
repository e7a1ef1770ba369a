"""Tests for workspace paths, snapshot commits and keyed tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from beatledger.sources.commits import Snapshot
from beatledger.sources.keyed import KeyedTable
from beatledger.sources.layers import TOMBSTONE_COLUMN
from beatledger.sources.tables import create_small_dataframe
from beatledger.sources.workspace import (
    new_session_path,
    get_shared_folder,
    temporary_path,
)
from tests.support import collect_sorted_rows


def test_session_paths_are_unique_and_under_the_shared_folder(spark):
    first = new_session_path(spark, "x")
    second = new_session_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_path_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary_path(spark, "x") as path:
        spark.range(1).write.parquet(path)
        raise ZeroDivisionError
    assert not Path(urlparse(path).path).parent.exists()
    assert Path(get_shared_folder(spark)).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_writes_are_not_visible_until_committed(spark, tmp_path):
    writer = Snapshot(spark, str(tmp_path))
    spark.range(2).write.parquet(writer.replace("ids"))
    assert (
        collect_sorted_rows(Snapshot(spark, str(tmp_path)).read("id bigint", "ids"))
        == []
    )
    writer.commit()
    assert collect_sorted_rows(
        Snapshot(spark, str(tmp_path)).read("id bigint", "ids")
    ) == [(0,), (1,)]


def test_snapshot_loads_the_latest_commit(spark, tmp_path):
    for version in range(10):
        snapshot = Snapshot(spark, str(tmp_path))
        assert (snapshot.version, snapshot.batch_id) == (version, version - 1)
        snapshot.commit(batch_id=version)


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first = Snapshot(spark, str(tmp_path))
    second = Snapshot(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_retired_paths_exclude_current_and_in_progress_writes(spark, tmp_path):
    paths = []
    for should_commit in (True, True, False):
        snapshot = Snapshot(spark, str(tmp_path))
        paths.append(snapshot.replace("ids"))
        Path(paths[-1]).mkdir(parents=True)
        if should_commit:
            snapshot.commit()
    assert Snapshot(spark, str(tmp_path)).retired_paths() == paths[:1]


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(
        "values", "key string, value int", ("key",), "xxhash64(key)", max_folders=2
    )
    batches = [
        {"a": 1, "b": 1},
        {"a": 2, "c": 2},
        {"b": None},
        {"b": 4, "a": None},
        {"d": None},
    ]
    expected = {}
    for changes in batches:
        snapshot = Snapshot(spark, str(tmp_path))
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.merge(
            snapshot,
            create_small_dataframe(
                spark, rows, f"{table.schema}, {TOMBSTONE_COLUMN} boolean"
            ),
        )
        snapshot.commit()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert (
            dict(collect_sorted_rows(table.read(Snapshot(spark, str(tmp_path)))))
            == expected
        )
        assert 0 < len(snapshot.paths(*snapshot.datasets)) <= 2


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize("position", ["id", "xxhash64(id)"])
def test_batch_reads_and_compacts_only_affected_key_ranges(spark, tmp_path, position):
    table = KeyedTable(
        "values", "id bigint, value bigint", ("id",), position, max_folders=2
    )

    def upsert_range(start: int, end: int, value_expr: str) -> Snapshot:
        snapshot = Snapshot(spark, str(tmp_path))
        table.merge(
            snapshot, spark.range(start, end).selectExpr("id", f"{value_expr} AS value")
        )
        snapshot.commit()
        return snapshot

    initial = upsert_range(0, 40_000, "id")
    point_lookup = table.read(initial, only=spark.range(777, 778))
    assert collect_sorted_rows(point_lookup) == [(777, 777)]
    assert spark.read.parquet(*point_lookup.inputFiles()).count() < 4_000

    upsert_range(777, 778, "1L")
    updated = upsert_range(777, 778, "2L")
    (compacted_path,) = set(initial.paths(*initial.datasets)) - set(
        updated.paths(*updated.datasets)
    )
    assert set(updated.retired_paths()) & set(initial.paths(*initial.datasets)) == {
        compacted_path
    }

    expanded = upsert_range(39_000, 90_000, "-id")
    assert len(expanded.datasets) > 1.5 * len(initial.datasets)
    expected = {key: key if key < 39_000 else -key for key in range(90_000)} | {777: 2}
    assert collect_sorted_rows(table.read(expanded)) == list(expected.items())
