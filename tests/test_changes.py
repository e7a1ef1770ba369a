"""Test change feed merges with out-of-order batches, duplicate delivery and failed commits."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from beatledger.catalog import load_equivalent_sql
from beatledger.changes import history, refresh
from beatledger.changes import table as stored
from beatledger.reports.keys import count_named_columns
from beatledger.sources.commits import Snapshot
from beatledger.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    failing_commit,
    make_incidents_df,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "incident_records")


@pytest.fixture
def shuffled_batches(spark, awkward_dir):
    """Split the edge-case change feed into three shuffled batches and redeliver the first."""
    updates = run_sql("SELECT * FROM incident_updates", awkward_dir).to_pylist()
    random.Random(3).shuffle(updates)
    return [
        table(spark, "incident_updates", updates[start::3]) for start in (0, 1, 2, 0)
    ]


def make_update_df(spark, change_kind: str, update_id: int, day: int, **values):
    row = {
        "update_id": update_id,
        "change_kind": change_kind,
        "updated_at": datetime(2025, 1, day),
    }
    return table(spark, "incident_updates", [{"incident_id": 1, **row, **values}])


@pytest.fixture
def root(spark, tmp_path) -> str:
    """Create a table with incident 1 in 2019, incident 2 in 2020 and incident 3 undated."""
    rows = [
        {"occurred_at": datetime(2019, 5, 1)},
        {"occurred_at": datetime(2020, 5, 1)},
        {},
    ]
    stored.create_incident_table(make_incidents_df(spark, rows), str(tmp_path))
    return str(tmp_path)


def ids(spark, root, years=None) -> list[int]:
    return [
        row[0] for row in collect_sorted_rows(stored.read_incidents(spark, root, years))
    ]


def test_merge_result_is_independent_of_batch_order(
    spark, records, shuffled_batches, awkward_dir, tmp_path
):
    stored.create_incident_table(records, str(tmp_path))
    for batch_df in shuffled_batches:
        stored.merge_updates(batch_df, str(tmp_path))
    assert_matches_sql(
        stored.read_incidents(spark, str(tmp_path)), "upsert_incidents", awkward_dir
    )
    assert Snapshot(spark, str(tmp_path)).version == 4


def test_year_change_moves_row_without_rewriting_other_partitions(spark, root):
    paths_before = Snapshot(spark, root).paths("2020", stored.UNDATED)
    stored.merge_updates(
        make_update_df(spark, "update", 1, 1, occurred_at=datetime(2021, 1, 1)), root
    )
    assert (ids(spark, root, [2019]), ids(spark, root, [2021])) == ([], [1])
    assert Snapshot(spark, root).paths("2020", stored.UNDATED) == paths_before


def test_small_batch_across_all_partitions_writes_only_changed_rows(
    spark, medium_dir, tmp_path
):
    records_df = read_table(spark, medium_dir, "incident_records")
    stored.create_incident_table(records_df, str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    updates_df = read_table(spark, medium_dir, "incident_updates").filter(
        "update_id % 20 = 0"
    )
    stored.merge_updates(updates_df, str(tmp_path))
    new_files = [
        file
        for file in tmp_path.rglob("year=*/*.parquet")
        if file not in existing_files
    ]
    assert len({file.parent.name for file in new_files}) >= 8
    assert (
        sum(pq.read_metadata(file).num_rows for file in new_files)
        <= 1.2 * updates_df.count()
    )


@pytest.mark.usefixtures("small_ranges")
def test_partition_is_compacted_after_deltas_accumulate(spark, root):
    path_counts = []
    for day in (1, 2, 3):
        update_df = make_update_df(
            spark, "update", day, day, occurred_at=datetime(2019, 6, day)
        )
        stored.merge_updates(update_df, root)
        path_counts.append(len(Snapshot(spark, root).paths("2019")))
        (row,) = stored.read_incidents(spark, root, [2019]).collect()
        assert row.occurred_at == datetime(2019, 6, day)
    assert path_counts == [2, 1, 2]


def test_only_newer_update_restores_deleted_row(spark, root):
    stored.merge_updates(make_update_df(spark, "delete", 1, day=5), root)
    stored.merge_updates(make_update_df(spark, "update", 2, day=4), root)
    assert ids(spark, root) == [2, 3]
    stored.merge_updates(make_update_df(spark, "update", 3, day=5), root)
    assert ids(spark, root) == [1, 2, 3]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, root):
    delete_df = make_update_df(spark, "delete", 1, day=1)
    with failing_commit(version=2), pytest.raises(RuntimeError):
        stored.merge_updates(delete_df, root)
    assert ids(spark, root) == [1, 2, 3]
    stored.merge_updates(delete_df, root)
    assert ids(spark, root) == [2, 3]


def test_create_rejects_existing_table_and_merge_rejects_missing_table(spark, root):
    with pytest.raises(FileExistsError):
        stored.create_incident_table(make_incidents_df(spark, []), root)
    with pytest.raises(FileNotFoundError):
        stored.merge_updates(
            make_update_df(spark, "delete", 1, day=1), f"{root}/elsewhere"
        )


def test_incremental_refresh_matches_full_recompute(
    spark, records, shuffled_batches, awkward_dir, tmp_path
):
    refresh.save_reports(records, str(tmp_path))
    with failing_commit(version=2), pytest.raises(RuntimeError):
        refresh.refresh_reports(shuffled_batches[0], str(tmp_path))
    for batch_df in shuffled_batches:
        refreshed_df = refresh.refresh_reports(batch_df, str(tmp_path))
    assert {row.delta for row in refreshed_df.collect()} == {0}
    merged_rows = run_sql(
        load_equivalent_sql("upsert_incidents"), awkward_dir
    ).to_pylist()
    expected_df = count_named_columns(make_incidents_df(spark, merged_rows))
    assert collect_sorted_rows(
        refresh.read_saved_reports(spark, str(tmp_path))
    ) == collect_sorted_rows(expected_df)


def test_replayed_updates_add_no_history_rows(spark, records, awkward_dir, tmp_path):
    updates_df = read_table(spark, awkward_dir, "incident_updates")
    path = str(tmp_path / "history")
    expected = collect_sorted_rows(history.write_history(records, updates_df, path))
    assert (
        collect_sorted_rows(
            history.write_history(records, updates_df.union(updates_df), path)
        )
        == expected
    )
