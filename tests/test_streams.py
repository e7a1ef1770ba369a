"""Test that streaming results are independent of file order, batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from beatledger.ingest.parsing import get_rejected_lines
from beatledger.plans.hints import BROADCAST_BYTES_SETTING
from beatledger.session import session_settings
from beatledger.sources.commits import Snapshot
from beatledger.sources.inbox import Inbox
from beatledger.sources.replay import as_feed_inbox, as_line_inbox
from beatledger.sources.tables import read_table
from beatledger.streaming import exports, filings, follow_ups, incidents
from beatledger.streaming.runner import start_snapshot_stream, await_queries
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    failing_commit,
    collect_sorted_rows,
    run_sql,
    get_sql_columns,
    fetch_sql_rows,
    write_text,
)

FEED_STREAMS = {
    "stream_upsert_incidents": (incidents.start_upserts, incidents.read_upserted),
    "stream_rolling_week_counts": (
        filings.start_rolling_weeks,
        filings.read_rolling_weeks,
    ),
    "stream_block_bursts": (filings.start_block_bursts, filings.read_block_bursts),
    "stream_arrest_follow_ups": (
        follow_ups.start_follow_ups,
        follow_ups.read_follow_ups,
    ),
}
NOON = datetime(2025, 1, 1, 12)


def write_inbox(folder: Path, messages: list[dict]) -> Inbox:
    folder.mkdir(exist_ok=True)
    file_name = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table("incident_updates", messages), folder / file_name)
    return Inbox(str(folder), files_per_batch=1)


@pytest.fixture
def feed_inbox(awkward_dir, tmp_path) -> Inbox:
    messages = run_sql("SELECT * FROM incident_updates", awkward_dir).to_pylist()
    random.Random(7).shuffle(messages)
    return [
        write_inbox(tmp_path / "inbox", messages[offset::4]) for offset in range(4)
    ][-1]


@pytest.fixture
def texts(awkward_dir) -> list[str]:
    return [
        line
        for (line,) in fetch_sql_rows("SELECT line FROM incident_lines", awkward_dir)
    ]


@pytest.fixture
def line_inbox(texts, tmp_path) -> Inbox:
    for offset in range(4):
        write_text(tmp_path / "inbox" / f"{offset}.csv", texts[offset::4])
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1)


def run_with_restarts(start_stream) -> None:
    """Fail a stream once before a commit and once after one, then run it to completion."""
    for version, after_commit in ((2, False), (3, True)):
        with failing_commit(version, after_commit):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                await_queries(start_stream())
    await_queries(start_stream())


@pytest.mark.parametrize("name", FEED_STREAMS)
def test_feed_stream_is_exactly_once_across_restarts(
    spark, feed_inbox, awkward_dir, tmp_path, name
):
    start_stream, read_output = FEED_STREAMS[name]
    root = str(tmp_path / "out")
    run_with_restarts(lambda: start_stream(spark, feed_inbox, root))
    assert_matches_sql(
        read_output(spark, root).select(get_sql_columns(name, awkward_dir)),
        name,
        awkward_dir,
    )


def test_corrected_counts_are_exactly_once_across_restarts(
    spark, feed_inbox, awkward_dir, tmp_path
):
    records = read_table(spark, awkward_dir, "incident_records")
    root = str(tmp_path / "out")
    run_with_restarts(
        lambda: incidents.start_corrected_counts(records, feed_inbox, root)
    )
    result = incidents.read_corrected_counts(spark, root)
    assert_matches_sql(result, "stream_corrected_type_counts", awkward_dir)


def test_report_counts_are_exactly_once_across_restarts(
    spark, line_inbox, awkward_dir, tmp_path
):
    root = str(tmp_path / "out")
    run_with_restarts(lambda: exports.start_report_counts(spark, line_inbox, root))
    assert_matches_sql(
        exports.read_report_counts(spark, root), "stream_report_counts", awkward_dir
    )
    assert Snapshot(spark, root).version == 4


def test_single_line_batch_writes_only_affected_keys(spark, line_inbox, tmp_path):
    root = tmp_path / "out"
    await_queries(exports.start_report_counts(spark, Inbox(line_inbox.path), str(root)))
    files_before = set(root.glob("data/*/*/*.parquet"))
    write_text(
        tmp_path / "inbox" / "late.csv", ["1,c,1/2/1850,b,ch,New Type,d,New Place"]
    )
    await_queries(exports.start_report_counts(spark, Inbox(line_inbox.path), str(root)))
    new_rows = spark.read.parquet(
        *map(str, set(root.glob("data/*/*/*.parquet")) - files_before)
    )
    assert collect_sorted_rows(new_rows.select("key", "n")) == [
        ("1850", 1),
        ("new place", 1),
        ("new type", 1),
    ]


def test_load_is_exactly_once_across_restarts_and_stores_only_accepted_digests(
    spark, line_inbox, awkward_dir, tmp_path
):
    root = str(tmp_path / "out")
    name = "stream_load_incidents"
    run_with_restarts(lambda: exports.start_incident_load(spark, line_inbox, root))
    loaded = exports.read_streamed_incidents(spark, root)
    assert_matches_sql(
        loaded.select(get_sql_columns(name, awkward_dir)), name, awkward_dir
    )
    rejected = get_rejected_lines(read_table(spark, awkward_dir, "incident_lines"))
    quarantine = exports.read_streamed_quarantine(spark, root)
    assert collect_sorted_rows(quarantine.drop("source_file")) == collect_sorted_rows(
        rejected.select("line", "reason")
    )
    snapshot = Snapshot(spark, root)
    digest_datasets = [
        dataset for dataset in snapshot.datasets if dataset.startswith("seen")
    ]
    assert snapshot.read("digest binary", *digest_datasets).count() == loaded.count()


def test_load_reads_each_line_once(spark, line_inbox, texts, tmp_path):
    query = exports.start_incident_load(
        spark, Inbox(line_inbox.path), str(tmp_path / "out")
    )
    await_queries(query)
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == len(
        texts
    )


def test_load_skips_replayed_batch_and_deduplicates_redelivered_lines(
    spark, line_inbox, texts, awkward_dir, tmp_path
):
    root = tmp_path / "out"
    await_queries(exports.start_incident_load(spark, line_inbox, str(root)))
    rejected_count = exports.read_streamed_quarantine(spark, str(root)).count()

    # Delete the last batch's checkpoint commit to simulate a failure during that batch.
    for commit_file in root.glob("progress/commits/*3*"):
        commit_file.unlink()
    write_text(tmp_path / "inbox" / "again.csv", texts)
    await_queries(exports.start_incident_load(spark, line_inbox, str(root)))

    name = "stream_load_incidents"
    loaded = exports.read_streamed_incidents(spark, str(root))
    assert_matches_sql(
        loaded.select(get_sql_columns(name, awkward_dir)), name, awkward_dir
    )
    assert (
        exports.read_streamed_quarantine(spark, str(root)).count() == 2 * rejected_count
    )


def make_export_lines(ids: range) -> list[str]:
    """Generate valid synthetic export lines with long, incompressible descriptions."""
    descriptions = ((n, random.Random(n).randbytes(400).hex()) for n in ids)
    return [
        f"{n},c,01/02/2020 03:04:05 PM,b,ch,t,{text},l,true,false,1,1,,,"
        for n, text in descriptions
    ]


def ingest_export_lines(spark, folder: Path, lines: list[str]) -> str:
    write_text(folder / "inbox" / f"{len(list(folder.glob('inbox/*')))}.csv", lines)
    await_queries(
        exports.start_incident_load(
            spark, Inbox(str(folder / "inbox")), str(folder / "out")
        )
    )
    return str(folder / "out")


def read_stored_lines(spark, root: str) -> list[str]:
    return sorted(
        row.line for row in exports.read_streamed_incidents(spark, root).collect()
    )


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.usefixtures("small_ranges")
def test_load_shuffles_only_duplicate_lines_and_writes_each_digest_once(
    spark, tmp_path
):
    lines = make_export_lines(range(4000))
    bytes_before = get_shuffle_write_bytes(spark)
    ingest_export_lines(spark, tmp_path, lines[:2000] + lines[:20])
    root = ingest_export_lines(spark, tmp_path, lines[1980:] + lines[-20:])
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, lines)) / 10
    assert read_stored_lines(spark, root) == sorted(lines)
    digest_files = Path(root).glob("data/*-seen*/**/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in digest_files) == len(lines)


def test_load_deduplicates_when_duplicates_exceed_broadcast_threshold(spark, tmp_path):
    lines = make_export_lines(range(60))
    modified_line = lines[0].replace(",true,", ",TRUE,")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        ingest_export_lines(spark, tmp_path, lines[:40] * 3)
        root = ingest_export_lines(
            spark, tmp_path, [*lines, *lines[50:], modified_line]
        )
    assert read_stored_lines(spark, root) == sorted([*lines, modified_line])


def get_input_rows_by_stage(spark, after_stage: int = -1) -> dict[int, int]:
    """Return the input row count of each stage with an ID greater than `after_stage`."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList([], False, False, quantiles, []).iterator()
    rows_by_stage = {}
    while stages.hasNext() and (stage := stages.next()).stageId() > after_stage:
        rows_by_stage[stage.stageId()] = stage.inputRecords()
    return rows_by_stage


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "2400"], ids=["ids", "blocks of ids"]
)
def test_load_scans_the_stored_digests_once_per_batch(spark, tmp_path, broadcast_bytes):
    old_lines = make_export_lines(range(3000))
    new_lines = make_export_lines(range(3000, 3200))
    ingest_export_lines(spark, tmp_path, old_lines)
    last_stage = max(get_input_rows_by_stage(spark))
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        root = ingest_export_lines(
            spark, tmp_path, old_lines[::100] + new_lines + new_lines[:5]
        )
    assert (
        len(old_lines)
        < sum(get_input_rows_by_stage(spark, last_stage).values())
        < 1.5 * len(old_lines)
    )
    assert read_stored_lines(spark, root) == sorted(old_lines + new_lines)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "240", "48", "0"])
def test_load_handles_edge_case_batches_at_any_broadcast_threshold(
    spark, tmp_path, broadcast_bytes
):
    lines = make_export_lines(range(40)) + make_export_lines(range(10**18 - 2, 10**18))
    modified_lines = [lines[0].replace(",b,", f",block {n},") for n in range(20)]
    # These lines are intentionally malformed.
    malformed_lines = ["", " ", "x" + lines[1], lines[2] + ',"']
    full_batch = [*lines, f" {lines[0]}", *modified_lines * 2]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        for batch in (
            malformed_lines,
            lines[::2] + modified_lines[:5],
            malformed_lines,
            full_batch,
        ):
            root = ingest_export_lines(spark, tmp_path, batch)
    assert read_stored_lines(spark, root) == sorted(lines + modified_lines)
    quarantine = exports.read_streamed_quarantine(spark, root)
    assert sorted(row.line for row in quarantine.collect()) == sorted(
        malformed_lines * 2
    )


def test_load_compacts_small_batch_digests_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("beatledger.streaming.seen._MAX_SMALL_FOLDERS", 2)
    lines = make_export_lines(range(4))
    for count in range(1, 5):
        root = ingest_export_lines(spark, tmp_path, lines[:count])
    assert read_stored_lines(spark, root) == lines
    assert len(Snapshot(spark, root).paths("seen")) == 2


def test_late_filing_merges_two_published_bursts(spark, tmp_path):
    def ingest_and_read_bursts(*hours: int) -> list[tuple]:
        messages = [
            {
                "update_id": hour,
                "change_kind": "insert",
                "street_block": "B",
                "occurred_at": NOON + timedelta(hours=hour),
            }
            for hour in hours
        ]
        inbox = write_inbox(tmp_path / "inbox", messages)
        root = str(tmp_path / "out")
        await_queries(filings.start_block_bursts(spark, inbox, root))
        return [
            ((first - NOON).seconds // 3600, (last - NOON).seconds // 3600, n)
            for _, first, last, n in collect_sorted_rows(
                filings.read_block_bursts(spark, root)
            )
        ]

    assert ingest_and_read_bursts(1, 2, 14, 15) == [(1, 2, 2), (14, 15, 2)]
    assert ingest_and_read_bursts(8, 2) == [(1, 15, 5)]
    assert ingest_and_read_bursts(0, 22) == [(0, 15, 6)]


def test_earliest_follow_up_is_matched_when_messages_arrive_out_of_order(
    spark, tmp_path
):
    def ingest_and_read_wait_seconds(change_kind: str, hour: int) -> list[int]:
        message = {
            "update_id": hour,
            "incident_id": 1,
            "change_kind": change_kind,
            "arrest": change_kind == "update",
            "updated_at": NOON + timedelta(hours=hour),
        }
        inbox = write_inbox(tmp_path / "inbox", [message])
        root = str(tmp_path / "out")
        await_queries(follow_ups.start_follow_ups(spark, inbox, root))
        return [
            row.wait_seconds
            for row in follow_ups.read_follow_ups(spark, root).collect()
        ]

    assert ingest_and_read_wait_seconds("update", 720) == []
    assert ingest_and_read_wait_seconds("insert", 0) == [720 * 3600]
    assert ingest_and_read_wait_seconds("update", 1) == [3600]


def test_polling_stream_processes_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    inbox = Inbox(str(tmp_path / "inbox"), poll_interval="1 second")
    root = str(tmp_path / "out")
    query = exports.start_report_counts(spark, inbox, root)
    try:
        for n in (1, 2):
            staged_file = Path(write_text(tmp_path / "draft", ["1,c,1/2/2020"]))
            staged_file.rename(tmp_path / "inbox" / str(n))
            query.processAllAvailable()
            assert collect_sorted_rows(exports.read_report_counts(spark, root)) == [
                ("year", "2020", n)
            ]
    finally:
        query.stop()


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, line_inbox, tmp_path
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        conf_before = spark.conf.getAll
        query = exports.start_report_counts(
            spark, Inbox(line_inbox.path), str(tmp_path / "out")
        )
        await_queries(query)
        assert spark.conf.getAll == conf_before
    (state_operator,) = query.lastProgress["stateOperators"]
    assert (
        state_operator["numShufflePartitions"] == spark.sparkContext.defaultParallelism
    )
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])


def collect_micro_batches(stream, inbox: Inbox, root: Path) -> list[list[tuple]]:
    batches = []

    def collect_batch(batch, snapshot):
        batches.append(collect_sorted_rows(batch))

    await_queries(start_snapshot_stream(stream, inbox, str(root), collect_batch))
    return batches


def test_feed_replay_delivers_all_messages_in_order(spark, small_dir, tmp_path):
    updates = read_table(spark, small_dir, "incident_updates")
    with as_feed_inbox(updates) as inbox:
        batches = collect_micro_batches(
            inbox.updates(spark).select("received_at"), inbox, tmp_path
        )
    assert len(batches) == 3
    assert sum(batches, []) == collect_sorted_rows(updates.select("received_at"))


def test_line_replay_delivers_all_lines_in_multiple_batches(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "incident_lines")
    with as_line_inbox(lines) as inbox:
        batches = collect_micro_batches(inbox.lines(spark), inbox, tmp_path)
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == collect_sorted_rows(lines.select("line"))
