"""Streaming jobs that keep late data: results are independent of batch boundaries and crashes."""

from __future__ import annotations

import gzip
import json
import shutil
from contextlib import suppress
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tapemill.feed.messages import extract_valid_trades
from tapemill.files.journal import Journal
from tapemill.functions.time import MINUTE
from tapemill.market.rollups import roll_up_trades
from tapemill.plans.catalog import PLANS, get_plan_sql
from tapemill.sources import tables
from tapemill.store import loads, retention
from tapemill.store.keyed_table import KeyedTable
from tapemill.store.market_store import MarketStore
from tapemill.store.write_logs import to_totals
from tapemill.streaming import activity, dedup, ingest, instruments, runner
from tapemill.streaming.rollups import QUARANTINE, maintain_rollups, run_rollups
from tapemill.streaming.runner import apply_batches, find_stale_progress_files
from tests.support import (
    SimulatedCrash,
    Inbox,
    assert_matches_sql,
    assert_rows,
    at,
    crash,
    create_df,
    make_topic_record,
    collect_sorted_rows,
    make_tick,
)

# Maps each streaming plan to its source table.
STREAM_SOURCE_TABLES = {
    "stream_rollup_minute": "topic_messages",
    "stream_market_store": "topic_messages",
    "stream_trades_source": "topic_messages",
    "stream_quote_table": "topic_messages",
    "stream_current_price": "topic_messages",
    "frames_to_report": "socket_frames",
    "stream_silence_alerts": "socket_frames",
    "stream_order_book": "book_deltas",
    "stream_dedup_rollup": "trade_ticks",
    "stream_top_volume": "trade_ticks",
    "stream_trade_bursts": "trade_ticks",
}


@pytest.fixture
def places(tmp_path) -> tuple[str, str]:
    """Return the store and checkpoint directories."""
    return str(tmp_path / "store"), str(tmp_path / "progress")


@pytest.fixture
def topic(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "topic", "topic_messages")


@pytest.fixture
def ticks(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "ticks", "trade_ticks")


@pytest.fixture(scope="module")
def troubled_runs(spark, odd_rows, tmp_path_factory, in_background):
    """Run each plan over three randomized batches, injecting one crash before each commit of the second batch."""
    root = tmp_path_factory.mktemp("troubled")
    original_publish = Journal.publish
    crash_enabled_dirs = set()
    crashed_journals = set()

    def publish_or_crash(journal: Journal, number: int, entry: dict) -> None:
        journal_dir = Path(journal.folder.path)
        if (
            crash_enabled_dirs.intersection(journal_dir.parents)
            and journal_dir not in crashed_journals
        ):
            crashed_journals.add(journal_dir)
            crash()
        original_publish(journal, number, entry)

    def run_with_retries(name: str):
        while True:
            with suppress(SimulatedCrash):
                return PLANS[name](spark, str(root / name), str(root / name / "out"))

    def run_plan(name: str):
        table = STREAM_SOURCE_TABLES[name]
        inbox = Inbox(spark, Path(tables.table_path(root / name, table)), table)
        rows = Random(12).sample(odd_rows[table], len(odd_rows[table]))
        for batch_index in range(3):
            inbox.add(rows[batch_index::3])
            result_df = run_with_retries(name)
            crash_enabled_dirs.add(root / name)
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "publish", publish_or_crash)
        yield in_background(test_batches_and_crashes_do_not_change_the_result, run_plan)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_batches_and_crashes_do_not_change_the_result(troubled_runs, odd_data, name):
    assert_matches_sql(troubled_runs[(name,)].result(), odd_data, get_plan_sql(name))


def test_backlog_is_staged_in_bounded_micro_batches_and_applied_once(
    ticks, places, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    for tick_id in range(3):
        ticks.add([make_tick(tick_id, at())])
    applied_batches = []
    for _ in range(2):
        apply_batches(
            ticks.stream,
            lambda batch: applied_batches.append(
                (batch.receipt.number, batch.rows.count())
            ),
            places[1],
        )
    assert applied_batches == [(1, 3)]
    assert len(list(Path(places[1]).glob("stream/commits/[0-9]*"))) == 3


def test_retry_receives_same_batch_and_ignores_orphan_files(spark, ticks, places):
    attempts = []

    def crash_once(batch) -> None:
        attempts.append((batch.receipt, batch.written_at, batch.rows.count()))
        if len(attempts) == 1:
            crash()

    with pytest.raises(SimulatedCrash):
        apply_batches(ticks.add([make_tick(1, at())]), crash_once, places[1])
    assert find_stale_progress_files(spark, places[1]) == []
    (staged_file,) = Path(places[1]).rglob("*.parquet")
    shutil.copy(staged_file, staged_file.with_name("part-of-a-lost-task.parquet"))
    apply_batches(ticks.stream, crash_once, places[1])
    assert attempts == [attempts[0]] * 2


def test_batches_apply_once_despite_clock_skew_and_leave_no_staged_files(
    ticks, places, monkeypatch
):
    applied_batches, write_times = [], []

    def record_batch(batch) -> None:
        applied_batches.append(
            (batch.receipt.number, collect_sorted_rows(batch.rows.select("tick_id")))
        )
        write_times.append(batch.written_at)

    for batch_id, day in enumerate([0, 900, -900, -900, 1, 0, 5, 4, 3, 2, 1, 901], 1):
        monkeypatch.setattr(runner, "utc_moment", lambda day=day: at(days=day))
        apply_batches(ticks.add([make_tick(batch_id, at())]), record_batch, places[1])
        assert not list(Path(places[1]).rglob("*.parquet"))
    assert applied_batches == [(batch_id, [(batch_id,)]) for batch_id in range(1, 13)]
    assert write_times == sorted(set(write_times))


def test_jsonl_frames_are_rolled_up_and_orphan_files_are_ignored(
    spark, tmp_path, places
):
    body = json.loads(make_topic_record(1, ("A", at(), 2.0))[-1])["data"]
    record = {
        "frame_id": 1,
        "tag": "a",
        "received_at": "2025-03-10T00:00:01",
        "body": json.dumps(body),
    }
    (tmp_path / "frames.jsonl").write_text(f"{json.dumps(record)}\n")
    frames_df = tables.stream_files(
        spark, f"{tmp_path}/*.jsonl", tables.SCHEMAS["socket_frames"]
    )
    ingest.publish_frames(frames_df, f"{tmp_path}/topic", f"{tmp_path}/published")

    (published_file,) = tmp_path.glob("topic/*.parquet")
    assert pq.read_table(published_file)["appended_at"].to_pylist() == [at(1)]
    shutil.copy(published_file, published_file.with_name("part-of-a-lost-task.parquet"))
    assert_rows(
        to_totals(run_rollups(spark, f"{tmp_path}/topic", *places).hours.read()),
        [("A", at(), 1, 2.0)],
    )


def test_reads_gzipped_payload_dump_as_topic(spark, tmp_path, places):
    payload = make_topic_record(1, ("A", at(), 2.0))[-1]
    dump_path = tmp_path / "dump.jsonl.gz"
    # The truncated line is synthetic test data.
    dump_path.write_bytes(gzip.compress(b"\n".join([payload, payload[:-9], payload])))
    assert_rows(
        to_totals(run_rollups(spark, str(dump_path), *places).minutes.read()),
        [("A", at(), 2, 4.0)],
    )


def test_running_job_updates_both_rollup_tables_until_stopped(
    spark, topic, places, monkeypatch
):
    store = MarketStore(spark, places[0])
    snapshots = []

    def fake_sleep(seconds: float) -> None:
        snapshots.append(
            (seconds, collect_sorted_rows(store.hours.read().select("total_trades")))
        )
        if len(snapshots) == 3:
            crash()
        topic.add(
            [make_topic_record(len(snapshots), ("A", at(minutes=-len(snapshots)), 2.0))]
        )

    monkeypatch.setattr(runner, "time", SimpleNamespace(sleep=fake_sleep))
    with pytest.raises(SimulatedCrash):
        run_rollups(spark, topic.path, *places, "100 milliseconds")
    assert snapshots == [(0.1, []), (0.1, [(1,)]), (0.1, [(2,)])]
    assert_rows(
        to_totals(store.minutes.read()),
        [("A", at(-60), 1, 2.0), ("A", at(-120), 1, 2.0)],
    )


@pytest.mark.parametrize(
    "repair",
    [
        lambda store, trades_df: loads.backfill_minutes(store.minutes, trades_df),
        loads.rebuild_rollups,
    ],
)
def test_stream_resumed_after_repair_does_not_double_count(
    spark, topic, places, repair
):
    store = maintain_rollups(
        topic.add([make_topic_record(1, ("A", at(), 2.0))]), *places
    )
    repair(
        store,
        create_df(
            spark, "trade_ticks", [make_tick(1, at(), 2.0), make_tick(2, at(1), 3.0)]
        ),
    )
    maintain_rollups(topic.add([make_topic_record(2, ("A", at(1), 3.0))]), *places)
    for table in (store.minutes, store.hours):
        assert_rows(to_totals(table.read()), [("A", at(), 2, 5.0)])


def test_downsampled_day_includes_late_trade_and_is_overwritten_by_replay(
    spark, topic, places
):
    store = maintain_rollups(
        topic.add([make_topic_record(1, ("A", at(), 2.0))]), *places
    )
    topic.add([make_topic_record(2, ("A", at(1), 3.0))])
    for checkpoint_dir in (places[1], f"{places[1]}-lost"):
        retention.downsample_minutes_before(store, date(2025, 3, 11))
        maintain_rollups(topic.stream, places[0], checkpoint_dir)
        retention.downsample_minutes_before(store, date(2025, 3, 11))
        assert_rows(retention.read_retained_totals(store), [("day", "A", at(), 2, 5.0)])
        assert_rows(to_totals(store.hours.read()), [("A", at(), 2, 5.0)])
    with pytest.raises(ValueError, match="folded"):
        loads.backfill_minutes(
            store.minutes, create_df(spark, "trade_ticks", [make_tick(1, at())])
        )


def test_reloading_quote_log_preserves_streamed_price(spark, topic, places):
    store = MarketStore(spark, places[0])
    quote_log_df = create_df(spark, "quote_writes", [(1, "A", at(), 8.0, 9.0, at())])
    store.load_quote_log(quote_log_df)
    maintain_rollups(
        topic.add([make_topic_record(1, ("A", at(), 20.0))]), *places, quotes=True
    )
    store.load_quote_log(quote_log_df)
    assert_rows(store.quotes.read().select("buy_price", "sell_price"), [(20.0, 9.0)])


def test_small_batch_with_very_late_row_touches_only_affected_partitions(
    ticks, tmp_path
):
    def run_jobs() -> tuple:
        jobs = {
            "hours": dedup.maintain_distinct_hours,
            "bursts": activity.maintain_bursts,
        }
        return tuple(
            job(ticks.stream, f"{tmp_path}/store", f"{tmp_path}/{name}")
            for name, job in jobs.items()
        )

    ticks.add([make_tick(day * 10**6, at(days=day)) for day in range(30)])
    run_jobs()
    existing_dirs = set(tmp_path.glob("store/*/layers/*/day=2*"))
    affected_partitions = {"day=2025-03-10", "day=2025-04-08"}
    # Corrupt the deduplication ledger's other partitions so that reading any of them would fail.
    for file in tmp_path.glob(f"store/{dedup.LEDGER.name}/layers/*/*/*.parquet"):
        if file.parent.name not in affected_partitions:
            file.write_bytes(b"spoilt")
    ticks.add(
        [make_tick(1, at(5), trade_id=0), make_tick(29 * 10**6 + 1, at(5, days=29))]
    )
    hourly_df, bursts_df = run_jobs()
    assert {
        path.name
        for path in set(tmp_path.glob("store/*/layers/*/day=2*")) - existing_dirs
    } == affected_partitions
    assert_rows(
        hourly_df.filter("total_trades > 1").select("bucket_ts"), [(at(days=29),)]
    )
    assert_rows(
        bursts_df.filter("total_trades > 1").select("burst_start"),
        [(at(),), (at(days=29),)],
    )


def test_multi_file_topic_resumes_from_checkpoint_without_copying_data(spark, tmp_path):
    topic = Inbox(
        spark, Path(tables.table_path(tmp_path, "topic_messages")), "topic_messages"
    )
    topic.add([make_topic_record(0, ("A", at(), 2.0))])
    for msg_id in (1, 2):
        topic.add([make_topic_record(msg_id, ("A", at(), 2.0))])
        archive_df = PLANS["stream_topic_archive"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_rows(
            archive_df.select("topic_offset"),
            [(offset,) for offset in range(msg_id + 1)],
        )
    assert len(list(tmp_path.glob("out/progress/archive/commits/[0-9]*"))) == 3
    assert not list(tmp_path.glob("out/progress/**/*.parquet"))


def test_job_and_reader_still_work_after_unused_paths_are_deleted(spark, topic, places):
    reader = MarketStore(spark, places[0]).hours
    for msg_id in range(2):
        hourly_table = maintain_rollups(
            topic.add([make_topic_record(msg_id, ("A", at(), 2.0))]),
            *places,
            grains=["hour"],
        ).hours
    hourly_table.compact()
    for path in map(
        Path, hourly_table.unused_paths() + find_stale_progress_files(spark, places[1])
    ):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert not list(Path(places[1]).glob("staged/*/*.parquet"))

    maintain_rollups(
        topic.add([make_topic_record(2, ("A", at(), 2.0))]), *places, grains=["hour"]
    )
    assert_rows(to_totals(reader.read()), [("A", at(), 3, 6.0)])


def test_trades_without_symbol_are_quarantined(spark, topic, places):
    store = maintain_rollups(
        topic.add([make_topic_record(7, (None, at(), 5.0), ("A", at(), 2.0))]),
        *places,
        grains=["hour"],
    )
    assert_rows(to_totals(store.hours.read()), [("A", at(), 1, 2.0)])
    assert_rows(
        KeyedTable(spark, store.root, QUARANTINE).read().drop("written_at"),
        [(7, 1, None, at(), 1, 5.0)],
    )


def test_rollup_counts_late_trades_in_complete_output_mode(spark, topic, places):
    writer = (
        roll_up_trades(extract_valid_trades(topic.stream), MINUTE)
        .writeStream.outputMode("complete")
        .format("memory")
    )
    query = writer.start(queryName="all_minutes", checkpointLocation=places[1])
    try:
        topic.add([make_topic_record(1, ("A", at(), 2.0), ("A", at(hours=1), 2.0))])
        query.processAllAvailable()
        topic.add([make_topic_record(2, ("A", at(1), 3.0))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        spark.table("all_minutes"), [("A", at(), 2, 5.0), ("A", at(hours=1), 1, 2.0)]
    )


def test_table_rejects_replay_that_would_double_count(ticks, places):
    activity.maintain_bursts(ticks.add([make_tick(1, at())]), *places)
    with pytest.raises(ValueError, match="another progress folder"):
        activity.maintain_bursts(ticks.stream, places[0], f"{places[1]}-lost")


def test_sink_rejects_append_from_different_checkpoint(topic, places):
    ingest.land_trades(topic.add([make_topic_record(1, ("A", at(), 2.0))]), *places)
    with pytest.raises(ValueError, match="another progress folder"):
        ingest.land_trades(topic.stream, places[0], f"{places[1]}-lost")


def test_earlier_duplicate_in_large_later_batch_replaces_counted_trade(
    ticks, places, monkeypatch
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_IDS", 0)
    dedup.maintain_distinct_hours(
        ticks.add(
            [make_tick(1, at(days=1), 1e18, trade_id=5), make_tick(2, at(), 1.0)]
        ),
        *places,
    )
    hourly_df = dedup.maintain_distinct_hours(
        ticks.add([make_tick(3, at(), 2.0, trade_id=5)]), *places
    )
    assert_rows(hourly_df, [("A", at(), 2, 3.0)])


def test_silence_alert_opens_while_connection_is_idle_and_closes_when_it_resumes(
    spark, tmp_path, places
):
    inbox = Inbox(spark, tmp_path / "frames", "socket_frames")
    initial_frames = [
        (0, "quiet", at(), None),
        *((minute, "busy", at(minutes=minute), "pong") for minute in (1, 11)),
    ]
    assert_rows(
        activity.maintain_silence_alerts(inbox.add(initial_frames), *places),
        [("quiet", at(), None)],
    )
    inbox.add([(12, "quiet", at(minutes=12), None)])
    assert_rows(
        activity.maintain_silence_alerts(inbox.stream, *places),
        [("quiet", at(), at(minutes=12))],
    )


def test_late_instrument_change_updates_adjacent_history_rows(topic, places):
    def make_message(msg_id: int, *changes: tuple) -> tuple:
        elements = [
            {"symbol": "A", "timestamp": at(days=day).isoformat(), **fields}
            for day, fields in changes
        ]
        body = {"table": "instrument", "action": "update", "data": elements}
        return msg_id, 0, msg_id, at(), json.dumps({"tag": "a", "data": body}).encode()

    # The fields with incorrect types are synthetic test data.
    first_message = make_message(
        2,
        (0, {"state": "Open", "lotSize": 1}),
        (4, {"markPrice": 2.5, "state": 7, "lotSize": "9"}),
    )
    instruments.maintain_instruments(topic.add([first_message]), *places)
    late_message = make_message(1, (2, {"lotSize": 5}), (4, {"markPrice": 9}))
    expected = [
        (at(), at(days=2), 1, None),
        (at(days=2), at(days=4), 5, None),
        (at(days=4), None, 5, 2.5),
    ]
    history_df = instruments.maintain_instruments(topic.add([late_message]), *places)
    assert_rows(
        history_df,
        [("A", start, end, "Open", *values) for start, end, *values in expected],
    )
