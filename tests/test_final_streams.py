"""Watermarked streams: on-time trades are counted exactly once, and late trades at most once."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import tapemill
from tapemill.functions.time import HOUR
from tapemill.plans import final_streams
from tapemill.plans.catalog import PLANS
from tapemill.plans.final_streams import (
    CLOSED_HOUR_BOUNDS_SQL,
    CLOSED_MINUTE_BOUNDS_SQL,
    WRONG_PAIRS_SQL,
)
from tapemill.sources.replay import replay
from tapemill.sources.tables import read_table
from tapemill.store.keyed_table import KeyedTable
from tapemill.streaming import final
from tapemill.streaming.pairs import LATE_TRADES, PENDING_TRADES, maintain_pairs
from tapemill.streaming.runner import append_stream
from tests.support import (
    SimulatedCrash,
    Inbox,
    assert_rows,
    at,
    crash,
    collect_sorted_rows,
    fetch_sql_rows,
    make_tick,
    write_data,
)

DATA_FIXTURES = ("sample_data", "odd_data")
BOUNDS_SQL = {
    "stream_rollup_minute_final": CLOSED_MINUTE_BOUNDS_SQL,
    "stream_rollup_hour_chained": CLOSED_HOUR_BOUNDS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, in_background):
    data_dirs = {folder: request.getfixturevalue(folder) for folder in DATA_FIXTURES}

    def run_plan(folder: str, name: str = "stream_quote_pairs"):
        return PLANS[name](spark, data_dirs[folder])

    return in_background(
        test_closed_windows_hold_their_punctual_trades, run_plan
    ) | in_background(test_trades_pair_up, run_plan)


@pytest.mark.parametrize("folder", DATA_FIXTURES)
@pytest.mark.parametrize("name", BOUNDS_SQL)
def test_closed_windows_hold_their_punctual_trades(request, results, name, folder):
    windows = fetch_sql_rows(request.getfixturevalue(folder), BOUNDS_SQL[name])
    bounds = {(symbol, start): ranges for symbol, start, *ranges in windows}
    for symbol, start, *measures in collect_sorted_rows(results[folder, name].result()):
        assert all(
            low <= value <= high
            for value, (low, high) in zip(measures, bounds.pop((symbol, start)))
        )
    assert not any(min_trades for (min_trades, _), *_ in bounds.values())


@pytest.mark.parametrize("folder", DATA_FIXTURES)
def test_trades_pair_up(request, results, folder):
    assert (
        fetch_sql_rows(
            request.getfixturevalue(folder),
            WRONG_PAIRS_SQL,
            result=results[(folder,)].result(),
        )
        == []
    )


def test_same_late_trades_are_dropped_on_two_and_eight_cores(
    spark, sample_data, tmp_path
):
    name = "stream_rollup_minute_final"
    output_path = str(tmp_path / "minutes")
    command = [
        sys.executable,
        "-m",
        "tapemill",
        "--local",
        "2",
        "run",
        name,
        sample_data,
        "--save",
        output_path,
    ]
    with subprocess.Popen(
        command, cwd=Path(tapemill.__file__).parents[1]
    ) as two_core_process:
        eight_core_rows = collect_sorted_rows(PLANS[name](spark, sample_data))
    assert two_core_process.returncode == 0
    assert_rows(spark.read.parquet(output_path), eight_core_rows)


def test_dropped_trades_are_counted_for_closed_minutes_only(spark, tmp_path):
    on_time_ticks = [make_tick(1, at()), make_tick(2, at(180))]
    late_ticks = [
        make_tick(tick_id, at(second), received_at=at(days=1))
        for tick_id, second in enumerate([1, 2, 119, 120], 3)
    ]
    data_dir = write_data(
        tmp_path / "data", {"trade_ticks": on_time_ticks + late_ticks}
    )
    assert_rows(
        final_streams.stream_dropped_trades(spark, data_dir),
        [("A", at(), 1, 2), ("A", at(60), 0, 1)],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds ticks, restarts a job from its checkpoint and returns its cumulative output."""
    inbox = Inbox(spark, tmp_path / "ticks", "trade_ticks")
    output_dir = tmp_path / "table"
    checkpoint_dir = tmp_path / "progress"
    return lambda job, *ticks: append_stream(
        job(inbox.add(ticks)), str(output_dir), str(checkpoint_dir)
    )


def test_closed_minute_is_evicted_from_state_and_not_emitted_again(
    spark, tmp_path, deliver, caplog
):
    assert_rows(
        deliver(final.closed_minutes, make_tick(1, at(59)), make_tick(2, at(120))),
        [("A", at(), 1, 1.0)],
    )
    assert_rows(
        deliver(final.closed_minutes, make_tick(3, at(30)), make_tick(4, at(179.999))),
        [("A", at(), 1, 1.0)],
    )
    assert "1 partial totals came too late" in caplog.text
    state_df = spark.read.format("statestore").load(str(tmp_path / "progress"))
    assert_rows(state_df.select("key.window.start"), [(at(120),)])


def test_hourly_rollup_aggregates_minute_windows(deliver):
    ticks = [
        make_tick(tick_id, at(second), 2.0)
        for tick_id, second in enumerate([0, 1, 59, 3_599, 3_660])
    ]
    assert_rows(deliver(final.closed_hours, *ticks), [("A", at(), 4, 8.0, 2, 3)])


def test_pending_trade_is_evicted_from_join_state_after_one_minute(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "ticks", "trade_ticks")
    job_dirs = (str(tmp_path), str(tmp_path / "progress"))
    assert_rows(
        maintain_pairs(
            inbox.add([make_tick(1, at(), 2.0), make_tick(2, at(1), 4.0)]), *job_dirs
        ),
        [],
    )

    expected = [
        ("A", at(), 1, 2.0, 3, 3.0),
        ("A", at(1), 2, 4.0, None, None),
        ("A", at(61), 4, 1.0, 5, 1.0),
    ]
    second_batch = [
        make_tick(3, at(), 3.0, side="Sell"),
        make_tick(4, at(61)),
        make_tick(5, at(61), side="Sell"),
    ]
    assert_rows(maintain_pairs(inbox.add(second_batch), *job_dirs), expected)

    third_batch = [make_tick(6, at(1), side="Sell"), make_tick(7, at(61), side="Sell")]
    assert_rows(
        maintain_pairs(inbox.add(third_batch), *job_dirs),
        [*expected, ("A", at(61), 4, 1.0, 7, 1.0)],
    )
    assert_rows(
        KeyedTable(spark, job_dirs[0], PENDING_TRADES).read().select("tick_id"),
        [(4,), (5,), (7,)],
    )
    assert_rows(
        KeyedTable(spark, job_dirs[0], LATE_TRADES).read().select("tick_id"), [(6,)]
    )


def test_crash_between_append_and_state_commit_does_not_duplicate_pairs(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path / "ticks", "trade_ticks")
    job_dirs = (str(tmp_path), str(tmp_path / "progress"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "replace", crash)
        maintain_pairs(
            inbox.add([make_tick(1, at()), make_tick(2, at(), side="Sell")]), *job_dirs
        )
    pairs_df = maintain_pairs(inbox.add([make_tick(3, at())]), *job_dirs)
    assert_rows(pairs_df.select("buy_tick_id", "sell_tick_id"), [(1, 2), (3, 2)])


def test_replay_emits_each_row_once_in_arrival_order(spark, odd_data, tmp_path):
    arrivals = collect_sorted_rows(
        read_table(spark, odd_data, "trade_ticks").select("received_at", "tick_id")
    )
    replay_steps = replay(
        spark,
        odd_data,
        "trade_ticks",
        f"{tmp_path}/legs",
        12 * HOUR,
        ["received_at", "tick_id"],
    )
    snapshots = [
        collect_sorted_rows(
            append_stream(step, f"{tmp_path}/rows", f"{tmp_path}/progress")
        )
        for step in replay_steps
    ]
    assert len(snapshots) == len({(ts.date(), ts.hour // 12) for ts, _ in arrivals}) > 1
    assert snapshots[-1] == arrivals and all(
        rows == arrivals[: len(rows)] for rows in snapshots
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("stream_rollup_minute_final", ("A", at(), 1, 1.0)),
        ("stream_rollup_hour_chained", ("A", at(), 1, 1.0, 1, 1)),
        ("stream_quote_pairs", ("A", at(), 1, 1.0, None, None)),
    ],
)
def test_rerun_completes_replay_after_crash(
    spark, tmp_path, monkeypatch, name, expected
):
    def crash_after_first_step(*args):
        yield next(replay(*args))
        crash()

    data_dir = write_data(
        tmp_path / "data",
        {"trade_ticks": [make_tick(1, at()), make_tick(2, at(days=1))]},
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(final_streams, "replay", crash_after_first_step)
        PLANS[name](spark, data_dir, f"{tmp_path}/out")
    assert_rows(PLANS[name](spark, data_dir, f"{tmp_path}/out"), [expected])
