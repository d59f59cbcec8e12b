"""Tests for store batch jobs under reruns, out-of-order writes and interruptions."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tapemill.columns import QUOTE_KEY, QUOTE_PRICES
from tapemill.plans import store as plans
from tapemill.plans.catalog import PLANS, get_plan_sql
from tapemill.sources.tables import read_table
from tapemill.store import audits, loads, retention
from tapemill.store.keyed_table import KeyedTable
from tapemill.store.market_store import MarketStore
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    at,
    crash,
    create_df,
    make_tick,
)

IDEMPOTENT_PLANS = [
    "store_setup",
    "upsert_latest_wins",
    "rollup_hour_from_minute",
    "rollup_incremental_refresh",
    "minute_table_retention",
    "topic_replay_upsert",
    "stream_rollups_restart",
    "report_history",
]


@pytest.fixture
def store(spark, tmp_path) -> MarketStore:
    return MarketStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def second_runs(spark, odd_data, tmp_path_factory, in_background):
    output_dir = tmp_path_factory.mktemp("repeated")

    def run_twice(name: str):
        PLANS[name](spark, odd_data, str(output_dir / name))
        return PLANS[name](spark, odd_data, str(output_dir / name)).toArrow()

    return in_background(test_running_a_job_again_changes_nothing, run_twice)


@pytest.mark.parametrize("name", IDEMPOTENT_PLANS)
def test_running_a_job_again_changes_nothing(second_runs, odd_data, name):
    assert_matches_sql(second_runs[(name,)].result(), odd_data, get_plan_sql(name))


def test_repeated_backfill_leaves_totals_unchanged(spark, odd_data, tmp_path):
    plans.rollup_backfill_merge(spark, odd_data, str(tmp_path))
    rerun_df = plans.rollup_backfill_merge(spark, odd_data, str(tmp_path)).drop(
        "outcome"
    )
    assert_matches_sql(
        rerun_df,
        odd_data,
        f"SELECT * EXCLUDE outcome FROM ({plans.ROLLUP_BACKFILL_MERGE_SQL})",
    )


def test_upsert_ignores_stale_writes(spark, store, odd_rows, odd_data):
    newest_first = sorted(
        odd_rows["minute_writes"], key=lambda write: write[-1], reverse=True
    )
    for batch in (newest_first[:300], newest_first[300:]):
        store.minutes.upsert(create_df(spark, "minute_writes", batch))
    assert_matches_sql(store.minutes.read(), odd_data, plans.UPSERT_LATEST_WINS_SQL)


def test_splitting_skewed_keys_preserves_version_history(spark, odd_data):
    history_df = audits.build_version_history(
        read_table(spark, odd_data, "minute_writes"), max_writes=2
    )
    assert_matches_sql(history_df, odd_data, plans.MINUTE_TABLE_HISTORY_SQL)


def test_quotes_are_stored_newest_first_and_manual_entry_overwrites_both_prices(
    spark, store
):
    writes = [
        (minute, "A", at(minutes=minute), 8.0, 9.0, at(days=9_000))
        for minute in range(3)
    ]
    store.load_quote_log(create_df(spark, "quote_writes", writes))
    (file,) = store.quotes.read().inputFiles()
    assert pq.read_table(file)["quote_ts"].to_pylist() == [at(120), at(60), at()]

    store.enter_quotes([("A", at(), 1, 2), ("B", at(), 3, 4)])
    expected = [
        ("A", at(), 1.0, 2.0),
        ("A", at(60), 8.0, 9.0),
        ("A", at(120), 8.0, 9.0),
        ("B", at(), 3.0, 4.0),
    ]
    assert_rows(store.quotes.read().select(*QUOTE_KEY, *QUOTE_PRICES), expected)


def test_incremental_load_includes_new_days_missed_days_and_late_rows(spark, tmp_path):
    hourly_table = KeyedTable(spark, str(tmp_path), loads.LOADED_HOURS)
    archive = []

    def append_and_load(*arrival_times) -> list[str]:
        archive.extend(
            make_tick(len(archive), at(), 2.0, received_at=ts) for ts in arrival_times
        )
        return loads.load_new_days(
            str(tmp_path), create_df(spark, "trade_ticks", archive)
        )

    assert append_and_load(at(10), at(days=2)) == ["2025-03-10", "2025-03-12"]
    assert append_and_load(at(days=1), at(1e-6, days=2)) == ["2025-03-11", "2025-03-12"]
    assert append_and_load() == []
    assert_rows(hourly_table.read(), [("A", at(), 4, 8.0, 3, date(2025, 3, 12))])
    assert append_and_load(at(10), at(5)) == ["2025-03-10"]
    assert_rows(hourly_table.read(), [("A", at(), 6, 12.0, 3, date(2025, 3, 12))])


def test_retention_reduces_storage_size(spark, sample_data, tmp_path):
    baseline_store = MarketStore(spark, str(tmp_path / "unfolded"))
    loads.restore_from_log(
        baseline_store.minutes, read_table(spark, sample_data, "minute_writes")
    )
    plans.minute_table_retention(spark, sample_data, str(tmp_path / "folded"))
    bytes_before, bytes_after = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("unfolded", "folded")
    )
    assert bytes_after < bytes_before / 2


def test_downsampling_crash_before_expiry_causes_no_data_loss_or_double_counting(
    spark, store, monkeypatch
):
    def upsert_minutes(*timestamps) -> None:
        store.minutes.upsert(
            create_df(
                spark,
                "minute_writes",
                [(1, "A", ts, 1, 2.0, at()) for ts in timestamps],
            )
        )

    timestamps = (at(), at(60), at(days=1))
    cutoff = date(2025, 3, 11)
    upsert_minutes(*timestamps)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.minutes, "replace", crash)
        retention.downsample_minutes_before(store, cutoff)
    assert_rows(
        retention.read_retained_totals(store),
        [("minute", "A", ts, 1, 2.0) for ts in timestamps],
    )

    retention.downsample_minutes_before(store, cutoff)
    assert store.minutes.days() == ["2025-03-11"]
    upsert_minutes(at(120))
    retention.downsample_minutes_before(store, cutoff)
    assert_rows(
        retention.read_retained_totals(store),
        [("day", "A", at(), 3, 6.0), ("minute", "A", at(days=1), 1, 2.0)],
    )
