"""Tests for plan thresholds, checked against hand-computed results on both sides of each boundary."""

from __future__ import annotations

import json

import pytest

from tapemill.functions.time import HOUR, MINUTE
from tapemill.plans.catalog import PLANS
from tests.support import assert_rows, at, make_tick, write_data


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named plan on the given input tables."""
    return lambda name, **tables: PLANS[name](spark, write_data(tmp_path, tables))


def make_writes(*rows: tuple) -> list[tuple]:
    return [(write_id, *row, at()) for write_id, row in enumerate(rows)]


def test_spike_requires_twenty_trades_and_over_five_times_trailing_hour_mean(run):
    now = at(hours=1)
    earlier = [("even", at(), 240), ("above", at(), 239), ("long ago", at(-60), 999)]
    current = [
        ("even", now, 20),
        ("above", now, 20),
        ("long ago", now, 20),
        ("few", now, 19),
    ]
    spikes_df = run(
        "activity_spikes",
        minute_writes=make_writes(*((*row, 1.0) for row in earlier + current)),
    )
    expected = [("above", now, 20, 239, 1_200 / 239), ("long ago", now, 20, 0, None)]
    assert_rows(spikes_df, [*expected, *((*row, 0, None) for row in earlier)])


def test_feed_gap_must_exceed_five_minutes(run):
    ticks = [
        make_tick(1, at(-300)),
        make_tick(2, at()),
        make_tick(3, at()),
        make_tick(4, at(300.000001)),
    ]
    assert_rows(
        run("feed_gaps", trade_ticks=ticks), [("A", at(), at(300.000001), 300_000_001)]
    )


def test_reconciliation_volume_tolerance_is_one_part_per_million(run):
    minutes = [
        (symbol, at(60), 2, 1e6) for symbol in ("near", "far", "count", "no hour")
    ]
    hours = [
        ("near", 2, 1e6 - 0.5),
        ("far", 2, 1e6 - 1.5),
        ("count", 3, 0.0),
        ("no minutes", 1, 1.0),
    ]
    hour_writes = make_writes(*((symbol, at(), *totals) for symbol, *totals in hours))
    mismatches_df = run(
        "rollup_reconcile", minute_writes=make_writes(*minutes), hour_writes=hour_writes
    )
    assert dict(mismatches_df.select("symbol", "problem").collect()) == {
        "far": "volume_differs",
        "count": "count_differs",
        "no hour": "hour_missing",
        "no minutes": "minutes_missing",
    }


def test_quote_is_valid_until_next_two_sided_quote_for_at_most_one_hour(run):
    quotes = [
        (at(minutes=30), 1.0, 2.0),
        (at(minutes=40), 1.0, None),
        (at(minutes=50), 1.0, 5.0),
        (at(hours=3), 2, 1),
    ]
    spreads_df = run(
        "time_weighted_spread",
        quote_writes=make_writes(*(("A", *quote) for quote in quotes)),
    )
    expected = [
        (at(), 30 * MINUTE, 2.0),
        (at(hours=1), 50 * MINUTE, 4.0),
        (at(hours=3), HOUR, -1.0),
    ]
    assert_rows(spreads_df, [("A", *row) for row in expected])
