"""Tests for price metrics that SQL cannot express, using iterative Python reference implementations."""

from __future__ import annotations

import statistics
from itertools import accumulate, combinations, groupby
from random import Random

import pytest

from tapemill.columns import TRADE_ORDER
from tapemill.market import backtest
from tapemill.market.alerts import detect_price_moves
from tapemill.operators import correlation
from tapemill.operators.blocks import BlockPartitioner
from tapemill.plans import prices
from tapemill.plans.common_sql import PRICED_TRADES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    create_df,
    fetch_sql_rows,
    make_tick,
)

ORDERED_TRADES_SQL = f"WITH {PRICED_TRADES} SELECT tick_id, symbol, event_ts, price FROM trades ORDER BY 2, 3, 1"


def compute_expected_alerts(trades: list[tuple]) -> list[tuple]:
    alerts = []
    for _, (first_trade, *remaining_trades) in groupby(
        trades, lambda trade: (trade[1], trade[2].date())
    ):
        anchor_price = first_trade[3]
        for *trade, price in remaining_trades:
            if price >= anchor_price * 1.01 or price <= anchor_price * 0.99:
                alerts.append(
                    (
                        *trade,
                        price,
                        anchor_price,
                        "up" if price > anchor_price else "down",
                    )
                )
                anchor_price = price
    return alerts


def test_price_move_alerts_match_reference_implementation(spark, data):
    assert_rows(
        prices.price_move_alerts(spark, data),
        compute_expected_alerts(fetch_sql_rows(data, ORDERED_TRADES_SQL)),
    )


@pytest.mark.parametrize(
    ("blocks", "max_rows"), [(1, 10**6), (13, 10**6), (300, 10**6), (3, 50)]
)
def test_price_move_alerts_are_independent_of_block_partitioning(
    spark, blocks, max_rows
):
    rng = Random(8)
    price_paths = {
        "calm": accumulate(
            (rng.choice([-0.05, 0, 0.05]) for _ in range(3_000)), initial=100.0
        ),
        "wild": (
            rng.choice([1.0, 99.0, 100.0, 100.5, 101.0, 5_000.0]) for _ in range(500)
        ),
        "rising": (100 + step / 100 for step in range(1_000)),
    }
    price_points = [
        (symbol, at(step // 3 * 100), price)
        for symbol, path in price_paths.items()
        for step, price in enumerate(path)
    ]
    trades = [(tick_id, *point) for tick_id, point in enumerate(price_points)]
    ticks_df = create_df(
        spark,
        "trade_ticks",
        [
            make_tick(tick_id, ts, price, symbol=symbol)
            for tick_id, symbol, ts, price in trades
        ],
    )
    partitioner = BlockPartitioner.fit(ticks_df.select(*TRADE_ORDER), blocks)
    assert_rows(
        detect_price_moves(ticks_df, blocks=partitioner, max_rows=max_rows),
        compute_expected_alerts(trades),
    )


def test_ema_matches_recurrence_over_minute_closes(spark, data):
    closes = {
        (symbol, ts.replace(second=0, microsecond=0)): price
        for _, symbol, ts, price in fetch_sql_rows(data, ORDERED_TRADES_SQL)
    }
    expected, emas = [], {}
    for (symbol, minute), close in closes.items():
        fast, slow = emas.get(symbol, (close, close))
        emas[symbol] = fast + 2 / 13 * (close - fast), slow + 2 / 27 * (close - slow)
        expected.append((symbol, minute, close, *emas[symbol]))
    assert_rows(prices.price_ema(spark, data), expected)


def test_backtest_is_independent_of_chunk_size(spark, odd_data, monkeypatch):
    monkeypatch.setattr(backtest, "BARS_PER_CHUNK", 7)
    assert_matches_sql(
        prices.momentum_backtest(spark, odd_data),
        odd_data,
        prices.MOMENTUM_BACKTEST_SQL,
    )


def test_correlations_are_independent_of_series_and_time_chunk_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "SERIES_PER_PANEL", 3)
    monkeypatch.setattr(correlation, "STEPS_PER_STRETCH", 7)
    rng = Random(9)
    series = {
        name: {step: rng.gauss(0, 1) for step in rng.sample(range(-20, 30), 25)}
        for name in "abcdefgＺ😀"
    }
    series |= {
        "flat": dict.fromkeys(range(30), 0.1),
        "apart": {100: 1.0, 101: 2.0},
        "once": {100: 5.0},
    }

    expected = []
    for left, right in combinations(sorted(series), 2):
        if common_steps := series[left].keys() & series[right].keys():
            xs, ys = (
                [series[name][step] for step in common_steps] for name in (left, right)
            )
            has_variance = len(set(xs)) > 1 and len(set(ys)) > 1
            expected.append(
                (
                    left,
                    right,
                    len(common_steps),
                    statistics.correlation(xs, ys) if has_variance else None,
                )
            )
    rows = [
        (name, *point) for name, points in series.items() for point in points.items()
    ]
    series_df = create_df(spark, "name string, step bigint, value double", rows)
    assert_rows(
        correlation.pairwise_correlation(series_df, "name", "step", "value"), expected
    )
