"""Tests for sketch estimates against exact results, including groups that exceed a sketch's capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from tapemill.plans import trades
from tests.support import at, collect_sorted_rows, fetch_sql_rows, make_tick, write_data


@pytest.fixture(scope="module")
def dense_data(spark, tmp_path_factory) -> str:
    rng = Random(10)
    ticks = [
        make_tick(
            tick_id,
            at(tick_id * 2 - rng.lognormvariate(0, 2)),
            rng.lognormvariate(3, 1),
            trade_id=rng.randrange(60_000),
            received_at=at(tick_id * 2),
        )
        for tick_id in range(80_000)
    ]
    return write_data(tmp_path_factory.mktemp("dense"), {"trade_ticks": ticks})


@pytest.fixture(params=["sample_data", "odd_data", "dense_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: list, estimates: dict[float, float], rank_error: float
) -> None:
    for quantile, estimate in estimates.items():
        assert values[0] <= estimate <= values[-1]
        assert (
            bisect_left(values, estimate) <= (quantile + rank_error) * len(values) + 1
        )
        assert (
            bisect_right(values, estimate) >= (quantile - rank_error) * len(values) - 1
        )
    assert list(estimates.values()) == sorted(estimates.values())


def test_value_quantiles_are_within_rank_error_bound(spark, data):
    exact = {
        (symbol, day): sorted(values)
        for symbol, day, values in fetch_sql_rows(data, trades.DAILY_VALUES_SQL)
    }
    for symbol, day, count, *estimates in collect_sorted_rows(
        trades.approx_value_quantiles(spark, data)
    ):
        values = exact.pop((symbol, day))
        assert count == len(values)
        assert_quantiles(values, dict(zip((0.5, 0.9, 0.99), estimates)), 0.001)
    assert not exact


def test_delay_quantiles_are_within_rank_error_bound(spark, data):
    exact = {
        period: sorted(delays)
        for period, delays in fetch_sql_rows(data, trades.DELAYS_BY_PERIOD_SQL)
    }
    for period, count, *estimates, max_delay in collect_sorted_rows(
        trades.approx_feed_delay(spark, data)
    ):
        delays = exact.pop(period)
        assert (count, max_delay) == (len(delays), delays[-1])
        assert_quantiles(delays, dict(zip((0.5, 0.95, 0.99), estimates)), 0.002)
    assert not exact


def test_approx_distinct_trades_are_within_five_percent(spark, data):
    exact = {
        (symbol, period): counts
        for symbol, period, *counts in fetch_sql_rows(data, trades.DISTINCT_TRADES_SQL)
    }
    for symbol, period, delivery_count, estimate in collect_sorted_rows(
        trades.approx_distinct_trades(spark, data)
    ):
        row_count, distinct_count = exact.pop((symbol, period))
        assert delivery_count == row_count
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
    assert not exact
