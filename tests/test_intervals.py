"""Tests comparing interval and time window operators with brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tapemill.functions.time import DAY, HOUR, MINUTE, SECOND, floor_datetime
from tapemill.operators.intervals import max_over_covering_intervals, merge_intervals
from tapemill.operators.windows import (
    add_lagged_columns,
    aggregate_sliding_hour,
    add_trailing_aggregates,
    explode_window_hours,
)
from tests.support import assert_rows, at, create_df, count_shuffled_rows

_random = Random(4)
SERIES = [
    (key, at(second, minutes=minute), _random.randrange(100))
    for key in "ab"
    for minute, second in [
        (0, -1e-6),
        (1, 30),
        *((10 * step, 0) for step in _random.sample(range(-30, 300), 150)),
    ]
]


@pytest.fixture(scope="module")
def series(spark):
    return create_df(spark, "key string, ts timestamp, value int", SERIES)


def test_intervals_merge_across_bucket_and_day_boundaries(spark):
    rng = Random(5)
    starts = [
        day * 86_400 + rng.randrange(-400, 400) for day in range(6) for _ in range(90)
    ]
    intervals = [
        (rng.choice("ab"), start, start + rng.choice([0, 0, 0, 4, 30]))
        for start in starts
    ]
    intervals += [
        ("a", 86_000, 3 * 86_400),
        ("edge", 0, 0),
        ("edge", 10, 10),
        ("edge", 20.000001, 20.000001),
    ]
    expected = []
    for key, start, end in sorted(intervals):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 10:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    df = create_df(
        spark,
        "key string, a timestamp, z timestamp, n int",
        [(key, at(start), at(end), 1) for key, start, end in intervals],
    )
    merged_df = merge_intervals(df, "key", "a", "z", 10 * SECOND, ["n"])
    assert_rows(
        merged_df,
        [(key, at(start), at(end), count) for key, start, end, count in expected],
    )


def test_covering_max_returns_max_interval_value_per_point(spark):
    rng = Random(6)
    lengths = [0, 1, 1, 2, 3, 7, 8, 9, 64, 100, 1_023, 1_024, 1_025, 3_000]
    starts = [(rng.choice("abcdef"), rng.randrange(-2_000, 2_000)) for _ in range(200)]
    intervals = [
        (key, start, start + rng.choice(lengths), rng.randrange(1_000))
        for key, start in starts
    ]
    points = {
        (key, bound + offset)
        for key, *bounds, _ in intervals
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    result_df = max_over_covering_intervals(
        create_df(spark, "key string, a bigint, z bigint, value int", intervals),
        create_df(spark, "key string, x bigint", points),
        "key",
        start="a",
        end="z",
        at="x",
        values=["value"],
    )
    values_by_point = {
        (key, x): [
            value
            for interval_key, start, end, value in intervals
            if interval_key == key and start <= x < end
        ]
        for key, x in points
    }
    assert_rows(
        result_df,
        [(*point, max(values)) for point, values in values_by_point.items() if values],
    )


def test_covering_max_ignores_null_keys_null_positions_and_duplicate_points(spark):
    intervals = [("a", 0, 5, 1), ("a", 0, 5, 1), ("a", 4, 9, None)]
    intervals += [("a", None, 9, 7), ("a", 0, None, 7), (None, 0, 9, 7)]
    points_df = create_df(
        spark,
        "key string, x int",
        [("a", 4), ("a", 4), ("a", 8), ("a", 9), ("a", None), (None, 4)],
    )
    for rows, expected in [(intervals, [("a", 4, 1), ("a", 8, None)]), ([], [])]:
        intervals_df = create_df(
            spark, "key string, a bigint, z bigint, value int", rows
        )
        assert_rows(
            max_over_covering_intervals(
                intervals_df,
                points_df,
                "key",
                start="a",
                end="z",
                at="x",
                values=["value"],
            ),
            expected,
        )


def test_covering_max_does_not_shuffle_points_once_per_level(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    intervals_df = create_df(
        session,
        "key string, a bigint, z bigint, value int",
        [("a", 0, 5_000, 1), ("a", 3, 4_990, 2)],
    )
    points_df = create_df(
        session, "key string, x bigint", [("a", x) for x in range(5_000)]
    )
    result_df = max_over_covering_intervals(
        intervals_df, points_df, "key", start="a", end="z", at="x", values=["value"]
    )
    assert len(result_df.collect()) == 5_000
    assert count_shuffled_rows(result_df) < 3 * 5_000


@pytest.mark.parametrize(("reach", "until"), [(HOUR, 0), (HOUR, 1), (DAY + HOUR, HOUR)])
def test_trailing_windows_span_day_boundaries(series, reach, until):
    def get_window_values(key, ts):
        start, end = (ts - timedelta(microseconds=offset) for offset in (reach, until))
        return [
            value
            for row_key, row_ts, value in SERIES
            if row_key == key and start <= row_ts <= end
        ]

    expected = [
        (*row, sum(values) if (values := get_window_values(*row[:2])) else None)
        for row in SERIES
    ]
    assert_rows(
        add_trailing_aggregates(
            series, "key", "ts", reach, until=until, total=F.sum("value")
        ),
        expected,
    )


def test_lagged_columns_require_row_at_exact_time_offset(series):
    values = {(key, ts): value for key, ts, value in SERIES}
    expected = [
        (key, ts, value, values.get((key, ts - timedelta(hours=1))))
        for key, ts, value in SERIES
    ]
    assert_rows(add_lagged_columns(series, "key", "ts", HOUR, before="value"), expected)


def test_each_row_contributes_to_sixty_sliding_windows(series):
    totals = Counter()
    for key, ts, value in SERIES:
        totals.update(
            {
                (key, floor_datetime(ts, MINUTE) + timedelta(minutes=offset)): value
                for offset in range(60)
            }
        )
    result_df = aggregate_sliding_hour(
        explode_window_hours(series, "ts"), "key", "ts", F.sum("value")
    )
    assert_rows(result_df, [(*window, total) for window, total in totals.items()])
