"""Tests for point-in-time responses, which use only the writes made as of each request."""

from __future__ import annotations

from random import Random

import pytest

from tapemill.plans.requests import REQUEST_SERVED_ANSWERS_SQL, request_served_answers
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    count_shuffled_rows,
    write_data,
)


def make_response_row(
    request_id,
    symbol=None,
    *,
    hour=None,
    rank=None,
    trades=None,
    volume=None,
    buy=None,
    sell=None,
    age=None,
):
    return (
        request_id,
        symbol,
        hour,
        rank,
        trades,
        volume,
        buy,
        sell,
        None if age is None else age * 1_000_000,
    )


def test_request_sees_writes_at_or_before_its_timestamp(spark, tmp_path):
    requests = [
        (89, "/A/trades/1"),
        (90, "/A/trades/1"),
        (130, "/A/trades/999999999"),
        (130, "/A/trades/0"),
        (89, "/trades/hour/9"),
        (9, "/A/price"),
        (25, "/A/price"),
        (45, "/A/price"),
        (3_600, "/transactions/6-hours"),
        (3_700, "/volume/6-hours"),
        (3_800, "/total/12-hours"),
        (3_800, "/total/12-hours/"),
    ]
    tables = {
        "api_requests": [
            (request_id, at(second), path)
            for request_id, (second, path) in enumerate(requests)
        ],
        "minute_writes": [
            (1, "A", at(), 5, 50.0, at(30)),
            (3, "A", at(), 2, 20.0, at(90)),
            (2, "A", at(), 9, 90.0, at(90)),
            (4, "A", at(60), 1, None, at(80)),
        ],
        "hour_writes": [
            (1, "A", at(), 5, 50.0, at(30)),
            (2, "A", at(), 7, 70.0, at(3_650)),
            (3, "B", at(), 1, 1.5, at(3_750)),
        ],
        "quote_writes": [
            (1, "A", at(5), 1.0, None, at(10)),
            (2, "A", at(5), None, 2.0, at(20)),
            (3, "A", at(6), 3.0, None, at(30)),
            (4, "A", at(5), 4.0, 5.0, at(40)),
        ],
        "watchlists": [
            ("default", "B"),
            ("default", "A"),
            ("default", "A"),
            ("other", "C"),
        ],
    }
    expected = [
        make_response_row(0, "A", trades=5, age=59),
        make_response_row(1, "A", trades=2, age=0),
        make_response_row(2, "A", trades=3, age=40),
        make_response_row(3, "A", trades=0),
        make_response_row(4, "A", rank=1, volume=50.0, age=9),
        make_response_row(4, "B", rank=2, volume=0.0),
        make_response_row(5, "A"),
        make_response_row(6, "A", buy=1.0, sell=2.0, age=5),
        make_response_row(7, "A", buy=3.0, age=15),
        make_response_row(8, "A", hour=at(), trades=5, age=3_570),
        make_response_row(9, "A", hour=at(), volume=70.0, age=50),
        make_response_row(10, hour=at(), trades=8, volume=71.5, age=50),
    ]
    assert_rows(request_served_answers(spark, write_data(tmp_path, tables)), expected)


def test_responses_match_sql_with_early_late_tied_and_duplicate_writes(spark, tmp_path):
    rng = Random(7)

    def random_ts():
        return at(
            rng.choice([0, 0, 0, 1, 59]),
            minutes=rng.randrange(8),
            hours=rng.choice([0, 1, 2, 7, 13]),
        )

    def generate_writes(first_values, second_values):
        rows = [
            (
                write_id,
                rng.choice("AAABC"),
                random_ts(),
                rng.choice(first_values),
                rng.choice(second_values),
                random_ts(),
            )
            for write_id in range(500)
        ]
        return rows + rows[:50]

    paths = [
        f"/{symbol}/trades/{n}"
        for symbol in "ABZ"
        for n in (0, 1, 2, 5, 61, 400, 999_999_999)
    ]
    paths += [f"/trades/hour/{n}" for n in (0, 1, 3, 9)] + [
        f"/{symbol}/price" for symbol in "ABCZ"
    ]
    paths += ["/transactions/6-hours", "/volume/6-hours", "/total/12-hours", None]
    totals = [None, 0, 3, 8, 2_000_000_000], [None, 0.0, 0.25, 7.5, 1e12]
    tables = {
        "api_requests": [
            (request_id, random_ts(), rng.choice(paths)) for request_id in range(600)
        ],
        "minute_writes": generate_writes(*totals),
        "hour_writes": generate_writes(*totals),
        "quote_writes": generate_writes([None, 1.0, 2.0], [None, 3.0, 4.0]),
        "watchlists": [("default", symbol) for symbol in "ZYCBA"],
    }
    data_dir = write_data(tmp_path, tables)
    assert_matches_sql(
        request_served_answers(spark, data_dir), data_dir, REQUEST_SERVED_ANSWERS_SQL
    )


@pytest.mark.parametrize(
    "path", ["/transactions/6-hours", "/total/12-hours", "/trades/hour/4"]
)
def test_later_replay_does_not_shuffle_each_request_once_per_key(spark, tmp_path, path):
    def make_replayed_writes(keys):
        writes = [
            (key, written_at)
            for written_at in (at(hours=6), at(hours=9))
            for key in keys
        ]
        return [
            (i, *key, i, i / 4, written_at)
            for i, (key, written_at) in enumerate(writes)
        ]

    hour_keys = [
        (f"S{symbol}", at(hours=hour)) for symbol in range(40) for hour in range(1, 6)
    ]
    minute_keys = [
        (f"S{symbol}", at(hours=5, minutes=minute))
        for symbol in range(4)
        for minute in range(10, 60)
    ]
    requests = [
        (request_id, at(request_id / 10, hours=6), path) for request_id in range(2_000)
    ]
    tables = {
        "api_requests": requests,
        "minute_writes": make_replayed_writes(minute_keys),
        "hour_writes": make_replayed_writes(hour_keys),
        "watchlists": [("default", f"S{symbol}") for symbol in range(4)],
    }
    data_dir = write_data(tmp_path, tables)
    result_df = request_served_answers(spark, data_dir)
    assert_matches_sql(result_df, data_dir, REQUEST_SERVED_ANSWERS_SQL)
    assert 0 < count_shuffled_rows(result_df) < len(requests) * len(hour_keys) / 10


def test_trade_counts_preaggregate_on_time_writes_before_shuffle(spark, tmp_path):
    writes = [
        (second, "A", at(minutes=second // 60), second % 60 + 1, 1.0, at(second))
        for second in range(3_840)
    ]
    requests = [(n, at(minutes=64), f"/A/trades/{n}") for n in range(65)]
    data_dir = write_data(tmp_path, {"api_requests": requests, "minute_writes": writes})
    result_df = request_served_answers(spark, data_dir)
    assert_matches_sql(result_df, data_dir, REQUEST_SERVED_ANSWERS_SQL)
    assert 0 < count_shuffled_rows(result_df) < len(writes) / 2
