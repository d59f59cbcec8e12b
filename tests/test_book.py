"""Test correctness and shuffle volume of per-minute best prices on edge-case, sparse and hot order book levels."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tapemill.files.scratch import materialize
from tapemill.market import book
from tapemill.operators.skew import split_by_duplication
from tapemill.plans.quotes import BOOK_BEST_PRICES_SQL, book_best_prices
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
    write_data,
)

# All deltas are synthetic test data.
QUIET = [
    (
        "A",
        level,
        "update",
        "Buy" if level % 2 else "Sell",
        1 + step,
        100.0 + level,
        at(minutes=level + 7 * step),
    )
    for level in range(200)
    for step in range(5)
]
HOT_LEVEL_DELTAS = [
    ("A", -1, "update", "Buy", 1 + step % 7, 290.0 + step % 19, at(step / 10))
    for step in range(5_000)
]
EDGE_CASE_DELTAS = [
    ("B", 1, "update", None, 5, None, at(minutes=-1)),
    ("B", 1, "insert", "Buy", None, 10.0, at()),
    ("B", 1, "update", None, 6, None, at(minutes=1)),
    ("B", 1, "update", None, 0, None, at(minutes=2)),
    ("B", 1, "update", None, 7, None, at(minutes=3)),
    ("B", 1, "update", "Sell", None, None, at(minutes=4)),
    ("B", 1, "update", None, None, float("nan"), at(minutes=5)),
    ("B", 1, "update", None, None, 11.0, at(minutes=6)),
    ("B", 1, "delete", None, None, None, at(days=2)),
    ("B", 1, "delete", None, None, None, at(days=3)),
    ("B", 1, "insert", None, None, None, at(days=3)),
    ("B", 1, "update", None, 9, None, at(days=4)),
    ("B", 2, "insert", "buy", 1, 12.0, at(days=1)),
    ("B", 2, "update", "Buy", None, None, at(days=5)),
    ("B", 3, None, "Buy", 1, 99.0, at(minutes=8)),
    ("B", 3, "insert", "Buy", 1, 99.0, None),
    ("B", None, "insert", "Buy", 1, 99.0, at(minutes=9)),
    (None, 3, "insert", "Buy", 1, 99.0, at()),
]


def with_delta_ids(deltas: list[tuple]) -> list[tuple]:
    return [(delta_id, *delta) for delta_id, delta in enumerate(deltas)]


@pytest.fixture
def stored(monkeypatch):
    """Capture the intermediate DataFrames that the job materializes, in call order."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(book, "materialize", materialize_spy)
    return captured_dfs


@pytest.mark.parametrize(
    "deltas",
    [
        [],
        with_delta_ids(EDGE_CASE_DELTAS + QUIET + HOT_LEVEL_DELTAS)
        + with_delta_ids(EDGE_CASE_DELTAS)[::3],
    ],
    ids=["empty", "mixed"],
)
def test_best_prices_handle_null_duplicate_and_out_of_order_deltas(
    spark, tmp_path, deltas
):
    data_dir = write_data(tmp_path, {"book_deltas": deltas[::-1]})
    assert_matches_sql(
        book_best_prices(spark, data_dir), data_dir, BOOK_BEST_PRICES_SQL
    )


def test_shuffles_sparse_levels_once_and_preaggregates_hot_level(spark, stored):
    book.get_best_prices_by_minute(
        create_df(spark, "book_deltas", with_delta_ids(QUIET + HOT_LEVEL_DELTAS))
    )
    stored[0].collect()
    assert count_shuffled_rows(stored[0]) < 1.2 * len(QUIET)


def test_split_by_duplication_preserves_rows_and_key_groups(spark):
    unique_rows = [(key, step) for key in (None, 1) for step in range(50)]
    hot_key_rows = [(2, step % 3) for step in range(500)] + [(2, None)]
    sparse_df, hot_df = split_by_duplication(
        create_df(spark, "key int, step int", unique_rows + hot_key_rows),
        ["key"],
        col("step"),
    )
    assert_rows(sparse_df, unique_rows)
    assert_rows(hot_df, hot_key_rows)


def test_minute_aggregation_runs_only_once(spark, stored):
    result = book.get_best_prices_by_minute(
        create_df(spark, "book_deltas", with_delta_ids(EDGE_CASE_DELTAS))
    )
    plans = [get_physical_plan(df) for df in (*stored, result)]
    assert sum(plan.count("partial_sum(buy_size#") for plan in plans) == 1
