"""Tests comparing as-of joins and the tiled outer join with naive reference implementations."""

from __future__ import annotations

from random import Random

import pytest

from tapemill.operators.joins import as_of_join, as_of_sum
from tapemill.operators.skew import find_hot_keys, tiled_outer_join
from tests.support import assert_rows, at, create_df, collect_sorted_rows

_random = Random(3)
FACTS = [
    (key, None if second is None else at(second), _random.choice([None, *range(9)]))
    for key in ("a", "b", None)
    for second in (None, 100, *_random.sample(range(0, 400, 7), 30))
]
PROBES = [
    (
        i,
        _random.choice(["a", "a", "b", "unknown", None]),
        _random.choice([None, at(100), at(i - 20)]),
    )
    for i in range(500)
]


def facts_as_of(key: str | None, ts) -> list[tuple]:
    valid_facts = [fact for fact in FACTS if None not in (*fact[:2], ts)]
    return sorted(fact for fact in valid_facts if fact[0] == key and fact[1] <= ts)


@pytest.fixture(scope="module")
def sides(spark):
    probes_df = create_df(spark, "id bigint, key string, ts timestamp", PROBES)
    return probes_df, create_df(spark, "key string, since timestamp, value int", FACTS)


def test_as_of_join_matches_latest_row_at_or_before_timestamp(sides):
    joined_df = as_of_join(*sides, "key", probe_ts="ts", fact_ts="since")
    expected = [
        (*probe, *[(None, None, None), *facts_as_of(*probe[1:])][-1][1:])
        for probe in PROBES
    ]
    assert_rows(joined_df, expected)


def test_as_of_sum_includes_all_rows_at_or_before_timestamp(sides):
    totals_df = as_of_sum(
        *sides, "key", probe_ts="ts", fact_ts="since", measures=["value"]
    )
    assert_rows(
        totals_df,
        [
            (*probe, sum(fact[2] or 0 for fact in facts_as_of(*probe[1:])))
            for probe in PROBES
        ],
    )


def test_as_of_sum_includes_all_facts_with_tied_timestamps(spark):
    facts_df = create_df(
        spark,
        "id int, key string, since timestamp, value int",
        [(n, "a", at(), 1) for n in range(3_000)],
    )
    probes_df = create_df(
        spark,
        "key string, ts timestamp",
        [("a", at(-1e-6)), ("a", at()), ("a", at(1e-6))],
    )
    totals_df = as_of_sum(
        probes_df, facts_df, "key", probe_ts="ts", fact_ts="since", measures=["value"]
    )
    assert_rows(
        totals_df, [("a", at(-1e-6), 0), ("a", at(), 3_000), ("a", at(1e-6), 3_000)]
    )


def test_find_hot_keys_detects_skewed_key_by_sampling(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 600) AS key")
    assert_rows(find_hot_keys(df, ["key"], 2_000), [(-1,)])


@pytest.mark.parametrize("rows_per_tile", [1, 6, 1_000])
def test_tiled_outer_join_matches_full_outer_join(spark, rows_per_tile):
    def make_join_input(value_col: str, key_counts: dict):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return create_df(
            spark,
            f"key string, {value_col} int, id int",
            [(key, n % 7, n) for n, key in enumerate(keys)],
        )

    left_df = make_join_input(
        "a",
        {
            "crowded": 40,
            "long left": 25,
            "only left": 15,
            "pair": 1,
            "long right": 1,
            None: 9,
        },
    )
    right_df = make_join_input(
        "b",
        {
            "crowded": 30,
            "long left": 2,
            "only right": 1,
            "pair": 1,
            "long right": 20,
            None: 9,
        },
    )
    expected_df = left_df.drop("id").join(right_df.drop("id"), "key", "full_outer")
    assert_rows(
        tiled_outer_join(left_df, right_df, ["key"], "id", rows_per_tile),
        collect_sorted_rows(expected_df),
    )
