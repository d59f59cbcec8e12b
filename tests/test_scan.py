"""Tests for block partitioning and block-based ordered operators, checked against window functions and Python loops."""

from __future__ import annotations

import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lag,
    last,
    lead,
    lit,
    when,
)

from tapemill.operators import scan as scans
from tapemill.operators.blocks import BLOCK, BlockPartitioner
from tapemill.operators.smoothing import add_exponential_moving_averages
from tapemill.operators.statistics import exact_median
from tests.support import assert_rows, at, create_df, collect_sorted_rows

ORDER = ["ts", "id"]


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events: one key has half of the rows, one timestamp has a third, and some values are null."""
    rng = Random(1)
    rows = [
        (
            rng.choice("aaaabbcd"),
            at(rng.choice([0, rng.randrange(-500, 500), rng.randrange(10**6)])),
            event_id,
            rng.choice([None, *range(-5, 9)]),
        )
        for event_id in rng.sample(range(10**13, 10**13 + 9_000), 3_000)
    ]
    return create_df(
        spark,
        "key string, ts timestamp, id bigint, value int",
        [*rows, ("alone", at(), 1, None)],
    )


def test_blocks_preserve_order_and_split_skewed_timestamp(events):
    partitioned_df = BlockPartitioner.fit(events.select(*ORDER), 20).assign(
        events, ORDER
    )
    block_ids = [
        block
        for _, _, block in collect_sorted_rows(partitioned_df.select(*ORDER, BLOCK))
    ]
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, set(block_ids))) < 2 * len(block_ids) / 20


def test_all_null_column_yields_single_block(spark):
    df = create_df(spark, "a bigint", [(None,)] * 100)
    assert_rows(BlockPartitioner.fit(df, 10).assign(df, ["a"]).distinct(), [(None, 0)])


def test_block_count_scales_with_row_count(events):
    assert (
        BlockPartitioner.fit(
            events.select(*ORDER), at_least=2, max_rows=100
        ).rows_per_block
        <= 100
    )


def test_blocks_preserve_order_of_ids_beyond_double_precision(spark):
    df = create_df(
        spark,
        "a bigint, b bigint",
        [(2**60 + i % 5, -i) for i in range(500)] + [(None, 1)],
    )
    block_ids = [
        block
        for _, _, block in collect_sorted_rows(
            BlockPartitioner.fit(df, 10).assign(df, ["a", "b"])
        )
    ]
    assert block_ids == sorted(block_ids)


@pytest.mark.parametrize(("key", "blocks"), [(["key"], 1), (["key"], 400), ([], 7)])
def test_scans_match_window_functions(events, key, blocks):
    value, event_id = col("value"), col("id")
    result_df = scans.scan(
        BlockPartitioner.fit(events.select(*ORDER), blocks).assign(events, ORDER),
        key,
        ORDER,
        total=scans.running_total(value),
        overall=scans.overall_total(value),
        peak=scans.running_max(value * event_id),
        before=scans.lag_value(event_id),
        after=scans.lead_value(event_id),
        last_eight=scans.latest(["id", "ts"], where=value == 8),
    )
    key_window = Window.partitionBy(*key or [lit(0)])
    ordered_window = key_window.orderBy(*ORDER)
    expected_df = events.select(
        "*",
        coalesce(F.sum(value).over(ordered_window), lit(0)),
        F.sum(value).over(key_window),
        F.max(value * event_id).over(ordered_window),
        lag(event_id).over(ordered_window),
        lead(event_id).over(ordered_window),
        last(when(value == 8, event_id), ignorenulls=True).over(ordered_window),
    )
    assert_rows(
        result_df.withColumn("last_eight", col("last_eight.id")).drop(BLOCK),
        collect_sorted_rows(expected_df),
    )


def test_exact_median_matches_python_median(events):
    df = events.dropna().withColumn(
        "value", (col("value") * (col("id") % 50)).cast("double")
    )
    df = df.withColumn(
        "key", concat("key", when(col("key") != "a", col("id") % 200).otherwise(0))
    )
    values_by_key = defaultdict(list)
    for key, value in collect_sorted_rows(df.select("key", "value")):
        values_by_key[key].append(value)
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    ]
    assert_rows(exact_median(df, ["key"], "value"), expected)


@pytest.mark.parametrize("block_length", [1, 70, 5_000])
def test_exponential_moving_averages_match_recurrence(spark, block_length):
    rng = Random(2)
    weights = {"fast": 0.9, "slow": 0.01}
    series = {
        "long": [rng.choice([1e9, *range(1, 200)]) * 1.0 for _ in range(1_200)],
        "single": [3.0],
    }
    expected = []
    for key, values in series.items():
        averages = [values[0]] * 2
        for step, value in enumerate(values):
            averages = [
                average + weight * (value - average)
                for average, weight in zip(averages, weights.values())
            ]
            expected.append((key, step, value, *averages))
    df = create_df(
        spark, "key string, step int, value double", [row[:3] for row in expected]
    )
    partitioned_df = df.withColumn(BLOCK, floor(col("step") / block_length))
    assert_rows(
        add_exponential_moving_averages(
            partitioned_df, "key", "step", "value", weights
        ),
        expected,
    )
