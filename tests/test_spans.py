"""Tests for the point-in-interval join, checked against a brute-force comparison of all pairs."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import spark_partition_id

from tapemill.operators.spans import interval_join
from tests.support import assert_rows, at, create_df


def run_interval_join(spark, probes, intervals):
    dfs = create_df(spark, "probe int, ts timestamp", probes), create_df(
        spark, "span int, a timestamp, b timestamp", intervals
    )
    return interval_join(
        *dfs, probe_ts="ts", start="a", end="b", probes_per_block=4, spans_per_tile=10
    )


def test_each_probe_matches_exactly_its_containing_intervals(spark):
    rng = Random(3)

    def random_ts():
        return rng.choice(
            [None, at(20), at(20), *(at(rng.randrange(-40, 40)) for _ in range(7))]
        )

    probes = [(i, random_ts()) for i in range(200)]
    intervals = [(i, random_ts(), random_ts()) for i in range(200)] + [
        (200, at(days=-9), at(days=9))
    ]
    probes, intervals = probes + probes[:20], intervals + intervals[:20]
    expected = [
        (probe, interval)
        for probe, ts in probes
        for interval, a, b in intervals
        if ts and a and b and a <= ts < b
    ]
    assert_rows(
        run_interval_join(spark, probes, intervals).select("probe", "span"), expected
    )


def test_matches_for_skewed_timestamp_are_spread_across_partitions(spark):
    for num_probes, num_intervals in ((1_000, 1), (1, 1_000)):
        joined_df = run_interval_join(
            spark,
            [(n, at(1)) for n in range(num_probes)],
            [(n, at(), at(2)) for n in range(num_intervals)],
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 1_000 and max(partition_sizes) < 400
