"""Approximate distributions and distinct counts using sketches whose size is independent of the trade count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    pmod,
)

from tapemill.functions.time import (
    HOUR,
    floor_timestamp,
    micros_between,
    period_index,
    utc_date,
)
from tapemill.functions.trades import trade_value
from tapemill.operators.statistics import find_frequent_values

ALL_TIME = "all"

# A quantile's rank error is at most the row count divided by this value.
VALUE_ACCURACY = 1_000
# With this k, the rank error of a KLL sketch is below 0.05% with 99% confidence.
DELAY_SKETCH_K = 8_192
# 2 ** 14 registers give a standard error of 0.8% in at most 16 KiB.
DISTINCT_SKETCH_BITS = 14


def estimate_value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trade value per symbol and UTC day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        trade_value(), list(quantiles.values()), VALUE_ACCURACY
    )
    return trades.groupBy("symbol", utc_date("event_ts").alias("trade_date")).agg(
        count("*").alias("total_trades"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def estimate_delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate delivery latency percentiles per hour, per day and overall.

    Each tick is added to one hourly sketch; the hourly sketches are merged for the daily and overall results.
    """
    delay = micros_between("event_ts", "received_at")
    hourly_sketches = (
        ticks.filter(col("event_ts").isNotNull())
        .groupBy(floor_timestamp("received_at", HOUR).alias("hour"))
        .agg(
            kll_sketch_agg_bigint(delay, DELAY_SKETCH_K).alias("sketch"),
            F.max(delay).alias("max_us"),
        )
    )
    day = utc_date("hour").cast("string")
    hour = format_string("%sT%02d", day, pmod(period_index("hour", HOUR), lit(24)))
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    return (
        hourly_sketches.withColumn("period", explode(array(hour, day, lit(ALL_TIME))))
        .groupBy("period")
        .agg(
            kll_merge_agg_bigint("sketch", DELAY_SKETCH_K).alias("sketch"),
            F.max("max_us").alias("max_us"),
        )
        .select(
            "period",
            kll_sketch_get_n_bigint("sketch").alias("n_rows"),
            *(
                kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
                for name, q in quantiles.items()
            ),
            "max_us",
        )
    )


def build_daily_trade_sketches(ticks: DataFrame) -> DataFrame:
    """Count ``deliveries`` and build a HyperLogLog ``sketch`` of trade ids per symbol and arrival day."""
    return (
        ticks.filter(col("symbol").isNotNull() & col("trade_id").isNotNull())
        .groupBy("symbol", utc_date("received_at").alias("day"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg("trade_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_trades(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into delivery counts and estimated distinct trades per symbol, daily and overall."""
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit(ALL_TIME)))
        )
        .groupBy("symbol", "period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
        )
    )


def find_frequent_prices(trades: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Find the (symbol, price) pairs that account for at least ``min_share`` of all trades."""
    frequent_prices = find_frequent_values(trades, ["symbol", "price"], min_share)
    return frequent_prices.toDF("symbol", "price", "estimated_trades", "all_trades")
