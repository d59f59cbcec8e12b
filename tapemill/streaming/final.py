"""Watermarked rollups: each result is emitted once, and state is evicted as event time advances.

The rollups take streams of countable trades and return streams for `tapemill.streaming.runner.append_stream`. A
trade that arrives more than ``lateness`` behind the latest one may be dropped; `count_dropped_trades` counts those.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, window

from tapemill.columns import ROLLUP_KEY
from tapemill.functions.time import MINUTE, micros_between
from tapemill.functions.trades import rollup_total_aggs, trade_total_aggs
from tapemill.market.rollups import bucket

WATERMARK_DELAY = "1 minute"


def _aggregate_minute_windows(trades: DataFrame, lateness: str) -> DataFrame:
    windows = trades.withWatermark("event_ts", lateness).groupBy(
        "symbol", window("event_ts", "1 minute")
    )
    return windows.agg(*trade_total_aggs())


def _windows_to_rollup(windows: DataFrame) -> DataFrame:
    measure_cols = windows.drop("symbol", "window").columns
    return windows.select(
        "symbol", col("window.start").alias("bucket_ts"), *measure_cols
    )


def closed_minutes(trades: DataFrame, lateness: str = WATERMARK_DELAY) -> DataFrame:
    """Return per-symbol minute totals, emitted once the watermark closes each window."""
    return _windows_to_rollup(_aggregate_minute_windows(trades, lateness))


def closed_hours(trades: DataFrame, lateness: str = WATERMARK_DELAY) -> DataFrame:
    """Return per-symbol totals for each closed hour, aggregated from closed minute windows in the same stream."""
    hours = (
        _aggregate_minute_windows(trades, lateness)
        .groupBy("symbol", window("window", "1 hour"))
        .agg(
            *rollup_total_aggs(),
            count("*").cast("int").alias("active_minutes"),
            F.max("total_trades").alias("peak_minute_trades"),
        )
    )
    return _windows_to_rollup(hours)


def count_dropped_trades(
    trades: DataFrame, emitted_minutes: DataFrame, lateness: str = WATERMARK_DELAY
) -> DataFrame:
    """Return the closed minutes that are missing trades, with how many were ``counted`` and how many ``dropped``.

    ``trades`` is the stream's full input, and ``emitted_minutes`` is the corresponding output of `closed_minutes`.
    Spark's built-in metric cannot provide this, because it counts late rows only after partial aggregation.
    """
    close_delay_micros = MINUTE + pd.Timedelta(lateness) // pd.Timedelta(microseconds=1)
    max_event_ts = trades.agg(F.max("event_ts")).scalar()
    counted = coalesce("total_trades", lit(0))
    return (
        trades.groupBy("symbol", bucket(MINUTE))
        .count()
        .where(micros_between("bucket_ts", max_event_ts) >= close_delay_micros)
        .join(emitted_minutes, list(ROLLUP_KEY), "left")
        .select(
            *ROLLUP_KEY,
            counted.alias("counted"),
            (col("count") - counted).alias("dropped"),
        )
        .where("dropped > 0")
    )
