"""Reports on recent complete hours from the hour table. The current hour and hours without trades are omitted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from tapemill.functions.time import HOUR, floor_datetime, floor_timestamp, add_micros
from tapemill.functions.trades import sum_or_zero, rollup_total_aggs


def filter_last_hours(
    hour_df: DataFrame, n: int, as_of: datetime | None = None
) -> DataFrame:
    """Filter to the ``n`` complete hours before ``as_of`` and rename ``bucket_ts`` to ``hour_start``."""
    end = floor_datetime(as_of, HOUR)
    in_range = (col("bucket_ts") >= end - timedelta(hours=n)) & (col("bucket_ts") < end)
    return hour_df.filter(in_range).withColumnRenamed("bucket_ts", "hour_start")


def trades_by_hour(
    hour_df: DataFrame, as_of: datetime | None = None, n: int = 6
) -> DataFrame:
    """Return the trade count per symbol and hour."""
    return filter_last_hours(hour_df, n, as_of).select(
        "symbol", "hour_start", "total_trades"
    )


def volume_by_hour(
    hour_df: DataFrame, as_of: datetime | None = None, n: int = 6
) -> DataFrame:
    """Return the volume per symbol and hour."""
    return filter_last_hours(hour_df, n, as_of).select(
        "symbol", "hour_start", "trades_volume"
    )


def volume_by_symbol(
    hour_df: DataFrame, as_of: datetime | None = None, n: int = 6
) -> DataFrame:
    """Return the total volume per symbol over the last ``n`` complete hours."""
    return (
        filter_last_hours(hour_df, n, as_of)
        .groupBy("symbol")
        .agg(F.sum("trades_volume").alias("trades_volume"))
    )


def market_totals(
    hour_df: DataFrame, as_of: datetime | None = None, n: int = 12
) -> DataFrame:
    """Return the market-wide trade count and volume per hour."""
    return (
        filter_last_hours(hour_df, n, as_of)
        .groupBy("hour_start")
        .agg(*rollup_total_aggs())
    )


def explode_report_hours(hour_df: DataFrame, n: int) -> DataFrame:
    """Explode each row into one per ``report_hour`` whose ``n``-hour lookback includes it, with a 1-based ``age``."""
    exploded_df = hour_df.withColumn("age", explode(sequence(lit(1), lit(n))))
    return exploded_df.withColumn(
        "report_hour", add_micros(floor_timestamp("bucket_ts", HOUR), col("age") * HOUR)
    )


def totals_by_report_hour(
    hour_df: DataFrame, lookback_hours: Sequence[int] = (6, 12)
) -> DataFrame:
    """Compute rolling totals per symbol and historical ``report_hour`` for each window in ``lookback_hours``."""
    age = col("age")
    aggs = [
        sum_or_zero(when(age <= n, col(measure))).alias(f"{prefix}_{n}h")
        for n in lookback_hours
        for prefix, measure in (("trades", "total_trades"), ("volume", "trades_volume"))
    ]
    return (
        explode_report_hours(hour_df, max(lookback_hours))
        .groupBy("symbol", "report_hour")
        .agg(*aggs)
    )
