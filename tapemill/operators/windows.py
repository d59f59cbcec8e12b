"""Trailing time windows and top-N ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    row_number,
    sequence,
    unix_micros,
)

from tapemill.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_micros,
)

_MINUTES_PER_HOUR = HOUR // MINUTE


def add_trailing_aggregates(
    df: DataFrame,
    key: str,
    ts_col: str,
    lookback_us: int,
    *,
    until: int = 0,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key ``aggregates`` over ``lookback_us`` to ``until`` microseconds before each row, inclusive.

    Intended for time series with a bounded number of rows per key and day. The window is partitioned by key and
    day, and rows are replicated into any later days whose lookback includes them.
    """
    row_day = period_index(ts_col, DAY)
    target_days = sequence(row_day, period_index(add_micros(ts_col, lookback_us), DAY))
    window = (
        Window.partitionBy(key, "_day")
        .orderBy("_micros")
        .rangeBetween(-lookback_us, -until)
    )
    return (
        df.select(
            "*",
            unix_micros(ts_col).alias("_micros"),
            explode(target_days).alias("_day"),
        )
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_day") == row_day)
        .drop("_day", "_micros")
    )


def add_lagged_columns(
    df: DataFrame, key: str, ts_col: str, lag_us: int, **columns: str
) -> DataFrame:
    """Add aliased ``columns`` from the same key's row exactly ``lag_us`` microseconds earlier, or null if absent."""
    return add_trailing_aggregates(
        df,
        key,
        ts_col,
        lag_us,
        until=lag_us,
        **{name: F.max(source_col) for name, source_col in columns.items()},
    )


def explode_window_hours(df: DataFrame, ts_col: str) -> DataFrame:
    """Replicate each row for every ``hour`` index with a minute whose trailing one-hour window includes the row."""
    target_hours = sequence(
        period_index(ts_col, HOUR),
        period_index(add_micros(ts_col, HOUR - MINUTE), HOUR),
    )
    return df.withColumn("hour", explode(target_hours))


def aggregate_sliding_hour(
    exploded_df: DataFrame, key: str, ts_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key and ``minute_ts`` over that minute and the previous 59, omitting empty windows.

    Takes the output of `explode_window_hours`, so callers can filter out unneeded hours first. Unlike a sliding
    ``window``, it creates the 60 copies of each row after the shuffle, in the task that aggregates them.
    """
    row_minute = period_index(ts_col, MINUTE)
    hour_start_minute = col("hour") * _MINUTES_PER_HOUR
    lookback_minutes = _MINUTES_PER_HOUR - 1
    target_minutes = sequence(
        greatest(row_minute, hour_start_minute),
        least(row_minute, hour_start_minute) + lookback_minutes,
    )
    # Set the partition count explicitly, or Spark would size tasks by the small input rather than the exploded rows.
    num_partitions = int(
        exploded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        exploded_df.repartition(num_partitions, key, "hour")
        .withColumn("minute", explode(target_minutes))
        .withColumn("minute_ts", period_start(col("minute"), MINUTE))
        .groupBy(key, "hour", "minute_ts")
        .agg(*aggregates)
        .drop("hour")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark optimizes this pattern into a window group limit, so each task shuffles at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
