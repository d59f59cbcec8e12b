"""Aggregate trades by symbol and time bucket, and derive time series from the rollup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from tapemill.feed.messages import TRADE
from tapemill.files.scratch import materialize
from tapemill.functions.time import DAY, HOUR, MINUTE, floor_timestamp, add_micros
from tapemill.functions.trades import (
    BUY,
    SELL,
    first_price,
    last_price,
    when_side,
    sum_or_zero,
    rollup_total_aggs,
    trade_total_aggs,
    trade_value,
)
from tapemill.operators.blocks import assign_day_blocks
from tapemill.operators.scan import running_total, scan
from tapemill.operators.windows import (
    add_lagged_columns,
    aggregate_sliding_hour,
    add_trailing_aggregates,
    explode_window_hours,
)


def bucket(period: int, ts_col: str = "event_ts") -> Column:
    """Return the start of each row's tumbling window, aliased as ``bucket_ts``."""
    return floor_timestamp(ts_col, period).alias("bucket_ts")


def roll_up_trades(trades: DataFrame, period: int) -> DataFrame:
    """Aggregate trade count and volume per symbol and tumbling window of ``period`` microseconds.

    Also supports streaming DataFrames in update or complete output mode.
    """
    return trades.groupBy("symbol", bucket(period)).agg(*trade_total_aggs())


def downsample_rollup(rollup: DataFrame, period: int, *extra_aggs: Column) -> DataFrame:
    """Re-aggregate a rollup to a longer period without rescanning the trades."""
    return rollup.groupBy("symbol", bucket(period, "bucket_ts")).agg(
        *rollup_total_aggs(), *extra_aggs
    )


def roll_up_minutes_to_hours(minute_rollup: DataFrame) -> DataFrame:
    """Downsample a minute rollup to hours, adding a count of ``active_minutes``."""
    return downsample_rollup(
        minute_rollup, HOUR, count("*").cast("int").alias("active_minutes")
    )


def roll_up_by_channel(trades: DataFrame, period: int = HOUR) -> DataFrame:
    """Roll up topic trades, aggregating actual trades separately from order-book and liquidation inserts."""
    is_trade = col("channel") == TRADE
    return trades.groupBy("symbol", bucket(period)).agg(
        count_if(is_trade).alias("true_trades"),
        sum_or_zero(when(is_trade, trade_value())).alias("true_volume"),
        count_if(~is_trade).alias("other_trades"),
        sum_or_zero(when(~is_trade, trade_value())).alias("other_volume"),
    )


def build_candles(trades: DataFrame, period: int = MINUTE) -> DataFrame:
    """Build OHLC candles with volume-weighted average price (VWAP) from priced trades."""
    return (
        trades.groupBy(bucket(period), "symbol")
        .agg(
            first_price().alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            last_price().alias("close_price"),
            count("*").alias("total_trades"),
            F.sum("size").alias("total_size"),
            (F.sum(trade_value()) / F.sum("size")).alias("vwap"),
        )
        .selectExpr("symbol", "* EXCEPT (symbol)")
    )


def compute_buying_pressure(trades: DataFrame) -> DataFrame:
    """Compute buy and sell size per symbol and minute, with a running total of the net size."""
    size = col("size")
    buy_size = sum_or_zero(when_side(BUY, size))
    sell_size = sum_or_zero(when_side(SELL, size))
    minute_sizes = trades.groupBy("symbol", bucket(MINUTE)).agg(
        buy_size.alias("buy_size"),
        sell_size.alias("sell_size"),
        (F.sum(size) - buy_size - sell_size).alias("other_size"),
        (buy_size - sell_size).alias("net_size"),
    )
    blocked = assign_day_blocks(materialize(minute_sizes), "bucket_ts")
    with_running_net = scan(
        blocked, ["symbol"], ["bucket_ts"], running_net=running_total(col("net_size"))
    )
    return with_running_net.select(*minute_sizes.columns, "running_net")


def fill_missing_minutes(minute_rollup: DataFrame) -> DataFrame:
    """Return a row for every minute of each day on which a symbol trades, with minute and trailing-hour totals."""
    # One placeholder row at the start of an hour falls in the trailing window of exactly that hour's 60 minutes.
    calendar = (
        minute_rollup.select("symbol", bucket(DAY, "bucket_ts"))
        .distinct()
        .withColumn("offset", explode(sequence(lit(0), lit(DAY - HOUR), lit(HOUR))))
        .select(
            "symbol",
            add_micros("bucket_ts", col("offset")).alias("bucket_ts"),
            lit(True).alias("on_calendar"),
        )
    )
    is_current_minute = floor_timestamp("bucket_ts", MINUTE) == col("minute_ts")
    totals = aggregate_sliding_hour(
        explode_window_hours(
            minute_rollup.unionByName(calendar, allowMissingColumns=True), "bucket_ts"
        ),
        "symbol",
        "bucket_ts",
        sum_or_zero(when(is_current_minute, col("total_trades"))).alias("total_trades"),
        sum_or_zero(when(is_current_minute, col("trades_volume"))).alias(
            "trades_volume"
        ),
        sum_or_zero("total_trades").alias("hour_trades"),
        sum_or_zero("trades_volume").alias("hour_volume"),
        bool_or("on_calendar").alias("on_calendar"),
    )
    return totals.filter("on_calendar").drop("on_calendar")


def detect_spikes(
    minute_rollup: DataFrame, min_trades: int = 20, factor: int = 5
) -> DataFrame:
    """Return minutes whose trade count is at least ``min_trades`` and over ``factor`` times the prior hour's mean."""
    hourly_rate = col("total_trades") * 60
    prior_trades = col("prior_trades")
    counts = minute_rollup.select("symbol", "bucket_ts", "total_trades")
    return (
        add_trailing_aggregates(
            counts,
            "symbol",
            "bucket_ts",
            HOUR,
            until=1,
            prior_trades=F.sum("total_trades"),
        )
        .fillna({"prior_trades": 0})
        .filter(
            (col("total_trades") >= min_trades) & (hourly_rate > factor * prior_trades)
        )
        .withColumn("ratio", try_divide(hourly_rate, prior_trades))
    )


def rank_symbols_by_volume(hour_rollup: DataFrame) -> DataFrame:
    """Compute each symbol's hourly volume ``rank`` and market ``share``, along with its rank in the previous hour."""
    volume = col("trades_volume")
    # Each window partition has only one row per symbol, regardless of the number of underlying trades.
    hour_window = Window.partitionBy("hour_start")
    ranked = hour_rollup.select(
        col("bucket_ts").alias("hour_start"), "symbol", volume
    ).withColumns(
        {
            "rank": row_number().over(hour_window.orderBy(volume.desc(), "symbol")),
            "share": try_divide(volume, F.sum(volume).over(hour_window)),
        }
    )
    return add_lagged_columns(
        ranked, "symbol", "hour_start", HOUR, previous_rank="rank"
    )
