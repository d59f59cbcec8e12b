"""Measures of each symbol's price path. All take priced trades (`tapemill.market.trades.priced_trades`)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, sqrt, struct

from tapemill.columns import TRADE_ORDER
from tapemill.files.scratch import materialize
from tapemill.functions.time import HOUR, MINUTE, floor_timestamp
from tapemill.functions.trades import last_price
from tapemill.market.rollups import bucket
from tapemill.operators.blocks import assign_blocks, assign_day_blocks
from tapemill.operators.scan import lag_value, running_max, scan
from tapemill.operators.smoothing import add_exponential_moving_averages
from tapemill.operators.statistics import exact_median

# The customary lengths, in steps, of the fast and the slow average.
EMA_SPANS = {"ema_fast": 12, "ema_slow": 26}


def get_closing_prices(trades: DataFrame, period: int) -> DataFrame:
    """Each symbol's last price in every period in which it trades."""
    last = trades.groupBy(bucket(period), "symbol").agg(
        last_price().alias("close_price")
    )
    return last.select("symbol", "bucket_ts", "close_price")


def compute_close_emas(
    trades: DataFrame, spans: Mapping[str, int] = EMA_SPANS
) -> DataFrame:
    """Minute closes with one exponential moving average per entry of ``spans``; quiet minutes are no steps."""
    minutes = assign_day_blocks(
        materialize(get_closing_prices(trades, MINUTE)), "bucket_ts"
    )
    weights = {name: 2 / (span + 1) for name, span in spans.items()}
    return add_exponential_moving_averages(
        minutes, "symbol", "bucket_ts", "close_price", weights
    )


def find_price_outliers(
    trades: DataFrame, tolerance: float = 0.05, min_trades: int = 5
) -> DataFrame:
    """The trades priced more than ``tolerance`` away from the exact median of their symbol and hour."""
    hourly = trades.withColumn("hour_start", floor_timestamp("event_ts", HOUR))
    # Once stored, the medians have a known size, so the trades need no shuffle while they are few enough.
    medians = materialize(
        exact_median(hourly, ["symbol", "hour_start"], "price").filter(
            col("n_rows") >= min_trades
        )
    )
    deviation = col("price") / col("median") - 1
    return (
        hourly.join(medians, ["symbol", "hour_start"])
        .filter(F.abs(deviation) > tolerance)
        .select(
            "tick_id",
            "symbol",
            "price",
            col("median").alias("median_price"),
            deviation.alias("deviation"),
        )
    )


def compute_hourly_volatility(trades: DataFrame) -> DataFrame:
    """The root of the summed squares of the trade-to-trade log returns that end in each hour."""
    log_return = log(col("price") / col("price_before"))
    return (
        scan(
            assign_blocks(trades, TRADE_ORDER),
            ["symbol"],
            TRADE_ORDER,
            price_before=lag_value(col("price")),
        )
        .filter(col("price_before").isNotNull())
        .groupBy("symbol", floor_timestamp("event_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_returns"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )


def compute_max_drawdowns(trades: DataFrame) -> DataFrame:
    """Each symbol's deepest fall from an earlier peak; the first one if several are equally deep."""
    drawdown = 1 - col("price") / col("peak")
    trough = F.min(struct((-drawdown).alias("depth"), *TRADE_ORDER, "peak", "price"))
    return (
        scan(
            assign_blocks(trades, TRADE_ORDER),
            ["symbol"],
            TRADE_ORDER,
            peak=running_max(col("price")),
        )
        .groupBy("symbol")
        .agg(
            F.abs(trough["depth"]).alias("max_drawdown"),
            trough["peak"].alias("peak_price"),
            trough["price"].alias("trough_price"),
            trough["event_ts"].alias("trough_ts"),
        )
    )
