"""Backtest a trend-following strategy on minute bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    product,
    sequence,
    signum,
    struct,
)

from tapemill.files.scratch import materialize
from tapemill.functions.time import MINUTE, utc_date
from tapemill.market.prices import get_closing_prices
from tapemill.operators.blocks import assign_day_blocks
from tapemill.operators.scan import running_total, scan

# Each symbol's bars are processed in chunks of this size, plus overlapping earlier bars to cover the lookback.
BARS_PER_CHUNK = 100_000


def backtest_momentum(trades: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute the growth of a momentum strategy and of buy-and-hold for each symbol, lookback and day.

    The strategy is long during a bar if the previous bar closed above the close ``lookback`` bars earlier, and short
    if it closed below. Only minutes with priced trades count as bars.
    """
    bars = assign_day_blocks(
        materialize(get_closing_prices(trades, MINUTE)), "bucket_ts"
    )
    numbered_bars = scan(bars, ["symbol"], ["bucket_ts"], bar=running_total(lit(1)))
    primary_chunk, last_chunk = (
        floor((col("bar") + offset) / BARS_PER_CHUNK)
        for offset in (0, max(lookbacks) + 2)
    )

    def lag_close(offset: int) -> Column:
        return F.lag("close_price", offset).over(
            Window.partitionBy("symbol", "chunk").orderBy("bar")
        )

    def compute_position(lookback: int) -> Column:
        current, previous = (
            coalesce(signum(lag_close(lag) - lag_close(lag + lookback)), lit(0.0))
            for lag in (1, 2)
        )
        return struct(
            lit(lookback).alias("lookback"),
            current.alias("position"),
            (current != previous).alias("changed"),
        )

    gross_return = coalesce(col("close_price") / lag_close(1), lit(1.0))
    return (
        numbered_bars.withColumn("chunk", explode(sequence(primary_chunk, last_chunk)))
        .withColumns(
            {
                "ratio": gross_return,
                "stances": array(*map(compute_position, sorted(set(lookbacks)))),
            }
        )
        .filter(col("chunk") == primary_chunk)
        .select("symbol", "bucket_ts", "ratio", inline("stances"))
        .groupBy("symbol", "lookback", utc_date("bucket_ts").alias("trade_date"))
        .agg(
            count("*").alias("n_bars"),
            count_if("changed").alias("position_changes"),
            product(F.pow("ratio", "position")).alias("strategy_growth"),
            product("ratio").alias("hold_growth"),
        )
    )
