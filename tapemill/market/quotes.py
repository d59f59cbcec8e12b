"""Build quotes by pairing buy and sell prices, and compute quote metrics.

Functions that sort a symbol's quotes take an optional ``partitioner``; see `tapemill.operators.blocks.assign_blocks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, xxhash64

from tapemill.columns import QUOTE_KEY, QUOTE_PRICES
from tapemill.files.scratch import materialize
from tapemill.functions.time import HOUR, floor_timestamp, micros_between, add_micros
from tapemill.functions.trades import BUY, SELL, when_side
from tapemill.operators.blocks import BlockPartitioner, assign_blocks
from tapemill.operators.joins import as_of_join
from tapemill.operators.scan import lead_value, latest, scan
from tapemill.operators.skew import tiled_outer_join


def to_one_sided_quotes(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each buy or sell trade to a quote with only that side's price set."""
    return trades.filter(col("side").isin(BUY, SELL)).select(
        "symbol",
        col("event_ts").alias("quote_ts"),
        when_side(BUY, col("price")).alias("buy_price"),
        when_side(SELL, col("price")).alias("sell_price"),
        *extra_cols,
    )


def get_highest_quotes(trades: DataFrame) -> DataFrame:
    """Return one quote per symbol and timestamp, with each side's highest price."""
    return (
        to_one_sided_quotes(trades)
        .groupBy(*QUOTE_KEY)
        .agg(*(F.max(name).alias(name) for name in QUOTE_PRICES))
    )


def join_buy_sell_prices(trades: DataFrame) -> DataFrame:
    """Full outer join the topic's buy and sell trades on symbol and timestamp.

    A join key with m buys and n sells produces m * n rows; use `get_highest_quotes` to keep the output size linear.
    """
    trades_with_id = trades.withColumn("trade", xxhash64("msg_id", "element_no"))
    one_sided = materialize(to_one_sided_quotes(trades_with_id, "trade"))
    buys, sells = (
        one_sided.filter(col(name).isNotNull()).select(*QUOTE_KEY, name, "trade")
        for name in QUOTE_PRICES
    )
    return tiled_outer_join(buys, sells, QUOTE_KEY, "trade")


def forward_fill(
    quotes: DataFrame, partitioner: BlockPartitioner | None = None
) -> DataFrame:
    """Forward-fill quotes with each side's last known price and that price's timestamp."""
    latest_by_side = {
        side: latest(
            [f"{side}_price", "quote_ts"], where=col(f"{side}_price").isNotNull()
        )
        for side in ("buy", "sell")
    }
    return scan(
        assign_blocks(quotes, ["quote_ts"], partitioner),
        ["symbol"],
        ["quote_ts"],
        **latest_by_side,
    ).select(
        *QUOTE_KEY,
        "buy.buy_price",
        col("buy.quote_ts").alias("buy_ts"),
        "sell.sell_price",
        col("sell.quote_ts").alias("sell_ts"),
    )


def filter_two_sided_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quotes that have both prices, and cast the prices to double."""
    is_two_sided = col("buy_price").isNotNull() & col("sell_price").isNotNull()
    return quotes.filter(is_two_sided).select(
        *QUOTE_KEY, *(col(name).cast("double") for name in QUOTE_PRICES)
    )


def compute_effective_spreads(
    trades: DataFrame, quotes: DataFrame, partitioner: BlockPartitioner | None = None
) -> DataFrame:
    """Compute each trade's effective spread: twice its distance from the prevailing two-sided quote's mid price."""
    mids = filter_two_sided_quotes(quotes).select(
        *QUOTE_KEY, ((col("buy_price") + col("sell_price")) / 2).alias("mid_price")
    )
    trade_prices = trades.select("tick_id", "symbol", "event_ts", "price")
    matched = as_of_join(
        trade_prices,
        mids,
        "symbol",
        probe_ts="event_ts",
        fact_ts="quote_ts",
        blocks=partitioner,
    )
    spread = 2 * F.abs(col("price") - col("mid_price"))
    return matched.select(
        "tick_id", *QUOTE_KEY, "mid_price", spread.alias("effective_spread")
    )


def compute_hourly_spreads(
    quotes: DataFrame, partitioner: BlockPartitioner | None = None
) -> DataFrame:
    """Compute the time-weighted mean spread per symbol and hour. Each quote is valid for at most one hour."""
    blocked = assign_blocks(filter_two_sided_quotes(quotes), ["quote_ts"], partitioner)
    quote_hour = floor_timestamp("quote_ts", HOUR)
    end_ts = least(
        "replaced_at", add_micros("quote_ts", HOUR), add_micros("hour_start", HOUR)
    )
    duration_us = col("stood")
    spread = col("sell_price") - col("buy_price")
    return (
        scan(blocked, ["symbol"], ["quote_ts"], replaced_at=lead_value(col("quote_ts")))
        .withColumn(
            "hour_start", explode(array(quote_hour, add_micros(quote_hour, HOUR)))
        )
        .withColumn("stood", micros_between(greatest("quote_ts", "hour_start"), end_ts))
        .filter(duration_us > 0)
        .groupBy("symbol", "hour_start")
        .agg(
            F.sum(duration_us).alias("covered_us"),
            (F.sum(duration_us * spread) / F.sum(duration_us)).alias("mean_spread"),
        )
    )
