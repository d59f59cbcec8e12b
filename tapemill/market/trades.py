"""Validity filters, deduplication and delivery audits for the trade archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    unix_micros,
    when,
)

from tapemill.columns import DELIVERY_ORDER
from tapemill.functions.time import (
    HOUR,
    MINUTE,
    floor_timestamp,
    micros_between,
    period_index,
    utc_date,
)
from tapemill.functions.trades import is_finite, sum_or_zero, trade_value
from tapemill.operators.blocks import assign_blocks, assign_day_blocks
from tapemill.operators.scan import lag_value, running_max, scan
from tapemill.operators.windows import top_n_per_group

_CONTENT_COLUMNS = ("symbol", "side", "size", "price", "event_ts")


def countable_trades(ticks: DataFrame) -> DataFrame:
    """Return ticks that are valid for aggregation: non-null symbol, size and event time, and a finite price."""
    has_required_fields = (
        col("symbol").isNotNull()
        & col("size").isNotNull()
        & col("event_ts").isNotNull()
    )
    return ticks.filter(has_required_fields & is_finite(col("price")))


def filter_priced_trades(ticks: DataFrame) -> DataFrame:
    """Return countable trades with a positive size and price, for use in price analysis."""
    return countable_trades(ticks).filter((col("size") > 0) & (col("price") > 0))


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Keep the first delivery of each trade, adding a ``deliveries`` count and a ``conflicting`` content flag.

    Ticks without a trade id are treated as distinct trades and skip the shuffle.
    """
    first_delivery = F.min(struct(*DELIVERY_ORDER, *_CONTENT_COLUMNS))
    content = struct(*_CONTENT_COLUMNS)
    deduplicated = (
        ticks.filter(col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(
            *(
                first_delivery[name].alias(name)
                for name in ("tick_id", *_CONTENT_COLUMNS)
            ),
            count("*").alias("deliveries"),
            (F.min(content) != F.max(content)).alias("conflicting"),
        )
    )
    trades_without_id = ticks.filter(col("trade_id").isNull()).select(
        "tick_id",
        "trade_id",
        *_CONTENT_COLUMNS,
        lit(1).alias("deliveries"),
        lit(False).alias("conflicting"),
    )
    return trades_without_id.unionByName(deduplicated)


def compute_hourly_lateness(
    trades: DataFrame, watermark_delay: int = MINUTE
) -> DataFrame:
    """Compute the hourly trade count and volume that a watermark of ``watermark_delay`` microseconds could drop.

    A trade's lag is measured against the latest event time, across all symbols, received at or before its arrival.
    """
    # Break arrival ties by descending event time, so that tied trades share the same running maximum.
    order_cols = ("received_at", "age", "tick_id")
    arrivals = assign_blocks(
        trades.withColumn("age", -unix_micros("event_ts")), order_cols
    )
    lag = micros_between("event_ts", "newest")
    return (
        scan(arrivals, [], order_cols, newest=running_max(col("event_ts")))
        .groupBy("symbol", floor_timestamp("event_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("total_trades"),
            count_if(lag >= watermark_delay).alias("late_trades"),
            sum_or_zero(when(lag >= watermark_delay, trade_value())).alias(
                "late_volume"
            ),
            F.max(lag).alias("max_lag_us"),
        )
    )


def find_trading_gaps(trades: DataFrame, gap_threshold: int = 5 * MINUTE) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` microseconds between consecutive trades of a symbol."""
    # No qualifying gap fits inside a bucket of this width, so only each bucket's first and last trade are needed.
    buckets = trades.groupBy(
        "symbol", period_index("event_ts", gap_threshold).alias("cell")
    ).agg(F.min("event_ts").alias("gap_end"), F.max("event_ts").alias("last_trade"))
    return (
        scan(
            assign_day_blocks(buckets, "gap_end"),
            ["symbol"],
            ["gap_end"],
            gap_start=lag_value(col("last_trade")),
        )
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            micros_between("gap_start", "gap_end").alias("gap_us"),
        )
        .filter(col("gap_us") > gap_threshold)
    )


def get_largest_trades_per_day(trades: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` trades by value for each symbol and UTC day."""
    with_value = trades.withColumns(
        {"trade_date": utc_date("event_ts"), "trade_value": trade_value()}
    )
    ranked = top_n_per_group(
        with_value, ["symbol", "trade_date"], [desc("trade_value"), "tick_id"], n
    )
    return ranked.select(
        "symbol", "trade_date", "rank", "tick_id", "event_ts", "trade_value"
    )
