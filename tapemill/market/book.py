"""Reconstruct order books from a log of level deltas.

A delta may omit the side, price or size, and deltas arrive out of order. A level's *state* therefore stores each
field with the ordering key (``event_ts``, ``delta_id``) of the delta that set it. States merge by taking each
field's maximum, which works for both batch aggregation and the persisted live book.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, lit, struct, when

from tapemill.files.scratch import materialize
from tapemill.functions.time import MINUTE, period_index, period_start, utc_moment
from tapemill.functions.trades import BUY, SELL, is_finite, when_side
from tapemill.operators.blocks import assign_day_blocks
from tapemill.operators.intervals import max_over_covering_intervals
from tapemill.operators.keyed import greatest, merge_by_key
from tapemill.operators.scan import running_max, running_total, scan
from tapemill.operators.skew import split_by_duplication
from tapemill.operators.windows import top_n_per_group

LEVEL_KEY = ("symbol", "level_id")
STATE_FIELDS = {
    "side": "string",
    "price": "double",
    "size": "int",
    "deleted": "boolean",
}
NEWEST_FIELDS = greatest(*STATE_FIELDS)


def to_level_states(deltas: DataFrame) -> DataFrame:
    """Convert each valid delta to a partial level state containing only the fields it sets."""
    is_valid = (
        col("symbol").isNotNull()
        & col("level_id").isNotNull()
        & col("event_ts").isNotNull()
        & col("feed_action").isin("insert", "update", "delete")
    )
    fields = [
        when(
            col(name).isNotNull(),
            struct("event_ts", "delta_id", col(name).alias("value")),
        ).alias(name)
        for name in STATE_FIELDS
    ]
    return (
        deltas.filter(is_valid)
        .withColumn("deleted", col("feed_action") == "delete")
        .select(*LEVEL_KEY, *fields)
    )


def get_live_levels(states: DataFrame) -> DataFrame:
    """Return the levels resting in the order book, given one merged state per level."""
    levels = states.select(
        *LEVEL_KEY, *_state_value_columns(), col("deleted.event_ts").alias("changed_ts")
    )
    return levels.filter(_is_live()).drop("deleted")


def _state_value_columns() -> list[Column]:
    return [col(name)["value"].alias(name) for name in STATE_FIELDS]


def _is_live() -> Column:
    return (
        ~col("deleted")
        & col("side").isin(BUY, SELL)
        & is_finite(col("price"))
        & (col("size") > 0)
    )


def get_depth_at(
    deltas: DataFrame, as_of: datetime | None = None, depth: int = 25
) -> DataFrame:
    """Return the best ``depth`` prices per symbol and side at ``as_of``, with resting and cumulative size."""
    states = to_level_states(deltas.filter(col("event_ts") <= utc_moment(as_of)))
    price_levels = (
        get_live_levels(merge_by_key(states, LEVEL_KEY, NEWEST_FIELDS))
        .groupBy("symbol", "side", "price")
        .agg(F.sum("size").alias("resting_size"))
    )
    price_priority = when(col("side") == BUY, -col("price")).otherwise(col("price"))
    cumulative_size = F.sum("resting_size").over(
        Window.partitionBy("symbol", "side").orderBy("depth")
    )
    return top_n_per_group(
        price_levels, ["symbol", "side"], [price_priority], depth, "depth"
    ).select(
        "symbol",
        "side",
        "depth",
        "price",
        "resting_size",
        cumulative_size.alias("cumulative_size"),
    )


def get_best_prices_by_minute(deltas: DataFrame) -> DataFrame:
    """Return each side's best price and total resting size at the end of every minute in which a book changed.

    To avoid replaying the book row by row, each level is reduced to minute intervals of constant price and size.
    Resting size is then a running total of size changes, and the best price is the maximum over the intervals that
    cover the minute. Ask prices are temporarily negated so that the maximum is the best price on both sides.
    """
    cold_deltas, hot_deltas = split_by_duplication(
        deltas, LEVEL_KEY, period_index("event_ts", MINUTE)
    )
    # Pre-aggregating deltas by minute adds a second shuffle, which only pays off for hot levels. Range partitioning
    # keeps a symbol's cold levels in adjacent partitions, which makes downstream partial aggregation more effective.
    intervals = materialize(
        _build_level_intervals(cold_deltas.repartitionByRange(*LEVEL_KEY)).unionByName(
            _build_level_intervals(hot_deltas)
        )
    )
    size_cols = ("buy_size", "sell_size")
    price_cols = ("bid", "negated_ask")
    is_open_ended = col("until").isNull()
    minute_changes = materialize(
        intervals.groupBy("symbol", "minute").agg(
            *(F.sum(name).alias(f"{name}_change") for name in size_cols),
            *(
                F.max(when(is_open_ended, col(name))).alias(f"final_{name}")
                for name in price_cols
            ),
        )
    )
    bucket_ts = period_start(col("minute"), MINUTE)
    running_aggs = scan(
        assign_day_blocks(
            minute_changes.withColumn("bucket_ts", bucket_ts), "bucket_ts"
        ).drop("bucket_ts"),
        ["symbol"],
        ["minute"],
        **{name: running_total(col(f"{name}_change")) for name in size_cols},
        **{f"lasting_{name}": running_max(col(f"final_{name}")) for name in price_cols},
    )
    bounded_interval_prices = max_over_covering_intervals(
        intervals.filter(~is_open_ended),
        minute_changes,
        "symbol",
        start="minute",
        end="until",
        at="minute",
        values=price_cols,
    )
    return running_aggs.join(
        bounded_interval_prices, ["symbol", "minute"], "left"
    ).select(
        "symbol",
        bucket_ts.alias("bucket_ts"),
        F.greatest("lasting_bid", "bid").alias("best_buy"),
        (-F.greatest("lasting_negated_ask", "negated_ask")).alias("best_sell"),
        *size_cols,
    )


def _build_level_intervals(deltas: DataFrame) -> DataFrame:
    """For each level and minute with deltas, return the size change and the price ``until`` the next such minute."""
    states = to_level_states(deltas).withColumn(
        "minute", period_index("deleted.event_ts", MINUTE)
    )
    # After this aggregation even the hottest level has one row per minute, few enough for a window partition.
    by_minute = merge_by_key(states, ("minute", *LEVEL_KEY), NEWEST_FIELDS).select(
        "minute", *LEVEL_KEY, *_state_value_columns()
    )
    # Match the aggregation's output ordering, so rows that are not reshuffled need no extra sort.
    level_window = Window.partitionBy(*reversed(LEVEL_KEY)).orderBy("minute")
    cumulative_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = by_minute.withColumns(
        {
            name: last(name, ignorenulls=True).over(cumulative_window)
            for name in STATE_FIELDS
        }
    )

    def when_resting(side: str, value: Column) -> Column:
        return when(_is_live(), when_side(side, value))

    def compute_size_change(side: str) -> Column:
        size = coalesce(when_resting(side, col("size").cast("bigint")), lit(0))
        return size - lag(size, 1, 0).over(level_window)

    return filled.select(
        "symbol",
        "minute",
        lead("minute").over(level_window).alias("until"),
        when_resting(BUY, col("price")).alias("bid"),
        when_resting(SELL, -col("price")).alias("negated_ask"),
        compute_size_change(BUY).alias("buy_size"),
        compute_size_change(SELL).alias("sell_size"),
    )
