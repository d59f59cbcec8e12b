"""Trade side classification using only prices and timestamps.

Fills of the same order share a timestamp and side. Buyers pay the ask, so a buy order tends to be priced above
adjacent orders and to fill at rising prices. Each order is encoded as a *pattern* of four such price comparisons,
and the model is the smoothed fraction of buys per pattern. It has at most 256 rows regardless of the training data
and can be stored as a regular table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    signum,
    when,
)

from tapemill.files.scratch import materialize
from tapemill.functions.time import utc_moment
from tapemill.functions.trades import BUY, SELL
from tapemill.operators.blocks import BlockPartitioner
from tapemill.operators.scan import lead_value, lag_value, scan

_ORDER_KEY = ["symbol", "event_ts"]


def extract_order_patterns(trades: DataFrame) -> DataFrame:
    """Compute each order's ``pattern`` and count its ``buys`` and ``sells``. Patterns never use the side label."""
    orders = trades.groupBy(*_ORDER_KEY).agg(
        min_by("price", "tick_id").alias("opening"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        count_if(col("side") == BUY).alias("buys"),
        count_if(col("side") == SELL).alias("sells"),
    )
    open_price, pattern = col("opening"), lit(0)
    for reference_col in ("low", "high", "before", "after"):
        # Encode each comparison as a base-4 digit: lower, equal, higher or missing.
        pattern = pattern * 4 + coalesce(
            signum(open_price - col(reference_col)).cast("int") + 1, lit(3)
        )
    with_blocks = BlockPartitioner.fit(trades.select("event_ts")).assign(
        orders, ["event_ts"]
    )
    with_neighbours = scan(
        with_blocks,
        ["symbol"],
        ["event_ts"],
        before=lag_value(open_price),
        after=lead_value(open_price),
    )
    return with_neighbours.select(
        *_ORDER_KEY, pattern.alias("pattern"), "buys", "sells"
    )


def fit_side_model(orders: DataFrame) -> DataFrame:
    """Estimate each pattern's ``buy_probability`` from labelled trades, with Laplace smoothing."""
    buy_probability = (F.sum("buys") + 1) / (F.sum("buys") + F.sum("sells") + 2)
    return orders.groupBy("pattern").agg(buy_probability.alias("buy_probability"))


def apply_side_model(
    model: DataFrame, orders: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each trade's ``known_side``, ``buy_probability`` (0.5 for unseen patterns) and ``predicted_side``."""
    probability = coalesce("buy_probability", lit(0.5))
    with_patterns = trades.join(orders, _ORDER_KEY)
    # The model has at most 256 rows (four base-4 digits), so it is safe to broadcast.
    return with_patterns.join(broadcast(model), "pattern", "left").select(
        "tick_id",
        when(col("side").isin(BUY, SELL), col("side")).alias("known_side"),
        probability.alias("buy_probability"),
        when(probability >= 0.5, BUY).otherwise(SELL).alias("predicted_side"),
    )


def predict_sides(trades: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled trades before ``train_before`` and predict the sides of all later trades."""
    orders = materialize(extract_order_patterns(trades))
    is_train = col("event_ts") < utc_moment(train_before)
    return apply_side_model(
        fit_side_model(orders.filter(is_train)),
        orders.filter(~is_train),
        trades.filter(~is_train),
    )
