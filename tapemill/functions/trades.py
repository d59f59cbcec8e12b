"""Column expressions, predicates and aggregates for trade records."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tapemill.columns import TRADE_ORDER

BUY = "Buy"
SELL = "Sell"


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, in a form that supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def trade_value() -> Column:
    """Return the notional value of a trade (size times price)."""
    return col("size") * col("price")


def when_side(side: str, value: Column) -> Column:
    """Return ``value`` for trades whose side exactly matches ``side``, otherwise null."""
    return when(col("side") == side, value)


def trade_total_aggs() -> list[Column]:
    """Return the aggregates common to all rollups: ``total_trades`` and ``trades_volume``."""
    return [
        count("*").alias("total_trades"),
        F.sum(trade_value()).alias("trades_volume"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return the aggregates that sum rollup rows to a coarser granularity."""
    return [
        F.sum("total_trades").alias("total_trades"),
        F.sum("trades_volume").alias("trades_volume"),
    ]


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def first_price() -> Column:
    """Return an aggregate for the price of the first trade in a group."""
    return F.min(struct(*TRADE_ORDER, "price"))["price"]


def last_price() -> Column:
    """Return an aggregate for the price of the last trade in a group."""
    return F.max(struct(*TRADE_ORDER, "price"))["price"]
