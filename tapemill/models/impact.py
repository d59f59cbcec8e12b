"""Per-symbol price impact of net order flow within a minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tapemill.functions.time import MINUTE
from tapemill.functions.trades import (
    BUY,
    SELL,
    first_price,
    last_price,
    when_side,
    sum_or_zero,
)
from tapemill.market.rollups import bucket


def fit_price_impact(trades: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit a per-symbol OLS regression of each minute's log return on its net buy size.

    Single-trade minutes have no price change and are excluded. All symbols are fitted in one grouped aggregation.
    """
    net_size = sum_or_zero(when_side(BUY, col("size"))) - sum_or_zero(
        when_side(SELL, col("size"))
    )
    minute_stats = (
        trades.groupBy(bucket(MINUTE), "symbol")
        .agg(
            count("*").alias("trades"),
            net_size.alias("x"),
            log(last_price() / first_price()).alias("y"),
        )
        .filter(col("trades") >= 2)
    )
    return (
        minute_stats.groupBy("symbol")
        .agg(
            count("*").alias("n_minutes"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            when(F.min("y") < F.max("y"), regr_r2("y", "x")).alias("r_squared"),
            (F.min("x") < F.max("x")).alias("x_varies"),
        )
        .filter((col("n_minutes") >= min_minutes) & col("x_varies"))
        .drop("x_varies")
    )
