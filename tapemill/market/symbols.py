"""Symbol coverage checks, alias resolution and return correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, log

from tapemill.feed.messages import TRADE
from tapemill.files.scratch import materialize
from tapemill.functions.time import HOUR, period_index, utc_date
from tapemill.functions.trades import sum_or_zero, rollup_total_aggs, trade_total_aggs
from tapemill.market.prices import get_closing_prices
from tapemill.operators.correlation import pairwise_correlation
from tapemill.operators.graph import connected_components, resolve_links


def check_symbol_coverage(
    ticks: DataFrame, watchlists: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Check whether each symbol spelling is watched, subscribed and traded. Mismatches cause zeros in reports."""
    tick_stats = ticks.groupBy("symbol").agg(
        count("*").alias("ticks"), F.max("event_ts").alias("last_event_ts")
    )
    return (
        tick_stats.unionByName(
            watchlists.select("symbol", "list_name"), allowMissingColumns=True
        )
        .unionByName(
            subscriptions.select("symbol", "channel"), allowMissingColumns=True
        )
        .filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            bool_or(col("list_name").isNotNull()).alias("watched"),
            bool_or(col("channel").eqNullSafe(TRADE)).alias("subscribed"),
            sum_or_zero("ticks").alias("ticks"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
    )


def resolve_canonical_symbols(aliases: DataFrame) -> DataFrame:
    """Map each renamed or misspelt ``symbol`` to its canonical name, ``final``, resolving aliases transitively."""
    links = aliases.select(
        col("old_symbol").alias("source"), col("new_symbol").alias("target")
    )
    return resolve_links(links).withColumnRenamed("source", "symbol")


def canonicalize_symbols(df: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Replace symbols using the mapping from `resolve_canonical_symbols`. Best applied after aggregation."""
    return (
        df.join(symbol_map, "symbol", "left")
        .withColumn("symbol", coalesce("final", "symbol"))
        .select(df.columns)
    )


def compute_daily_totals_by_canonical_symbol(
    trades: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute daily totals per canonical symbol, with the number of ``spellings`` it traded under."""
    raw_totals = trades.groupBy("symbol", utc_date("event_ts").alias("trade_date")).agg(
        *trade_total_aggs()
    )
    return (
        canonicalize_symbols(raw_totals, resolve_canonical_symbols(aliases))
        .groupBy(col("symbol").alias("canonical_symbol"), "trade_date")
        .agg(count("*").alias("spellings"), *rollup_total_aggs())
    )


def compute_return_correlations(trades: DataFrame, min_hours: int = 5) -> DataFrame:
    """Correlate hourly log returns for each pair of symbols with at least ``min_hours`` overlapping hours."""
    return _compute_correlations(_get_hourly_closes(trades), min_hours)


def group_correlated_symbols(
    trades: DataFrame, min_hours: int = 12, min_correlation: float = 0.7
) -> DataFrame:
    """Group symbols into connected components, linking pairs with a correlation of at least ``min_correlation``."""
    hourly_closes = _get_hourly_closes(trades)
    edges = _compute_correlations(hourly_closes, min_hours).filter(
        col("correlation") >= min_correlation
    )
    components = connected_components(edges.select("symbol_a", "symbol_b"))
    components_with_size = components.join(
        components.groupBy("component").count(), "component"
    )
    return (
        hourly_closes.select("symbol")
        .distinct()
        .join(
            components_with_size.withColumnRenamed("node", "symbol"), "symbol", "left"
        )
        .select(
            "symbol",
            coalesce("component", "symbol").alias("group_symbol"),
            coalesce("count", lit(1)).alias("group_size"),
        )
    )


def _get_hourly_closes(trades: DataFrame) -> DataFrame:
    hour = period_index("bucket_ts", HOUR).alias("hour")
    return materialize(
        get_closing_prices(trades, HOUR).select("symbol", hour, "close_price")
    )


def _compute_correlations(closes: DataFrame, min_hours: int) -> DataFrame:
    prev_closes = closes.select(
        "symbol",
        (col("hour") + 1).alias("hour"),
        col("close_price").alias("close_before"),
    )
    returns = closes.join(prev_closes, ["symbol", "hour"]).withColumn(
        "log_return", log(col("close_price") / col("close_before"))
    )
    return (
        pairwise_correlation(returns, "symbol", "hour", "log_return")
        .toDF("symbol_a", "symbol_b", "n_hours", "correlation")
        .filter(col("n_hours") >= min_hours)
    )
