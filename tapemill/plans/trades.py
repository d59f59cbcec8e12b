"""Audits and summaries of the trade archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapemill.files.parquet import write_table
from tapemill.market import sketches, symbols, trades
from tapemill.plans.common import (
    read_archived_prices,
    read_archived_trades,
    resolve_output_dir,
)
from tapemill.plans.common_sql import (
    COUNTABLE_TRADES,
    CANONICAL_SYMBOLS,
    LAGGED_TRADES,
    PRICED_TRADES,
)
from tapemill.sources.tables import read_table


def trade_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated trade archive, keeping the first delivery of each trade.

    ``deliveries`` counts the copies, and ``conflicting`` flags trades whose copies differ. Each tick without a trade
    ID is treated as a distinct trade.
    """
    deduplicated_df = trades.deduplicate_trades(
        read_table(spark, data_dir, "trade_ticks")
    )
    return write_table(
        deduplicated_df, f"{resolve_output_dir(spark, out_dir)}/distinct_trades"
    )


TRADE_DEDUP_SQL = """
SELECT tick_id, trade_id, symbol, side, size, price, event_ts, count(*) OVER same_trade AS deliveries,
       count(DISTINCT row(symbol, side, size, price, event_ts)) OVER same_trade > 1 AS conflicting
FROM trade_ticks
WINDOW same_trade AS (PARTITION BY trade_id, if(trade_id IS NULL, tick_id, NULL))
QUALIFY row_number() OVER (same_trade ORDER BY received_at, tick_id) = 1
"""


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count and volume that a one-minute watermark could drop, per symbol and hour.

    A trade is late if, on arrival, it lags the latest market-wide event time by a minute. This gives an upper bound
    on data loss in streams that emit finalized results.
    """
    return trades.compute_hourly_lateness(read_archived_trades(spark, data_dir))


LATE_TRADE_AUDIT_SQL = f"""
WITH {COUNTABLE_TRADES}, {LAGGED_TRADES}
SELECT symbol, date_trunc('hour', event_ts) AS hour_start, count(*) AS total_trades,
       count(*) FILTER (late) AS late_trades, coalesce(sum(size * price) FILTER (late), 0) AS late_volume,
       max(lag_us) AS max_lag_us
FROM lagged
GROUP BY ALL
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes between a symbol's consecutive trades, as backfill candidates.

    Gaps are measured in event time, so a late trade can close one. Time before the first trade and after the last
    trade is not counted as a gap.
    """
    return trades.find_trading_gaps(read_archived_trades(spark, data_dir))


FEED_GAPS_SQL = f"""
WITH {COUNTABLE_TRADES}
SELECT symbol, lag(event_ts) OVER (PARTITION BY symbol ORDER BY event_ts) AS gap_start, event_ts AS gap_end,
       epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
FROM trades
QUALIFY gap_us > 300000000
"""


def largest_trades(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` trades by notional value for each symbol and day.

    Notional value is size times price, which surfaces both large traders and mistyped sizes. Tick ID breaks ties.
    """
    return trades.get_largest_trades_per_day(read_archived_trades(spark, data_dir), n)


LARGEST_TRADES_SQL = f"""
WITH {COUNTABLE_TRADES}
SELECT symbol, event_ts::DATE AS trade_date,
       row_number() OVER (PARTITION BY symbol, event_ts::DATE ORDER BY size * price DESC, tick_id)::INT AS rank,
       tick_id, event_ts, size * price AS trade_value
FROM trades
QUALIFY rank <= 10
"""


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each known spelling of a symbol appears in the watchlists, subscriptions and trades.

    This exposes symbols that are watched under one spelling but traded under another, and so show zero in the
    reports.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("trade_ticks", "watchlists", "subscriptions")
    )
    return symbols.check_symbol_coverage(*tables)


SYMBOL_COVERAGE_SQL = """
SELECT symbol, EXISTS (FROM watchlists w WHERE w.symbol = known.symbol) AS watched,
       EXISTS (FROM subscriptions s WHERE s.symbol = known.symbol AND channel = 'trade') AS subscribed,
       (SELECT count(*) FROM trade_ticks t WHERE t.symbol = known.symbol) AS ticks,
       (SELECT max(event_ts) FROM trade_ticks t WHERE t.symbol = known.symbol) AS last_event_ts
FROM (
    SELECT symbol FROM trade_ticks UNION SELECT symbol FROM watchlists UNION SELECT symbol FROM subscriptions
) known
WHERE symbol IS NOT NULL
"""


def canonical_symbol_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals by canonical symbol, so that renames and misspellings do not split a symbol's history.

    Aliases are resolved transitively. A cycle resolves to its lexicographically smallest symbol.
    """
    aliases = read_table(spark, data_dir, "symbol_aliases")
    return symbols.compute_daily_totals_by_canonical_symbol(
        read_archived_trades(spark, data_dir), aliases
    )


CANONICAL_SYMBOL_VOLUME_SQL = f"""
WITH RECURSIVE {COUNTABLE_TRADES}, {CANONICAL_SYMBOLS}
SELECT coalesce(final, symbol) AS canonical_symbol, event_ts::DATE AS trade_date,
       count(DISTINCT symbol) AS spellings, count(*) AS total_trades, sum(size * price) AS trades_volume
FROM trades LEFT JOIN finals USING (symbol)
GROUP BY ALL
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value percentiles per symbol and day.

    The three percentiles have a relative rank error of at most 0.1%; the count is exact.
    """
    return sketches.estimate_value_quantiles(read_archived_prices(spark, data_dir))


# Exact trade values underlying the percentile estimates.
DAILY_VALUES_SQL = f"""
WITH {PRICED_TRADES}
SELECT symbol, event_ts::DATE AS trade_date, list(size * price) AS trade_values FROM trades GROUP BY ALL
"""


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade arrival delay percentiles per hour, per day and overall, to help choose a watermark threshold.

    Delays are in microseconds. The percentiles are approximate; the count and the maximum are exact.
    """
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "trade_ticks"))


# Exact delays underlying the percentile estimates.
DELAYS_BY_PERIOD_SQL = """
SELECT period, list(epoch_us(received_at) - epoch_us(event_ts)) AS delays
FROM (
    SELECT *, unnest([strftime(received_at, '%Y-%m-%dT%H'), strftime(received_at, '%Y-%m-%d'), 'all']) AS period
    FROM trade_ticks
)
WHERE event_ts IS NOT NULL
GROUP BY ALL
"""


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare deliveries with approximate distinct trades per symbol, to track how much duplicates inflate counts.

    One small sketch is stored per symbol and arrival date. The ``all`` period merges these sketches without
    rescanning the archive.
    """
    daily = sketches.build_daily_trade_sketches(
        read_table(spark, data_dir, "trade_ticks")
    )
    return sketches.estimate_distinct_trades(
        write_table(daily, f"{resolve_output_dir(spark, out_dir)}/trade_sketches")
    )


# Exact reference counts for the distinct-count estimates.
DISTINCT_TRADES_SQL = """
SELECT symbol, period, count(*) AS deliveries, count(DISTINCT trade_id) AS distinct_trades
FROM (SELECT *, unnest([received_at::DATE::VARCHAR, 'all']) AS period FROM trade_ticks)
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY ALL
"""


def approx_busy_prices(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005
) -> DataFrame:
    """Find the most frequently traded prices (heavy hitters): those with at least ``min_share`` of all trades.

    An approximate first pass prunes infrequent prices; counts for the remaining candidates are exact.
    """
    return sketches.find_frequent_prices(
        read_archived_prices(spark, data_dir), min_share
    )


APPROX_BUSY_PRICES_SQL = f"""
WITH {PRICED_TRADES}
SELECT symbol, price, count(*) AS estimated_trades, (sum(count(*)) OVER ())::BIGINT AS all_trades
FROM trades
GROUP BY symbol, price
QUALIFY estimated_trades >= 0.0005 * all_trades
"""
