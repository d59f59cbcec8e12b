"""Batch rollups of the topic and the trade archive, and time series derived from the rollup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapemill.feed.messages import extract_valid_trades
from tapemill.functions.time import HOUR, MINUTE
from tapemill.market import rollups
from tapemill.plans.common import (
    read_archived_prices,
    read_archived_trades,
    read_hour_table,
    read_minute_table,
    read_topic_records,
)
from tapemill.plans.common_sql import (
    COUNTABLE_TRADES,
    HOUR_ROLLUP,
    HOUR_TABLE,
    MINUTE_ROLLUP,
    MINUTE_TABLE,
    PRICED_TRADES,
    TOPIC_TRADES,
)


def rollup_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's trade count and volume per symbol and minute in a single batch.

    The streaming minute table must match this result. This is also the cheapest way to build it from a static topic.
    """
    return rollups.roll_up_trades(
        extract_valid_trades(read_topic_records(spark, data_dir)), MINUTE
    )


ROLLUP_MINUTE_SQL = f"WITH {TOPIC_TRADES} {MINUTE_ROLLUP}"


def rollup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's trade count and volume per symbol and hour in a single batch.

    The streaming hour table must match this result.
    """
    return rollups.roll_up_trades(
        extract_valid_trades(read_topic_records(spark, data_dir)), HOUR
    )


ROLLUP_HOUR_SQL = f"WITH {TOPIC_TRADES} {HOUR_ROLLUP}"


def rollup_trade_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals for executed trades separately from order book and liquidation inserts.

    The standard rollups include both, so the ``other`` columns show how much they overstate trading activity.
    """
    return rollups.roll_up_by_channel(
        extract_valid_trades(read_topic_records(spark, data_dir))
    )


ROLLUP_TRADE_CHANNEL_SQL = f"""
WITH {TOPIC_TRADES}
SELECT symbol, date_trunc('hour', event_ts) AS bucket_ts,
       count(*) FILTER (channel = 'trade') AS true_trades,
       coalesce(sum(size * price) FILTER (channel = 'trade'), 0) AS true_volume,
       count(*) FILTER (channel <> 'trade') AS other_trades,
       coalesce(sum(size * price) FILTER (channel <> 'trade'), 0) AS other_volume
FROM trades
GROUP BY ALL
"""


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles with the volume-weighted average price (VWAP) per symbol and minute, for price charts.

    Only trades with a positive size and price are included. Timestamp ties are broken by ``tick_id``.
    """
    return rollups.build_candles(read_archived_prices(spark, data_dir))


MINUTE_CANDLES_SQL = f"""
WITH {PRICED_TRADES}
SELECT symbol, date_trunc('minute', event_ts) AS bucket_ts, first(price ORDER BY event_ts, tick_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY event_ts, tick_id) AS close_price,
       count(*) AS total_trades, sum(size)::BIGINT AS total_size, sum(size * price) / sum(size) AS vwap
FROM trades
GROUP BY ALL
"""


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy, sell and net size per symbol and minute to measure order flow imbalance.

    ``running_net`` is the cumulative net size over the symbol's full history. Trades with a missing or invalid side
    are summed separately in ``other_size``.
    """
    return rollups.compute_buying_pressure(read_archived_trades(spark, data_dir))


ORDER_FLOW_SQL = f"""
WITH {COUNTABLE_TRADES},
sizes AS (
    SELECT symbol, date_trunc('minute', event_ts) AS bucket_ts,
           sum(if(side = 'Buy', size, 0))::BIGINT AS buy_size,
           sum(if(side = 'Sell', size, 0))::BIGINT AS sell_size,
           sum(if(side IN ('Buy', 'Sell'), 0, size))::BIGINT AS other_size
    FROM trades
    GROUP BY ALL
)
SELECT *, buy_size - sell_size AS net_size,
       (sum(buy_size - sell_size) OVER (PARTITION BY symbol ORDER BY bucket_ts))::BIGINT AS running_net
FROM sizes
"""


def rolling_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill the minute table and add rolling one-hour totals, for charts.

    Each symbol gets all 1,440 minutes of every day on which it traded. The rolling window spans day boundaries.
    """
    return rollups.fill_missing_minutes(read_minute_table(spark, data_dir))


ROLLING_HOUR_VOLUME_SQL = f"""
WITH {MINUTE_TABLE},
calendar AS (
    SELECT symbol, day + to_minutes(unnest(range(1440))) AS minute_ts
    FROM (SELECT DISTINCT symbol, date_trunc('day', bucket_ts) AS day FROM minute_table)
),
filled AS (
    SELECT c.symbol, minute_ts, coalesce(sum(total_trades), 0)::BIGINT AS total_trades,
           coalesce(sum(trades_volume), 0) AS trades_volume
    FROM calendar c
    LEFT JOIN minute_table m ON m.symbol = c.symbol AND date_trunc('minute', bucket_ts) = minute_ts
    GROUP BY ALL
)
SELECT *, (sum(total_trades) OVER last_hour)::BIGINT AS hour_trades,
       sum(trades_volume) OVER last_hour AS hour_volume
FROM filled
WINDOW last_hour AS (PARTITION BY symbol ORDER BY epoch(minute_ts) RANGE 59 * 60 PRECEDING)
"""


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each symbol's per-minute trade count.

    A spike is a minute with at least 20 trades and more than five times the per-minute mean of the preceding hour.
    """
    return rollups.detect_spikes(read_minute_table(spark, data_dir))


ACTIVITY_SPIKES_SQL = f"""
WITH {MINUTE_TABLE},
compared AS (
    SELECT symbol, bucket_ts, total_trades, coalesce(sum(total_trades) OVER hour_before, 0)::BIGINT AS prior_trades
    FROM minute_table
    WINDOW hour_before AS (
        PARTITION BY symbol ORDER BY epoch_us(bucket_ts) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, total_trades * 60 / nullif(prior_trades, 0) AS ratio
FROM compared
WHERE total_trades >= 20 AND total_trades * 12 > prior_trades
"""


def hourly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by volume within each hour to track rank changes.

    Each row includes the symbol's share of that hour's total volume and its previous hour's rank, if it traded then.
    """
    return rollups.rank_symbols_by_volume(read_hour_table(spark, data_dir))


HOURLY_LEADERBOARD_SQL = f"""
WITH {HOUR_TABLE},
ranked AS (
    SELECT bucket_ts AS hour_start, symbol, trades_volume,
           row_number() OVER (PARTITION BY bucket_ts ORDER BY trades_volume DESC, symbol)::INT AS rank,
           trades_volume / nullif(sum(trades_volume) OVER (PARTITION BY bucket_ts), 0) AS share
    FROM hour_table
)
SELECT r.*, earlier.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.symbol = r.symbol AND earlier.hour_start = r.hour_start - INTERVAL 1 HOUR
"""
