"""Batch replay of the service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapemill.operators.joins import fit_timeline_partitioner
from tapemill.plans.common import read_hour_table, read_minute_table
from tapemill.plans.common_sql import HOUR_TABLE, MINUTE_TABLE, QUOTE_TABLE
from tapemill.reports.requests import (
    answer_market_totals,
    answer_prices,
    answer_symbol_hours,
    answer_top_volumes,
    answer_trade_counts,
)
from tapemill.reports.routes import resolve_routes
from tapemill.reports.served import reconstruct_responses
from tapemill.sources.tables import read_table
from tapemill.store.write_logs import build_quote_table

_CALLS = """
routed AS (
    SELECT *, string_split(url_path, '/') AS segments,
           CASE WHEN regexp_full_match(url_path, '/[^/]+/trades/[0-9]{1,9}') THEN 'trade_count'
                WHEN regexp_full_match(url_path, '/trades/hour/[0-9]{1,9}') THEN 'top_volume'
                WHEN regexp_full_match(url_path, '/[^/]+/price') THEN 'price'
                WHEN url_path = '/transactions/6-hours' THEN 'trades_6h'
                WHEN url_path = '/volume/6-hours' THEN 'volume_6h'
                WHEN url_path = '/total/12-hours' THEN 'total_12h'
                ELSE 'unknown' END AS route
    FROM api_requests
),
calls AS (
    SELECT request_id, requested_at, date_trunc('minute', requested_at) AS running, route,
           CASE WHEN route IN ('trade_count', 'price') THEN segments[2] END AS symbol,
           CASE WHEN route IN ('trade_count', 'top_volume') THEN segments[4]::INT END AS n
    FROM routed
)"""


def request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the route and path parameters of each logged request.

    Returns one row per request. Paths must match exactly, so the ``unknown`` route identifies invalid requests.
    """
    return resolve_routes(read_table(spark, data_dir, "api_requests"))


REQUEST_ROUTING_SQL = f"WITH {_CALLS} SELECT request_id, route, symbol, n FROM calls"


def request_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged trade-count requests in one job, using each request's symbol, lookback and timestamp.

    Returns one row per request, for validating a service's responses or replaying its traffic. The cost per request is
    independent of the lookback length.
    """
    return answer_trade_counts(
        read_table(spark, data_dir, "api_requests"), read_minute_table(spark, data_dir)
    )


REQUEST_TRADE_COUNTS_SQL = f"""
WITH {_CALLS}, {MINUTE_TABLE}
SELECT request_id, c.symbol, n AS n_minutes, coalesce(sum(total_trades), 0)::BIGINT AS total_trades
FROM calls c
LEFT JOIN minute_table m
  ON m.symbol = c.symbol AND bucket_ts BETWEEN running - to_minutes(n) AND running - INTERVAL 1 MINUTE
WHERE route = 'trade_count'
GROUP BY ALL
"""


def request_top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged top-volume requests in one job, using the hour preceding each request.

    Returns up to four rows per request, ranking the default watchlist the same way as `top_n_volume`.
    """
    requests, watchlists = (
        read_table(spark, data_dir, name) for name in ("api_requests", "watchlists")
    )
    return answer_top_volumes(requests, read_minute_table(spark, data_dir), watchlists)


REQUEST_TOP_VOLUME_SQL = f"""
WITH {_CALLS}, {MINUTE_TABLE},
volumes AS (
    SELECT request_id, n, w.symbol, coalesce(sum(trades_volume), 0) AS volume
    FROM calls
    JOIN (SELECT DISTINCT symbol FROM watchlists WHERE list_name = 'default') w ON route = 'top_volume'
    LEFT JOIN minute_table m
      ON m.symbol = w.symbol AND bucket_ts > running - INTERVAL 1 HOUR AND bucket_ts <= requested_at
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY volume DESC, symbol)::INT AS rank,
       symbol AS cryptocurrency, round(volume, 2) AS total_volume
FROM volumes
QUALIFY rank <= least(n, 4)
"""


def request_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged price requests in one job, using the latest quote as of each request.

    Returns one row per request. Requests for a symbol with no quote yet get ``status`` 404 and null prices.
    """
    requests, writes = (
        read_table(spark, data_dir, name) for name in ("api_requests", "quote_writes")
    )
    partitioner = fit_timeline_partitioner(requests, "requested_at", writes, "quote_ts")
    return answer_prices(requests, build_quote_table(writes), partitioner)


REQUEST_PRICES_SQL = f"""
WITH {_CALLS}, {QUOTE_TABLE}
SELECT request_id, c.symbol, if(quote_ts IS NULL, 404, 200) AS status, quote_ts, buy_price, sell_price
FROM (SELECT * FROM calls WHERE route = 'price') c
ASOF LEFT JOIN quote_table q ON q.symbol = c.symbol AND quote_ts <= requested_at
"""


def request_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged market-total requests in one job, using the twelve complete hours preceding each request.

    Returns up to twelve rows per request, matching the output of `total_12h`.
    """
    return answer_market_totals(
        read_table(spark, data_dir, "api_requests"), read_hour_table(spark, data_dir)
    )


REQUEST_MARKET_TOTALS_SQL = f"""
WITH {_CALLS}, {HOUR_TABLE}
SELECT request_id, bucket_ts AS hour_start, sum(total_trades)::BIGINT AS total_trades,
       sum(trades_volume) AS trades_volume
FROM (SELECT *, date_trunc('hour', requested_at) AS report_hour FROM calls WHERE route = 'total_12h')
JOIN hour_table ON bucket_ts >= report_hour - INTERVAL 12 HOUR AND bucket_ts < report_hour
GROUP BY ALL
"""


def request_symbol_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged six-hour trade-count and volume requests, once per distinct request hour.

    Requests in the same hour share a response, so each row includes the number of requests it applies to.
    """
    return answer_symbol_hours(
        read_table(spark, data_dir, "api_requests"), read_hour_table(spark, data_dir)
    )


REQUEST_SYMBOL_HOURS_SQL = f"""
WITH {_CALLS}, {HOUR_TABLE},
asked AS (
    SELECT date_trunc('hour', requested_at) AS report_hour, count(*) FILTER (route = 'trades_6h') AS trade_requests,
           count(*) FILTER (route = 'volume_6h') AS volume_requests
    FROM calls
    WHERE route IN ('trades_6h', 'volume_6h')
    GROUP BY ALL
)
SELECT asked.*, symbol, bucket_ts AS hour_start, total_trades, trades_volume
FROM asked JOIN hour_table ON bucket_ts >= report_hour - INTERVAL 6 HOUR AND bucket_ts < report_hour
"""


def request_served_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct responses for all six routes from only the writes visible at request time, to measure staleness.

    Returns one row per response record. ``age_us`` is the time from its latest contributing write to the request.
    """
    table_names = (
        "api_requests",
        "minute_writes",
        "hour_writes",
        "quote_writes",
        "watchlists",
    )
    return reconstruct_responses(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


_VERSIONS = """
    SELECT symbol, bucket_ts, coalesce(total_trades, 0)::BIGINT AS trades, coalesce(trades_volume, 0) AS volume,
           written_at, lead(written_at, 1, 'infinity') OVER same_key AS replaced_at
    FROM {}
    WINDOW same_key AS (PARTITION BY symbol, bucket_ts ORDER BY written_at, write_id)
"""

REQUEST_SERVED_ANSWERS_SQL = f"""
WITH {_CALLS}, minutes AS ({_VERSIONS.format("minute_writes")}), hours AS ({_VERSIONS.format("hour_writes")}),
seen_hours AS (
    SELECT request_id, route, h.*
    FROM (SELECT *, date_trunc('hour', requested_at) AS report_hour FROM calls)
    JOIN hours h ON bucket_ts >= report_hour - to_hours(if(route = 'total_12h', 12, 6)) AND bucket_ts < report_hour
    WHERE route IN ('trades_6h', 'volume_6h', 'total_12h') AND written_at <= requested_at AND requested_at < replaced_at
),
volumes AS (
    SELECT request_id, n, w.symbol, coalesce(sum(volume), 0) AS volume, max(written_at) AS written_at
    FROM calls
    JOIN (SELECT DISTINCT symbol FROM watchlists WHERE list_name = 'default') w ON route = 'top_volume'
    LEFT JOIN minutes m ON m.symbol = w.symbol AND bucket_ts > running - INTERVAL 1 HOUR
                       AND written_at <= requested_at AND requested_at < replaced_at
    GROUP BY ALL
),
seen_quotes AS (
    SELECT request_id, c.symbol, buy_price, sell_price, written_at, write_id
    FROM (SELECT * FROM calls WHERE route = 'price') c
    LEFT JOIN quote_writes q ON q.symbol = c.symbol AND written_at <= requested_at
    QUALIFY quote_ts IS NOT DISTINCT FROM max(quote_ts) OVER (PARTITION BY request_id)
),
answers AS (
    SELECT request_id, c.symbol, coalesce(sum(trades), 0) AS total_trades, max(written_at) AS written_at
    FROM (SELECT * FROM calls WHERE route = 'trade_count') c
    LEFT JOIN minutes m ON m.symbol = c.symbol AND written_at <= requested_at AND requested_at < replaced_at
                       AND bucket_ts BETWEEN running - to_minutes(n) AND running - INTERVAL 1 MINUTE
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT request_id, symbol, row_number() OVER (PARTITION BY request_id ORDER BY volume DESC, symbol) AS rank,
           round(volume, 2) AS trades_volume, written_at
    FROM volumes
    QUALIFY rank <= least(n, 4)
    UNION ALL BY NAME
    SELECT request_id, symbol, max(written_at) AS written_at,
           last(buy_price ORDER BY written_at, write_id) FILTER (buy_price IS NOT NULL) AS buy_price,
           last(sell_price ORDER BY written_at, write_id) FILTER (sell_price IS NOT NULL) AS sell_price
    FROM seen_quotes
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT request_id, symbol, bucket_ts, if(route = 'trades_6h', trades, NULL) AS total_trades,
           if(route = 'volume_6h', volume, NULL) AS trades_volume, written_at
    FROM seen_hours
    WHERE route <> 'total_12h'
    UNION ALL BY NAME
    SELECT request_id, bucket_ts, sum(trades) AS total_trades, sum(volume) AS trades_volume,
           max(written_at) AS written_at
    FROM seen_hours
    WHERE route = 'total_12h'
    GROUP BY ALL
)
SELECT request_id, symbol, bucket_ts, rank::INT AS rank, total_trades::BIGINT AS total_trades, trades_volume,
       buy_price, sell_price, epoch_us(requested_at) - epoch_us(written_at) AS age_us
FROM answers JOIN api_requests USING (request_id)
"""
