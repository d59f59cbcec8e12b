"""Quotes, spreads and order books."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapemill.feed.messages import extract_valid_trades
from tapemill.feed.snapshots import audit_snapshots
from tapemill.market import book, quotes
from tapemill.operators.blocks import BlockPartitioner
from tapemill.operators.joins import fit_timeline_partitioner
from tapemill.plans.common import AS_OF, read_archived_prices, read_topic_records
from tapemill.plans.common_sql import PRICED_TRADES, QUOTE_TABLE, TOPIC_TRADES
from tapemill.sources.tables import read_table
from tapemill.store.write_logs import build_quote_table


def quotes_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the topic's buy and sell trades on symbol and timestamp.

    Unmatched trades have a null price for the other side. A join key with m buys and n sells produces m * n rows;
    `quotes_pivot` produces one.
    """
    return quotes.join_buy_sell_prices(
        extract_valid_trades(read_topic_records(spark, data_dir))
    )


QUOTES_OUTER_JOIN_SQL = f"""
WITH {TOPIC_TRADES}
SELECT symbol, quote_ts, buy_price, sell_price
FROM (SELECT symbol, event_ts AS quote_ts, price AS buy_price FROM trades WHERE side = 'Buy')
FULL JOIN (SELECT symbol, event_ts AS quote_ts, price AS sell_price FROM trades WHERE side = 'Sell')
USING (symbol, quote_ts)
"""


def quotes_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the topic's trades into one quote per symbol and timestamp, with each side's highest price.

    This is the batch equivalent of `stream_quote_table`, at full precision.
    """
    return quotes.get_highest_quotes(
        extract_valid_trades(read_topic_records(spark, data_dir))
    )


QUOTES_PIVOT_SQL = f"""
WITH {TOPIC_TRADES}
SELECT symbol, event_ts AS quote_ts, max(price) FILTER (side = 'Buy') AS buy_price,
       max(price) FILTER (side = 'Sell') AS sell_price
FROM trades
WHERE side IN ('Buy', 'Sell')
GROUP BY ALL
"""


def quote_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing buy and sell prices in the quote table.

    ``buy_ts`` and ``sell_ts`` hold the timestamp of each price's source quote, so consumers can check for staleness.
    """
    writes = read_table(spark, data_dir, "quote_writes")
    return quotes.forward_fill(
        build_quote_table(writes), BlockPartitioner.fit(writes.select("quote_ts"))
    )


QUOTE_FORWARD_FILL_SQL = f"""
WITH {QUOTE_TABLE}
SELECT symbol, quote_ts,
       last_value(q.buy_price IGNORE NULLS) OVER so_far AS buy_price,
       max(quote_ts) FILTER (q.buy_price IS NOT NULL) OVER so_far AS buy_ts,
       last_value(q.sell_price IGNORE NULLS) OVER so_far AS sell_price,
       max(quote_ts) FILTER (q.sell_price IS NOT NULL) OVER so_far AS sell_ts
FROM quote_table q
WINDOW so_far AS (PARTITION BY symbol ORDER BY quote_ts)
"""

_TWO_SIDED = """
two_sided AS (
    SELECT symbol, quote_ts, buy_price::DOUBLE AS buy, sell_price::DOUBLE AS sell
    FROM quote_table
    WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL
)"""


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing two-sided quote to measure transaction costs.

    ``effective_spread`` is twice the absolute difference between the trade price and the mid price. Trades before
    their symbol's first two-sided quote get nulls.
    """
    ticks, writes = (
        read_table(spark, data_dir, name) for name in ("trade_ticks", "quote_writes")
    )
    partitioner = fit_timeline_partitioner(ticks, "event_ts", writes, "quote_ts")
    return quotes.compute_effective_spreads(
        read_archived_prices(spark, data_dir), build_quote_table(writes), partitioner
    )


TRADE_QUOTE_MATCH_SQL = f"""
WITH {PRICED_TRADES}, {QUOTE_TABLE}, {_TWO_SIDED}
SELECT tick_id, t.symbol, quote_ts, (buy + sell) / 2 AS mid_price, 2 * abs(price - mid_price) AS effective_spread
FROM trades t
ASOF LEFT JOIN two_sided q ON q.symbol = t.symbol AND quote_ts <= event_ts
"""


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average spread (sell minus buy) per symbol and hour, as a liquidity metric.

    Each two-sided quote is weighted by its duration, capped at one hour, so bursts of quotes do not dominate.
    ``covered_us`` is the number of microseconds in the hour with an active quote.
    """
    writes = read_table(spark, data_dir, "quote_writes")
    return quotes.compute_hourly_spreads(
        build_quote_table(writes), BlockPartitioner.fit(writes.select("quote_ts"))
    )


TIME_WEIGHTED_SPREAD_SQL = f"""
WITH {QUOTE_TABLE}, {_TWO_SIDED},
standing AS (
    SELECT *, least(lead(quote_ts) OVER (PARTITION BY symbol ORDER BY quote_ts), quote_ts + INTERVAL 1 HOUR) AS ends
    FROM two_sided
),
hours AS (SELECT *, date_trunc('hour', quote_ts) + to_hours(unnest([0, 1])) AS hour_start FROM standing),
pieces AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(quote_ts, hour_start)) AS us
    FROM hours
)
SELECT symbol, hour_start, sum(us)::BIGINT AS covered_us, sum(us * (sell - buy)) / sum(us) AS mean_spread
FROM pieces
WHERE us > 0
GROUP BY ALL
"""

# The state of each order book level after every delta, with the timestamp of its next delta.
LEVEL_HISTORY = """
level_history AS (
    SELECT symbol, level_id, event_ts, feed_action, lead(event_ts) OVER so_far AS next_ts,
           last_value(side IGNORE NULLS) OVER so_far AS side, last_value(price IGNORE NULLS) OVER so_far AS price,
           last_value(size IGNORE NULLS) OVER so_far AS size
    FROM (SELECT DISTINCT * FROM book_deltas)
    WHERE symbol IS NOT NULL AND level_id IS NOT NULL AND event_ts IS NOT NULL
      AND feed_action IN ('insert', 'update', 'delete')
    WINDOW so_far AS (PARTITION BY symbol, level_id ORDER BY event_ts, delta_id)
),
live AS (
    SELECT * FROM level_history
    WHERE feed_action <> 'delete' AND side IN ('Buy', 'Sell') AND isfinite(price) AND size > 0
)"""


def book_depth_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, depth: int = 25
) -> DataFrame:
    """Return each symbol's order book at ``as_of``, limited to the best ``depth`` prices per side.

    Sizes are summed across levels with the same price. ``cumulative_size`` is the total size at that price or better.
    """
    return book.get_depth_at(read_table(spark, data_dir, "book_deltas"), as_of, depth)


BOOK_DEPTH_SNAPSHOT_SQL = f"""
WITH {LEVEL_HISTORY},
prices AS (
    SELECT symbol, side, price, sum(size)::BIGINT AS resting_size
    FROM live
    WHERE event_ts <= '2025-03-12 04:34:56Z' AND (next_ts IS NULL OR next_ts > '2025-03-12 04:34:56Z')
    GROUP BY ALL
)
SELECT symbol, side, (row_number() OVER best_first)::INT AS depth, price, resting_size,
       (sum(resting_size) OVER best_first)::BIGINT AS cumulative_size
FROM prices
WINDOW best_first AS (PARTITION BY symbol, side ORDER BY if(side = 'Buy', -price, price))
QUALIFY depth <= 25
"""


def book_best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order book's best bid and ask at the end of each minute in which the book changed.

    These prices come from resting orders, whereas the quote table is derived from trades. Sizes are totals across all
    levels on each side.
    """
    return book.get_best_prices_by_minute(read_table(spark, data_dir, "book_deltas"))


BOOK_BEST_PRICES_SQL = f"""
WITH {LEVEL_HISTORY},
minutes AS (
    SELECT DISTINCT symbol, date_trunc('minute', event_ts) AS bucket_ts, bucket_ts + INTERVAL 1 MINUTE AS ends
    FROM level_history
)
SELECT m.symbol, bucket_ts, max(price) FILTER (side = 'Buy') AS best_buy,
       min(price) FILTER (side = 'Sell') AS best_sell, sum(if(side = 'Buy', size, 0))::BIGINT AS buy_size,
       sum(if(side = 'Sell', size, 0))::BIGINT AS sell_size
FROM minutes m
LEFT JOIN live l ON l.symbol = m.symbol AND event_ts < ends AND coalesce(next_ts, 'infinity') >= ends
GROUP BY ALL
"""


def book_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order books rebuilt from the topic against each snapshot to detect lost or out-of-order deltas.

    Returns one row per snapshot and symbol, with counts of missing, stale, matching and resized levels in the rebuilt
    book. ``changes`` is the number of deltas since the previous snapshot.
    """
    return audit_snapshots(read_topic_records(spark, data_dir))


BOOK_SNAPSHOT_AUDIT_SQL = f"""
WITH {TOPIC_TRADES},
events AS (
    SELECT symbol, id, size, msg_id, feed_action,
           row_number() OVER (PARTITION BY symbol ORDER BY appended_at, msg_id, element_no) AS step
    FROM elements
    WHERE channel = 'orderBookL2_25' AND feed_action IN ('partial', 'insert', 'update', 'delete')
      AND symbol IS NOT NULL AND id IS NOT NULL
),
snapshots AS (
    SELECT symbol, msg_id, min(step) AS opens, max(step) AS closes,
           coalesce(lag(min(step)) OVER (PARTITION BY symbol ORDER BY min(step)), 0) AS since
    FROM events WHERE feed_action = 'partial' GROUP BY symbol, msg_id
),
seen AS (
    SELECT s.msg_id, s.symbol, id, size, step, feed_action, step >= opens AS is_new,
           count(*) FILTER (feed_action = 'delete') OVER (
               PARTITION BY s.msg_id, s.symbol, id ORDER BY step DESC) = 0 AS stands
    FROM snapshots s JOIN events e ON e.symbol = s.symbol AND step BETWEEN since AND closes
),
levels AS (
    SELECT msg_id, symbol, id, count(*) FILTER (feed_action <> 'partial') AS n,
           bool_or(stands AND NOT is_new) AS was_there, bool_or(is_new) AS is_there,
           last(size ORDER BY step) FILTER (stands AND NOT is_new AND size IS NOT NULL)
               IS NOT DISTINCT FROM last(size ORDER BY step) FILTER (is_new AND size IS NOT NULL) AS alike
    FROM seen
    GROUP BY ALL
)
SELECT msg_id, symbol, sum(n)::BIGINT AS changes, count(*) FILTER (is_there AND NOT was_there) AS missing_levels,
       count(*) FILTER (was_there AND NOT is_there) AS stale_levels,
       count(*) FILTER (was_there AND is_there AND alike) AS matching_levels,
       count(*) FILTER (was_there AND is_there AND NOT alike) AS resized_levels
FROM levels
GROUP BY ALL
"""
