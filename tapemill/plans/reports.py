"""Reports computed from the write logs of the service's tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapemill.market.symbols import resolve_canonical_symbols, canonicalize_symbols
from tapemill.plans.common import (
    AS_OF,
    read_hour_table,
    read_minute_table,
    resolve_output_dir,
)
from tapemill.plans.common_sql import (
    CANONICAL_SYMBOLS,
    HOUR_TABLE,
    MINUTE_TABLE,
    QUOTE_TABLE,
)
from tapemill.reports import hourly, recent
from tapemill.sources.tables import read_table
from tapemill.store.keyed_table import KeyedTable, TableSpec
from tapemill.store.write_logs import get_latest_quotes

REPORT_HISTORY = TableSpec(
    "report_history",
    "symbol string, report_hour timestamp, trades_6h bigint, volume_6h double, trades_12h bigint, volume_12h double",
    ("symbol", "report_hour"),
    dated_by="report_hour",
)


def trades_last_n_minutes(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "ZORVIUSD",
    n: int = 25,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count a symbol's trades in the last ``n`` complete minutes.

    Always returns one row. The current minute is excluded because it is incomplete. An unknown symbol has a count of 0.
    """
    return recent.trade_count(read_minute_table(spark, data_dir), symbol, n, as_of)


TRADES_LAST_N_MINUTES_SQL = f"""
WITH {MINUTE_TABLE}
SELECT 'ZORVIUSD' AS symbol, coalesce(sum(total_trades), 0)::BIGINT AS total_trades
FROM minute_table
WHERE symbol = 'ZORVIUSD' AND bucket_ts BETWEEN '2025-03-12 04:09:00Z' AND '2025-03-12 04:33:00Z'
"""


def trades_last_n_minutes_all(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (0, 1, 25, 60, 720),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each symbol's trade count and volume over multiple lookback windows in one pass.

    Returns one row per window length for every symbol in the minute table, so dashboards can avoid per-symbol queries.
    The current minute is excluded, and symbols with no trades in a window get zeros.
    """
    return recent.lookback_totals(read_minute_table(spark, data_dir), lengths, as_of)


TRADES_LAST_N_MINUTES_ALL_SQL = f"""
WITH {MINUTE_TABLE},
lookbacks AS (
    SELECT symbol, unnest([0, 1, 25, 60, 720]) AS n_minutes FROM (SELECT DISTINCT symbol FROM minute_table)
)
SELECT l.symbol, n_minutes, coalesce(sum(total_trades), 0)::BIGINT AS total_trades,
       coalesce(sum(trades_volume), 0) AS trades_volume
FROM lookbacks l
LEFT JOIN minute_table m ON m.symbol = l.symbol AND bucket_ts <= '2025-03-12 04:33:00Z'
    AND bucket_ts >= TIMESTAMPTZ '2025-03-12 04:34:00Z' - to_minutes(n_minutes)
GROUP BY ALL
"""


def top_n_volume(
    spark: SparkSession, data_dir: str, n: int = 4, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each watchlist's top ``n`` symbols by volume over the last hour.

    ``n`` is capped at four. The window includes the current minute. Watchlist symbols without trades have volume 0,
    ties are broken by symbol, and volumes are rounded to two decimal places after ranking.
    """
    return recent.top_volume(
        read_minute_table(spark, data_dir),
        read_table(spark, data_dir, "watchlists"),
        n,
        as_of,
    )


_TOP_VOLUMES = """
volumes AS (
    SELECT list_name, w.symbol, coalesce(sum(trades_volume), 0) AS volume
    FROM (SELECT DISTINCT list_name, symbol FROM {watchlists}) w
    LEFT JOIN {minutes} m ON m.symbol = w.symbol
        AND bucket_ts > '2025-03-12 03:34:00Z' AND bucket_ts <= '2025-03-12 04:34:56Z'
    GROUP BY ALL
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY volume DESC, symbol)::INT AS rank,
       symbol AS cryptocurrency, round(volume, 2) AS total_volume
FROM volumes
QUALIFY rank <= 4
"""

TOP_N_VOLUME_SQL = f"WITH {MINUTE_TABLE}, {_TOP_VOLUMES.format(watchlists='watchlists', minutes='minute_table')}"


def top_n_volume_canonical(
    spark: SparkSession, data_dir: str, n: int = 4, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the top-volume report after canonicalizing symbols in both the watchlists and the minute table.

    A symbol listed under one alias and traded under another gets its actual volume instead of 0.
    """
    aliases = resolve_canonical_symbols(read_table(spark, data_dir, "symbol_aliases"))
    rollups = read_minute_table(spark, data_dir)
    watchlists = read_table(spark, data_dir, "watchlists")
    return recent.top_volume(
        canonicalize_symbols(rollups, aliases),
        canonicalize_symbols(watchlists, aliases),
        n,
        as_of,
    )


TOP_N_VOLUME_CANONICAL_SQL = f"""
WITH RECURSIVE {MINUTE_TABLE}, {CANONICAL_SYMBOLS},
watched AS (SELECT * REPLACE (coalesce(final, symbol) AS symbol) FROM watchlists LEFT JOIN finals USING (symbol)),
traded AS (SELECT * REPLACE (coalesce(final, symbol) AS symbol) FROM minute_table LEFT JOIN finals USING (symbol)),
{_TOP_VOLUMES.format(watchlists="watched", minutes="traded")}
"""


def top_n_volume_json(
    spark: SparkSession, data_dir: str, n: int = 3, as_of: datetime = AS_OF
) -> DataFrame:
    """Serialize each watchlist's top-volume ranking as the JSON response sent to clients.

    Returns one row per watchlist. ``answer`` has the keys ``top1``, ``top2`` and so on, and can be served as is.
    """
    return recent.to_json_documents(top_n_volume(spark, data_dir, n, as_of))


def current_price(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the latest quote per symbol, optionally filtered to ``symbol``.

    The latest quote is selected by event time, not write time. A missing buy or sell price stays null; use
    `quote_forward_fill` to fill these gaps.
    """
    latest_quotes = get_latest_quotes(read_table(spark, data_dir, "quote_writes"))
    return (
        latest_quotes
        if symbol is None
        else latest_quotes.filter(col("symbol") == symbol)
    )


CURRENT_PRICE_SQL = f"""
WITH {QUOTE_TABLE}
SELECT * FROM quote_table QUALIFY quote_ts = max(quote_ts) OVER (PARTITION BY symbol)
"""

_SIX_HOURS = (
    "bucket_ts >= '2025-03-11 22:00:00Z' AND bucket_ts < '2025-03-12 04:00:00Z'"
)


def trades_6h(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return hourly trade counts per symbol for the last six complete hours.

    The current hour and hours without trades are omitted. ``as_of`` only selects the time range: each hour reflects
    its latest write, even one made after ``as_of``.
    """
    return hourly.trades_by_hour(read_hour_table(spark, data_dir), as_of)


TRADES_6H_SQL = f"""
WITH {HOUR_TABLE}
SELECT symbol, bucket_ts AS hour_start, total_trades FROM hour_table WHERE {_SIX_HOURS}
"""


def volume_6h(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return hourly volume per symbol for the last six complete hours.

    Volume is the sum of size times price. Covers the same symbols and hours as `trades_6h`.
    """
    return hourly.volume_by_hour(read_hour_table(spark, data_dir), as_of)


VOLUME_6H_SQL = f"""
WITH {HOUR_TABLE}
SELECT symbol, bucket_ts AS hour_start, trades_volume FROM hour_table WHERE {_SIX_HOURS}
"""


def volume_6h_total(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total volume per symbol over the last six complete hours.

    Equivalent to summing `volume_6h` by symbol, for comparison across symbols. Symbols without trades are omitted.
    """
    return hourly.volume_by_symbol(read_hour_table(spark, data_dir), as_of)


VOLUME_6H_TOTAL_SQL = f"""
WITH {HOUR_TABLE}
SELECT symbol, sum(trades_volume) AS trades_volume FROM hour_table WHERE {_SIX_HOURS} GROUP BY ALL
"""


def total_12h(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return market-wide hourly trade counts and volume for the last twelve complete hours.

    Includes all symbols, whether or not they are on a watchlist. The current hour and hours without trades are omitted.
    """
    return hourly.market_totals(read_hour_table(spark, data_dir), as_of)


TOTAL_12H_SQL = f"""
WITH {HOUR_TABLE}
SELECT bucket_ts AS hour_start, sum(total_trades)::BIGINT AS total_trades, sum(trades_volume) AS trades_volume
FROM hour_table
WHERE bucket_ts >= '2025-03-11 16:00:00Z' AND bucket_ts < '2025-03-12 04:00:00Z'
GROUP BY ALL
"""


def report_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize each symbol's trailing six-hour and twelve-hour totals for every historical hour.

    Any past hour can then be served with a single lookup. A row exists whenever there are trades in the twelve hours
    before ``report_hour``, so the table extends twelve hours past the source data. Reruns overwrite the table in one
    atomic commit, without affecting concurrent readers.
    """
    history_table = KeyedTable(
        spark, resolve_output_dir(spark, out_dir), REPORT_HISTORY
    )
    history_table.replace(
        None, hourly.totals_by_report_hour(read_hour_table(spark, data_dir))
    )
    return history_table.read()


REPORT_HISTORY_SQL = f"""
WITH {HOUR_TABLE},
reports AS (
    SELECT DISTINCT symbol, date_trunc('hour', bucket_ts) + to_hours(unnest(range(1, 13))) AS report_hour
    FROM hour_table
),
covered AS (
    SELECT h.*, report_hour, bucket_ts >= report_hour - INTERVAL 6 HOUR AS recent
    FROM reports r
    JOIN hour_table h
      ON h.symbol = r.symbol AND bucket_ts >= report_hour - INTERVAL 12 HOUR AND bucket_ts < report_hour
)
SELECT symbol, report_hour,
       coalesce(sum(total_trades) FILTER (recent), 0)::BIGINT AS trades_6h,
       coalesce(sum(trades_volume) FILTER (recent), 0) AS volume_6h,
       sum(total_trades)::BIGINT AS trades_12h, sum(trades_volume) AS volume_12h
FROM covered
GROUP BY ALL
"""
