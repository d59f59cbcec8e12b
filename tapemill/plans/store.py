"""Initialize, load, backfill and audit the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tapemill.columns import QUOTE_KEY, QUOTE_PRICES
from tapemill.functions.time import utc_moment
from tapemill.plans.common import (
    CUTOFF,
    read_archived_trades,
    read_hour_table,
    read_minute_table,
    resolve_output_dir,
)
from tapemill.plans.common_sql import (
    COUNTABLE_TRADES,
    HOUR_TABLE,
    MINUTE_ROLLUP,
    MINUTE_TABLE,
    QUOTE_TABLE,
)
from tapemill.sources.tables import read_table
from tapemill.store import audits, loads, retention
from tapemill.store.keyed_table import KeyedTable, IdempotencyToken
from tapemill.store.market_store import MINUTES, MarketStore, Quote
from tapemill.store.write_logs import get_latest_writes

_OPENING = datetime(2025, 3, 10, tzinfo=timezone.utc)

# Seed quotes that give each symbol on the default watchlist an initial price.
STARTING_QUOTES = (
    ("ZORVIUSD", _OPENING, 40950, 41050),
    ("KELMAUSD", _OPENING, 2295, 2305),
    ("MYVQOUSD", _OPENING, 86.5, 87.5),
    ("DUBXEUSD", _OPENING, 0.2, 0.22),
)


def store_setup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quotes: Sequence[Quote] = STARTING_QUOTES,
) -> DataFrame:
    """Create any missing store tables, load the quote log and insert the seed quotes.

    Idempotent: existing tables and newer prices are preserved, and the seed quotes are inserted only once.
    Returns the full quote table.
    """
    store = MarketStore(spark, resolve_output_dir(spark, out_dir))
    store.load_quote_log(read_table(spark, data_dir, "quote_writes"))
    store.enter_quotes(quotes, IdempotencyToken("starting quotes"))
    return store.quotes.read().select(*QUOTE_KEY, *QUOTE_PRICES)


STORE_SETUP_SQL = f"""
WITH {QUOTE_TABLE},
entered AS (
    SELECT symbol, TIMESTAMPTZ '2025-03-10 00:00:00Z' AS quote_ts, buy::FLOAT, sell::FLOAT
    FROM (VALUES ('ZORVIUSD', 40950, 41050), ('KELMAUSD', 2295, 2305), ('MYVQOUSD', 86.5, 87.5),
                 ('DUBXEUSD', 0.2, 0.22)) given(symbol, buy, sell)
)
SELECT * FROM quote_table ANTI JOIN entered USING (symbol, quote_ts)
UNION ALL
SELECT * FROM entered
"""


def upsert_latest_wins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Rebuild the keyed minute table by upserting its write log in batches, then compact it.

    The latest write per key, ordered by write time and then ID, wins regardless of batch order. This applies even
    if its totals are lower or null.
    """
    minute_table = KeyedTable(spark, resolve_output_dir(spark, out_dir), MINUTES)
    loads.apply_write_log(
        minute_table, read_table(spark, data_dir, "minute_writes"), batches
    )
    return minute_table.read()


UPSERT_LATEST_WINS_SQL = f"WITH {MINUTE_TABLE} SELECT * FROM last_minute_writes"


def rollup_hour_from_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild both rollup tables with a single scan of the trade archive.

    The minute table is written first and then aggregated into the hour table. Returns the hourly rollup.
    """
    store = MarketStore(spark, resolve_output_dir(spark, out_dir))
    return loads.rebuild_rollups(store, read_archived_trades(spark, data_dir))


ROLLUP_HOUR_FROM_MINUTE_SQL = f"""
WITH {COUNTABLE_TRADES}
SELECT symbol, date_trunc('hour', event_ts) AS bucket_ts, count(*) AS total_trades,
       sum(size * price) AS trades_volume, count(DISTINCT date_trunc('minute', event_ts))::INT AS active_minutes
FROM trades
GROUP BY ALL
"""


def rollup_backfill_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the stored minute table with totals recomputed from the trade archive.

    Recomputed totals overwrite stored ones instead of incrementing them, so the backfill is idempotent. ``outcome``
    indicates whether a row was ``replaced``, ``inserted`` or ``kept``.
    """
    minute_table = KeyedTable(spark, resolve_output_dir(spark, out_dir), MINUTES)
    loads.restore_from_log(minute_table, read_table(spark, data_dir, "minute_writes"))
    return loads.backfill_minutes(minute_table, read_archived_trades(spark, data_dir))


ROLLUP_BACKFILL_MERGE_SQL = f"""
WITH {MINUTE_TABLE}, {COUNTABLE_TRADES}, recomputed AS ({MINUTE_ROLLUP})
SELECT symbol, bucket_ts, coalesce(r.total_trades, m.total_trades) AS total_trades,
       coalesce(r.trades_volume, m.trades_volume) AS trades_volume,
       CASE WHEN r.total_trades IS NULL THEN 'kept' WHEN m.total_trades IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM minute_table m FULL JOIN recomputed r USING (symbol, bucket_ts)
"""


def rollup_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh an hour table from the trade archive, one arrival date at a time.

    Late trades update previously loaded hours. Completed loads are recorded and skipped unless their date has new
    trades. Each row includes the number of ``loads`` that contributed to it and the date of the latest one.
    """
    store_root = resolve_output_dir(spark, out_dir)
    loads.load_new_days(store_root, read_archived_trades(spark, data_dir))
    return KeyedTable(spark, store_root, loads.LOADED_HOURS).read()


ROLLUP_INCREMENTAL_REFRESH_SQL = f"""
WITH {COUNTABLE_TRADES}
SELECT symbol, date_trunc('hour', event_ts) AS bucket_ts, count(*) AS total_trades,
       sum(size * price) AS trades_volume, count(DISTINCT received_at::DATE)::INT AS loads,
       max(received_at::DATE) AS last_load
FROM trades
GROUP BY ALL
"""


def minute_table_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Limit the minute table's size by downsampling days before the cutoff to one row per symbol and day.

    Total counts and volumes are preserved, and the files this run wrote for the downsampled minutes are purged.
    Returns all retained rows, with ``grain`` set to ``day`` or ``minute``.
    """
    store = MarketStore(spark, resolve_output_dir(spark, out_dir))
    loads.restore_from_log(store.minutes, read_table(spark, data_dir, "minute_writes"))
    retention.downsample_minutes_before(store, utc_moment(cutoff).date())
    store.minutes.purge()
    return retention.read_retained_totals(store)


MINUTE_TABLE_RETENTION_SQL = f"""
WITH {MINUTE_TABLE}
SELECT 'day' AS grain, symbol, date_trunc('day', bucket_ts) AS bucket_ts,
       sum(total_trades)::BIGINT AS total_trades, sum(trades_volume) AS trades_volume
FROM minute_table WHERE bucket_ts < '2025-03-12 00:00:00Z' GROUP BY ALL
UNION ALL
SELECT 'minute', * FROM minute_table WHERE bucket_ts >= '2025-03-12 00:00:00Z'
"""


def rollup_preview(spark: SparkSession, data_dir: str, rows: int = 15) -> DataFrame:
    """Preview the first rows of the minute and hour tables.

    Rows are sorted by key and returned exactly as stored, so null measures stay null.
    """
    tables = {
        grain: get_latest_writes(read_table(spark, data_dir, f"{grain}_writes"))
        for grain in ("minute", "hour")
    }
    return audits.preview_rollups(tables, rows)


ROLLUP_PREVIEW_SQL = f"""
WITH {MINUTE_TABLE}, {HOUR_TABLE}
SELECT grain, row_number() OVER (PARTITION BY grain ORDER BY symbol, bucket_ts)::INT AS row_no,
       symbol, bucket_ts, total_trades, trades_volume
FROM (SELECT 'minute' AS grain, * FROM last_minute_writes UNION ALL SELECT 'hour', * FROM last_hour_writes)
QUALIFY row_no <= 15
"""


def rollup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the minute and hour tables, such as those caused by a lost write.

    Returns one row per mismatched symbol and hour, with both tables' totals and the first ``problem`` that applies.
    """
    return audits.reconcile_rollups(
        read_minute_table(spark, data_dir), read_hour_table(spark, data_dir)
    )


ROLLUP_RECONCILE_SQL = f"""
WITH {MINUTE_TABLE}, {HOUR_TABLE},
m AS (
    SELECT symbol, date_trunc('hour', bucket_ts) AS hour_start, sum(total_trades)::BIGINT AS minute_trades,
           sum(trades_volume) AS minute_volume
    FROM minute_table GROUP BY ALL
),
h AS (
    SELECT symbol, date_trunc('hour', bucket_ts) AS hour_start, sum(total_trades)::BIGINT AS hour_trades,
           sum(trades_volume) AS hour_volume
    FROM hour_table GROUP BY ALL
)
SELECT symbol, hour_start,
       CASE WHEN hour_trades IS NULL THEN 'hour_missing'
            WHEN minute_trades IS NULL THEN 'minutes_missing'
            WHEN minute_trades <> hour_trades THEN 'count_differs'
            WHEN abs(minute_volume - hour_volume) > 1e-6 * greatest(abs(minute_volume), abs(hour_volume))
            THEN 'volume_differs' END AS problem,
       minute_trades, hour_trades, minute_volume, hour_volume
FROM m FULL JOIN h USING (symbol, hour_start)
WHERE problem IS NOT NULL
"""


def minute_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history (SCD Type 2) of the minute table from its write log.

    Filter on ``valid_from`` and ``valid_to`` for a point-in-time snapshot. ``went_down`` flags a decrease in the
    trade count, which indicates a replay.
    """
    return audits.build_version_history(read_table(spark, data_dir, "minute_writes"))


MINUTE_TABLE_HISTORY_SQL = """
WITH changes AS (
    SELECT * FROM minute_writes
    WINDOW in_order AS (PARTITION BY symbol, bucket_ts ORDER BY written_at, write_id)
    QUALIFY row_number() OVER in_order = 1
         OR total_trades IS DISTINCT FROM lag(total_trades) OVER in_order
         OR trades_volume IS DISTINCT FROM lag(trades_volume) OVER in_order
)
SELECT symbol, bucket_ts, (row_number() OVER in_order)::INT AS version_no, total_trades::BIGINT AS total_trades,
       trades_volume, written_at AS valid_from, lead(written_at) OVER in_order AS valid_to,
       coalesce(total_trades < lag(total_trades) OVER in_order, false) AS went_down
FROM changes
WINDOW in_order AS (PARTITION BY symbol, bucket_ts ORDER BY written_at, write_id)
"""
