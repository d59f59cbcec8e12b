"""Watermarked streaming jobs, run over a replay of the trade archive in arrival order.

Each replay batch covers ``leg_hours`` of arrival time. Whether a late trade is dropped depends on the batch
boundaries, so the reference SQL only bounds the results. Rerunning a job with the same ``out_dir`` resumes it
from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tapemill.columns import TRADE_COLUMNS
from tapemill.functions.time import HOUR
from tapemill.market.trades import countable_trades
from tapemill.plans.common import read_archived_trades, resolve_job_dirs
from tapemill.plans.common_sql import COUNTABLE_TRADES, LAGGED_TRADES
from tapemill.sources.replay import replay
from tapemill.streaming import final, pairs
from tapemill.streaming.runner import append_stream

# Lower and upper bounds for each measure of every closed window.
_CLOSED_WINDOW_BOUNDS = f"""
WITH {COUNTABLE_TRADES}, {LAGGED_TRADES},
minutes AS (
    SELECT symbol, date_trunc('minute', event_ts) AS minute, count(*) FILTER (NOT late) AS fewest, count(*) AS most,
           sum(if(late, least(size * price, 0), size * price)) AS lowest,
           sum(if(late, greatest(size * price, 0), size * price)) AS highest, 1e-9 * sum(abs(size * price)) AS noise
    FROM lagged
    GROUP BY ALL
)
SELECT symbol, date_trunc('{{grain}}', minute) AS bucket_ts, [sum(fewest), sum(most)] AS total_trades,
       [sum(lowest - noise), sum(highest + noise)] AS trades_volume,
       [count(*) FILTER (fewest > 0), count(*)] AS active_minutes, [max(fewest), max(most)] AS peak_minute_trades
FROM minutes
WHERE bucket_ts + INTERVAL 1 {{grain}} + INTERVAL 1 MINUTE <= (SELECT max(event_ts) FROM trades)
GROUP BY ALL
"""


def _legs(
    spark: SparkSession, data_dir: str, progress: str, hours: int, *also: str
) -> Iterator[DataFrame]:
    """Return the countable trades for each replay batch, with the rollup columns plus those in ``also``."""
    columns = [*TRADE_COLUMNS, *also]
    return map(
        countable_trades,
        replay(
            spark, data_dir, "trade_ticks", f"{progress}-legs", hours * HOUR, columns
        ),
    )


def stream_rollup_minute_final(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, leg_hours: int = 24
) -> DataFrame:
    """Append each minute's totals once, after a one-minute watermark closes the window.

    Intended for consumers that cannot handle updates. Late trades may be dropped, as measured by `late_trade_audit`.
    Windows still open at the end of the replay are not written.
    """
    table_path, checkpoint_dir = resolve_job_dirs(
        spark, out_dir, "final_minutes", "final_minutes"
    )
    for trades_df in _legs(spark, data_dir, checkpoint_dir, leg_hours):
        minute_rollup_df = append_stream(
            final.closed_minutes(trades_df), table_path, checkpoint_dir
        )
    return minute_rollup_df


CLOSED_MINUTE_BOUNDS_SQL = _CLOSED_WINDOW_BOUNDS.format(grain="minute")


def stream_dropped_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, leg_hours: int = 24
) -> DataFrame:
    """Count the late trades dropped by the watermark for each symbol and finalized minute.

    Brings `stream_rollup_minute_final` up to date in the same ``out_dir`` and reconciles its output against the
    archive. The returned minutes are those a backfill would need to correct.
    """
    minute_rollup_df = stream_rollup_minute_final(spark, data_dir, out_dir, leg_hours)
    return final.count_dropped_trades(
        read_archived_trades(spark, data_dir), minute_rollup_df
    )


STREAM_DROPPED_TRADES_SQL = f"""
WITH {COUNTABLE_TRADES},
judged AS (
    SELECT symbol, date_trunc('minute', event_ts) AS bucket_ts,
           coalesce(bucket_ts + INTERVAL 2 MINUTE <= max(event_ts) OVER earlier_legs, false) AS late
    FROM trades
    WINDOW earlier_legs AS (
        ORDER BY floor(epoch(received_at) / 86400) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, bucket_ts, count(*) FILTER (NOT late) AS counted, count(*) FILTER (late) AS dropped
FROM judged
GROUP BY ALL
HAVING dropped > 0
"""


def stream_rollup_hour_chained(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, leg_hours: int = 24
) -> DataFrame:
    """Append each hour's totals once, aggregated from finalized minutes in the same streaming query.

    The trades are read once for both aggregations. Each hour also includes its number of active minutes and its peak
    per-minute trade count.
    """
    table_path, checkpoint_dir = resolve_job_dirs(
        spark, out_dir, "final_hours", "final_hours"
    )
    for trades_df in _legs(spark, data_dir, checkpoint_dir, leg_hours):
        hour_rollup_df = append_stream(
            final.closed_hours(trades_df), table_path, checkpoint_dir
        )
    return hour_rollup_df


CLOSED_HOUR_BOUNDS_SQL = _CLOSED_WINDOW_BOUNDS.format(grain="hour")


def stream_quote_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, leg_hours: int = 24
) -> DataFrame:
    """Append the full outer join of buys and sells on symbol and timestamp, with a one-minute watermark.

    Matching trades may arrive in different batches. A trade still unmatched when the watermark passes is written with
    nulls for the other side and evicted from state.
    """
    store_root, checkpoint_dir = resolve_job_dirs(spark, out_dir, "pairs")
    for trades_df in _legs(
        spark, data_dir, checkpoint_dir, leg_hours, "tick_id", "side"
    ):
        pairs_df = pairs.maintain_pairs(trades_df, store_root, checkpoint_dir)
    return pairs_df


# Returns the unexpected rows in the `result` table and the required rows missing from it.
WRONG_PAIRS_SQL = f"""
WITH {COUNTABLE_TRADES}, {LAGGED_TRADES},
sides AS (SELECT *, event_ts AS quote_ts FROM lagged),
buys AS (SELECT symbol, quote_ts, tick_id AS buy_tick_id, price AS buy_price, late FROM sides WHERE side = 'Buy'),
sells AS (SELECT symbol, quote_ts, tick_id AS sell_tick_id, price AS sell_price, late FROM sides WHERE side = 'Sell'),
paired AS (
    SELECT unnest([buy_tick_id, sell_tick_id]) FROM result WHERE buy_tick_id IS NOT NULL AND sell_tick_id IS NOT NULL
),
settled AS (SELECT least((SELECT max(quote_ts) FROM buys), (SELECT max(quote_ts) FROM sells)) - INTERVAL 61 SECOND),
allowed AS (
    SELECT * EXCLUDE late, NOT (buys.late OR sells.late) AS required FROM buys JOIN sells USING (symbol, quote_ts)
    UNION ALL BY NAME
    SELECT * EXCLUDE late, NOT late AND quote_ts < (FROM settled) AS required
    FROM (FROM buys UNION ALL BY NAME FROM sells)
    WHERE coalesce(buy_tick_id, sell_tick_id) NOT IN (FROM paired)
)
(FROM result EXCEPT ALL SELECT * EXCLUDE required FROM allowed)
UNION ALL
(SELECT * EXCLUDE required FROM allowed WHERE required EXCEPT ALL FROM result)
"""
