"""Streaming jobs that process all available data in the archived tables and return their stored output.

None of them drops late data. They use the table's files as a streaming source and resume from their checkpoints
when rerun with the same ``out_dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from tapemill.columns import QUOTE_PRICES
from tapemill.feed.envelopes import WRAPPED_FRAME_SCHEMA
from tapemill.files.scratch import create_scratch_folder
from tapemill.functions.time import EPOCH
from tapemill.market.trades import countable_trades
from tapemill.plans.common import (
    AS_OF,
    read_hour_table,
    resolve_output_dir,
    resolve_job_dirs,
)
from tapemill.plans.common_sql import (
    COUNTABLE_TRADES,
    FRAME_MESSAGES,
    HOUR_ROLLUP,
    HOUR_TABLE,
    MESSAGE_TRADES,
    MINUTE_ROLLUP,
    TOPIC_MESSAGES,
    TOPIC_TRADES,
)
from tapemill.plans.feed import TRADES_FLAT_SQL
from tapemill.plans.quotes import LEVEL_HISTORY, QUOTES_PIVOT_SQL
from tapemill.reports.desk import ReportService
from tapemill.reports.recent import DEFAULT_WATCHLIST, MAX_TOP
from tapemill.sources.replay import replay_in_two_stages
from tapemill.sources.tables import read_table, stream_table
from tapemill.store.keyed_table import KeyedTable
from tapemill.store.market_store import HOURS, to_rollup_writes
from tapemill.store.write_logs import to_totals
from tapemill.streaming import activity, dedup, ingest, instruments, prices
from tapemill.streaming.rollups import maintain_rollups, run_rollups


def _read_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return countable_trades(stream_table(spark, data_dir, "trade_ticks"))


def feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream socket frames into a topic directory, wrapping each in an envelope with its connection tag.

    Returns one row per frame whose body is exactly one JSON value. Other frames are dropped without failing the job;
    `connection_sessions` counts them.
    """
    topic_dir, checkpoint_dir = resolve_job_dirs(spark, out_dir, "frames", "topic")
    ingest.publish_frames(
        stream_table(spark, data_dir, "socket_frames"), topic_dir, checkpoint_dir
    )
    records = spark.read.schema(WRAPPED_FRAME_SCHEMA).parquet(topic_dir)
    envelope = col("payload").cast("string").alias("envelope")
    return records.select(
        col("msg_id").alias("frame_id"), "tag", "channel", "feed_action", envelope
    )


def stream_trades_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic from its earliest offset into a typed trade table partitioned by date.

    This is the streaming version of `trades_flat`: downstream jobs can read trades without parsing JSON again.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    return ingest.land_trades(
        records, *resolve_job_dirs(spark, out_dir, "trades", "streamed_trades")
    )


STREAM_TRADES_SOURCE_SQL = (
    f"SELECT *, event_ts::DATE AS trade_date FROM ({TRADES_FLAT_SQL})"
)


def stream_rollup_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain trade counts and volume per symbol and minute from the topic.

    Trades are bucketed by event time, however late they arrive. Inserts on the order-book and liquidation channels
    also count as trades; `rollup_trade_channel` shows how much they contribute.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    store = maintain_rollups(
        records, *resolve_job_dirs(spark, out_dir, "minutes"), grains=["minute"]
    )
    return to_totals(store.minutes.read())


STREAM_ROLLUP_MINUTE_SQL = f"WITH {TOPIC_TRADES} {MINUTE_ROLLUP}"


def stream_rollup_hour(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain trade counts and volume per symbol and hour from the topic.

    Counts the same trades as `stream_rollup_minute` and feeds the six-hour and twelve-hour reports.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    store = maintain_rollups(
        records, *resolve_job_dirs(spark, out_dir, "hours"), grains=["hour"]
    )
    return to_totals(store.hours.read())


STREAM_ROLLUP_HOUR_SQL = f"WITH {TOPIC_TRADES} {HOUR_ROLLUP}"


def stream_rollups_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain both rollup tables from one topic, restarting the job partway through.

    The job stops after the topic's first file, then resumes from its checkpoint to process the rest. Returns the
    union of both tables, labeled by ``grain``; the result matches an uninterrupted run.
    """
    store_root, checkpoint_dir = resolve_job_dirs(spark, out_dir, "restarted")
    for records in replay_in_two_stages(
        spark, data_dir, "topic_messages", f"{checkpoint_dir}-legs"
    ):
        store = maintain_rollups(records, store_root, checkpoint_dir)
    minute_df = to_totals(store.minutes.read())
    hour_df = to_totals(store.hours.read())
    return minute_df.select(lit("minute").alias("grain"), "*").union(
        hour_df.select(lit("hour"), "*")
    )


STREAM_ROLLUPS_RESTART_SQL = f"""
WITH {TOPIC_TRADES}
SELECT 'minute' AS grain, * FROM ({MINUTE_ROLLUP}) UNION ALL SELECT 'hour', * FROM ({HOUR_ROLLUP})
"""


def topic_replay_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover from a lost checkpoint by replaying the full topic and upserting into a populated hour table.

    Hours with trades in the topic are overwritten with the recomputed totals and flagged as ``replayed``. All other
    hours are unchanged, so the replay is idempotent.
    """
    store_root = f"{resolve_output_dir(spark, out_dir)}/store"
    checkpoint_dir = create_scratch_folder(spark).path
    KeyedTable(spark, store_root, HOURS).upsert(
        to_rollup_writes(read_hour_table(spark, data_dir), EPOCH)
    )
    records = stream_table(spark, data_dir, "topic_messages")
    hour_df = maintain_rollups(
        records, store_root, checkpoint_dir, grains=["hour"]
    ).hours.read()
    return to_totals(
        hour_df.withColumn("replayed", col("written_at") > EPOCH), "replayed"
    )


TOPIC_REPLAY_UPSERT_SQL = f"""
WITH {TOPIC_TRADES}, {HOUR_TABLE}, from_topic AS ({HOUR_ROLLUP})
SELECT *, true AS replayed FROM from_topic
UNION ALL
SELECT *, false FROM hour_table ANTI JOIN from_topic USING (symbol, bucket_ts)
"""


def frames_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the full pipeline: publish socket frames to the topic, store rollups and build the twelve-hour report.

    Each stage reads only the previous stage's stored output, so this serves as an end-to-end check of a deployment.
    """
    topic_dir, ingest_checkpoint_dir = resolve_job_dirs(
        spark, out_dir, "frames", "topic"
    )
    ingest.publish_frames(
        stream_table(spark, data_dir, "socket_frames"), topic_dir, ingest_checkpoint_dir
    )
    store = run_rollups(spark, topic_dir, *resolve_job_dirs(spark, out_dir, "rollups"))
    return ReportService(store, as_of=as_of).total_12h()


FRAMES_TO_REPORT_SQL = f"""
WITH {FRAME_MESSAGES}, {MESSAGE_TRADES}
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS total_trades, sum(size * price) AS trades_volume
FROM trades
WHERE event_ts >= '2025-03-11 16:00:00Z' AND event_ts < '2025-03-12 04:00:00Z'
GROUP BY ALL
"""


def stream_topic_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every topic record exactly once, partitioned by date and channel, restarting the job partway through.

    Payloads are preserved byte for byte so the topic can be replayed after it expires. Malformed payloads are stored
    under the ``other`` channel. Returns one row per archived record.
    """
    archive_dir, checkpoint_dir = resolve_job_dirs(spark, out_dir, "archive", "archive")
    for records in replay_in_two_stages(
        spark, data_dir, "topic_messages", f"{checkpoint_dir}-legs"
    ):
        archive = ingest.archive_topic(records, archive_dir, checkpoint_dir)
    payload_bytes = octet_length("payload").alias("payload_bytes")
    return archive.select(
        "topic_partition", "topic_offset", "archive_date", "channel", payload_bytes
    )


STREAM_TOPIC_ARCHIVE_SQL = f"""
WITH {TOPIC_MESSAGES}
SELECT topic_partition, topic_offset, appended_at::DATE AS archive_date,
       if(channel IN ('trade', 'orderBookL2_25', 'liquidation', 'instrument'), channel, 'other') AS channel,
       octet_length(payload)::INT AS payload_bytes
FROM messages
"""


def stream_quote_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the quote table from the topic, with the highest buy and sell prices per symbol and timestamp.

    The two sides of a quote may arrive in different micro-batches; a missing side never overwrites a stored price.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    return prices.maintain_quotes(records, *resolve_job_dirs(spark, out_dir, "quotes"))


STREAM_QUOTE_TABLE_SQL = f"""
SELECT symbol, quote_ts, buy_price::FLOAT AS buy_price, sell_price::FLOAT AS sell_price FROM ({QUOTES_PIVOT_SQL})
"""


def stream_market_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the minute, hour and quote tables in a single job that decodes each topic record once.

    Returns their union, labeled by ``table_name``, with each row's window start or quote timestamp as ``row_ts``.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    store = maintain_rollups(
        records, *resolve_job_dirs(spark, out_dir, "market"), quotes=True
    )
    minute_df = to_totals(store.minutes.read())
    hour_df = to_totals(store.hours.read())
    rollups = minute_df.select(lit("minute").alias("table_name"), "*").union(
        hour_df.select(lit("hour"), "*")
    )
    quotes = store.quotes.read().select(
        lit("quote").alias("table_name"),
        "symbol",
        col("quote_ts").alias("row_ts"),
        *QUOTE_PRICES,
    )
    return rollups.withColumnRenamed("bucket_ts", "row_ts").unionByName(
        quotes, allowMissingColumns=True
    )


STREAM_MARKET_STORE_SQL = f"""
SELECT grain AS table_name, symbol, bucket_ts AS row_ts, total_trades, trades_volume FROM ({STREAM_ROLLUPS_RESTART_SQL})
UNION ALL BY NAME
SELECT 'quote' AS table_name, symbol, quote_ts AS row_ts, buy_price, sell_price FROM ({STREAM_QUOTE_TABLE_SQL})
"""


def served_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
    minutes: int = 25,
    top: int = MAX_TOP,
) -> DataFrame:
    """Populate a store from the topic in one job, load the default watchlist and return responses for all six routes.

    If ``symbol`` is omitted, the per-symbol routes cover every watchlist symbol, including those with no trades.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    store = maintain_rollups(
        records, *resolve_job_dirs(spark, out_dir, "market"), quotes=True
    )
    store.watch(
        read_table(spark, data_dir, "watchlists").filter(
            col("list_name") == DEFAULT_WATCHLIST
        )
    )
    return ReportService(store, as_of=as_of).all_answers(minutes, top, symbol)


SERVED_REPORTS_SQL = f"""
WITH {TOPIC_TRADES},
watched AS (
    SELECT symbol,
           count(*) FILTER (event_ts >= '2025-03-12 04:09:00Z' AND event_ts < '2025-03-12 04:34:00Z') AS n,
           coalesce(sum(size * price) FILTER (
               event_ts >= '2025-03-12 03:35:00Z' AND event_ts < '2025-03-12 04:35:00Z'), 0) AS volume,
           max(event_ts) FILTER (side IN ('Buy', 'Sell')) AS quoted_at
    FROM (SELECT DISTINCT symbol FROM watchlists WHERE list_name = 'default') LEFT JOIN trades USING (symbol)
    GROUP BY symbol
),
past AS (
    SELECT *, bucket_ts AS hour_start, bucket_ts >= '2025-03-11 22:00:00Z' AS recent FROM ({HOUR_ROLLUP})
    WHERE bucket_ts >= '2025-03-11 16:00:00Z' AND bucket_ts < '2025-03-12 04:00:00Z'
)
SELECT route, symbol, hour_start, rank, total_trades, trades_volume, buy_price, sell_price FROM (
    SELECT 'trade_count' AS route, symbol, n AS total_trades FROM watched
    UNION ALL BY NAME
    SELECT 'top_volume' AS route, symbol, row_number() OVER (ORDER BY volume DESC, symbol)::INT AS rank,
           round(volume, 2) AS trades_volume
    FROM watched QUALIFY rank <= 4
    UNION ALL BY NAME
    SELECT 'price' AS route, w.symbol AS symbol, (max(price) FILTER (side = 'Buy'))::FLOAT AS buy_price,
           (max(price) FILTER (side = 'Sell'))::FLOAT AS sell_price
    FROM watched w LEFT JOIN trades t ON t.symbol = w.symbol AND event_ts = quoted_at GROUP BY w.symbol
    UNION ALL BY NAME
    SELECT 'trades_6h' AS route, symbol, hour_start, total_trades FROM past WHERE recent
    UNION ALL BY NAME
    SELECT 'volume_6h' AS route, symbol, hour_start, trades_volume FROM past WHERE recent
    UNION ALL BY NAME
    SELECT 'total_12h' AS route, hour_start, sum(total_trades)::BIGINT AS total_trades,
           sum(trades_volume) AS trades_volume
    FROM past GROUP BY hour_start
)
"""


def stream_current_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one row per symbol with the price and timestamp of its latest buy and latest sell.

    Trades are ordered by event time, so a late-arriving older trade never overwrites a newer price.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    return prices.maintain_latest_prices(
        records, *resolve_job_dirs(spark, out_dir, "latest_prices")
    )


STREAM_CURRENT_PRICE_SQL = f"""
WITH {TOPIC_TRADES}
SELECT symbol,
       last(price ORDER BY event_ts, price) FILTER (side = 'Buy') AS buy_price,
       max(event_ts) FILTER (side = 'Buy') AS buy_ts,
       last(price ORDER BY event_ts, price) FILTER (side = 'Sell') AS sell_price,
       max(event_ts) FILTER (side = 'Sell') AS sell_ts
FROM trades
WHERE side IN ('Buy', 'Sell')
GROUP BY ALL
"""


def stream_order_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the live order book from out-of-order inserts, updates and deletes.

    Returns one row per resting level. Fields omitted from an update keep their previous values, and a stale update
    that arrives after a delete does not restore the level.
    """
    deltas = stream_table(spark, data_dir, "book_deltas")
    return prices.maintain_book(deltas, *resolve_job_dirs(spark, out_dir, "book"))


STREAM_ORDER_BOOK_SQL = f"""
WITH {LEVEL_HISTORY}
SELECT symbol, level_id, side, price, size, event_ts AS changed_ts FROM live WHERE next_ts IS NULL
"""


def stream_dedup_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly totals over trades deduplicated by trade ID.

    The delivery with the earliest ``received_at`` wins, regardless of processing order. Trades without an ID all count.
    """
    trades = _read_trade_stream(spark, data_dir)
    return dedup.maintain_distinct_hours(
        trades, *resolve_job_dirs(spark, out_dir, "dedup")
    )


STREAM_DEDUP_ROLLUP_SQL = f"""
WITH {COUNTABLE_TRADES},
firsts AS (
    SELECT * FROM trades
    QUALIFY trade_id IS NULL OR row_number() OVER (PARTITION BY trade_id ORDER BY received_at, tick_id) = 1
)
SELECT symbol, date_trunc('hour', event_ts) AS bucket_ts, count(*) AS total_trades,
       sum(size * price) AS trades_volume
FROM firsts
GROUP BY ALL
"""


def stream_top_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the top four symbols by volume over a trailing one-hour window that slides every minute.

    All symbols are ranked, regardless of watchlists. A late trade updates all sixty windows that contain it.
    """
    trades = _read_trade_stream(spark, data_dir)
    return activity.maintain_rankings(
        trades, *resolve_job_dirs(spark, out_dir, "rankings")
    )


STREAM_TOP_VOLUME_SQL = f"""
WITH {COUNTABLE_TRADES},
windows AS (SELECT *, bucket_ts + to_minutes(unnest(range(60))) AS minute_ts FROM ({MINUTE_ROLLUP})),
totals AS (SELECT minute_ts, symbol, sum(trades_volume) AS total_volume FROM windows GROUP BY ALL)
SELECT minute_ts, row_number() OVER (PARTITION BY minute_ts ORDER BY total_volume DESC, symbol)::INT AS rank,
       symbol, total_volume
FROM totals
QUALIFY rank <= 4
"""


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each symbol's trades into bursts separated by gaps of more than ten seconds.

    Returns one row per burst. A late trade may extend a burst or merge two; the result replaces the original rows.
    """
    trades = _read_trade_stream(spark, data_dir)
    return activity.maintain_bursts(trades, *resolve_job_dirs(spark, out_dir, "bursts"))


STREAM_TRADE_BURSTS_SQL = f"""
WITH {COUNTABLE_TRADES},
pauses AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY symbol ORDER BY event_ts)) AS pause
    FROM trades
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10000000) OVER (PARTITION BY symbol ORDER BY event_ts) AS burst FROM pauses
)
SELECT symbol, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS total_trades,
       sum(size * price) AS trades_volume
FROM numbered
GROUP BY symbol, burst
"""


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Open an alert when a connection is idle for more than ten minutes, and close it when frames resume.

    Frames from other connections advance event time, so an alert opens without waiting for the idle connection.
    ``resumed_at`` is null while the alert is open.
    """
    frames = stream_table(spark, data_dir, "socket_frames")
    return activity.maintain_silence_alerts(
        frames, *resolve_job_dirs(spark, out_dir, "silences")
    )


STREAM_SILENCE_ALERTS_SQL = """
SELECT tag, received_at AS silent_since, lead(received_at) OVER (PARTITION BY tag ORDER BY received_at) AS resumed_at
FROM socket_frames
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 10 MINUTE
"""


def stream_instrument_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each symbol's state, lot size and mark price from the instrument channel.

    Returns one row per symbol and change timestamp, valid until the next change. Omitted values are forward-filled,
    and a late-arriving change updates the subsequent rows.
    """
    records = stream_table(spark, data_dir, "topic_messages")
    return instruments.maintain_instruments(
        records, *resolve_job_dirs(spark, out_dir, "instruments")
    )


STREAM_INSTRUMENT_HISTORY_SQL = f"""
WITH {TOPIC_TRADES},
changes AS (
    SELECT symbol, event_ts AS valid_from, appended_at, msg_id, element_no,
           if(json_type(item, '$.state') = 'VARCHAR', item ->> '$.state', NULL) AS given_state,
           if(json_type(item, '$.lotSize') LIKE '%BIGINT', try_cast(item ->> '$.lotSize' AS BIGINT), NULL) AS lot,
           if(json_type(item, '$.markPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(item ->> '$.markPrice' AS DOUBLE), NULL) AS mark
    FROM elements
    WHERE channel = 'instrument' AND feed_action IN ('partial', 'insert', 'update')
      AND symbol IS NOT NULL AND event_ts IS NOT NULL
)
SELECT symbol, valid_from, lead(valid_from) OVER w AS valid_to, last_value(given_state IGNORE NULLS) OVER w AS state,
       last_value(lot IGNORE NULLS) OVER w AS lot_size, last_value(mark IGNORE NULLS) OVER w AS mark_price
FROM changes
WINDOW w AS (PARTITION BY symbol ORDER BY valid_from, appended_at, msg_id, element_no)
QUALIFY valid_to IS DISTINCT FROM valid_from
"""
