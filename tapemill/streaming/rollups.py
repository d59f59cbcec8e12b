"""Incrementally maintain the store's minute, hour and quote tables from the topic, with no limit on late data.

Each stream accumulates its totals in a state table in its progress directory, not in memory, and writes them to the
store as absolute values. It therefore never depends on another job's output, and a batch writes only the changed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapemill.columns import MEASURES, ROLLUP_KEY, TRADE_COLUMNS
from tapemill.feed.messages import flatten_trades, has_symbol_and_timestamp
from tapemill.files.scratch import materialize
from tapemill.functions.time import HOUR, MINUTE, utc_date
from tapemill.market.quotes import to_one_sided_quotes
from tapemill.market.rollups import bucket, downsample_rollup, roll_up_trades
from tapemill.operators.keyed import sum_columns
from tapemill.sources.topic import stream_topic
from tapemill.store.keyed_table import KeyedTable, TableSpec
from tapemill.store.market_store import MarketStore, to_rollup_writes
from tapemill.store.retention import add_to_downsampled_days, get_downsample_cutoff
from tapemill.streaming.prices import upsert_quotes
from tapemill.streaming.runner import Batch, apply_batches, run_writes_concurrently

GRAINS = {"minute": MINUTE, "hour": HOUR}

QUARANTINE = TableSpec(
    "set_aside",
    "written_at timestamp, msg_id bigint, element_no int, symbol string, event_ts timestamp, size int, price double",
    ("written_at", "msg_id", "element_no"),
    dated_by="written_at",
)
STREAMED_MINUTES = TableSpec(
    "streamed_minutes",
    "symbol string, bucket_ts timestamp, total_trades bigint, trades_volume double",
    ROLLUP_KEY,
    (sum_columns(*MEASURES),),
    dated_by="bucket_ts",
)


def run_rollups(
    spark: SparkSession,
    topic: str,
    store_root: str,
    progress: str,
    every: str | None = None,
    channels: Sequence[str] | None = None,
    quotes: bool = False,
) -> MarketStore:
    """Run the main job: stream ``topic`` into both rollup tables and, if ``quotes`` is set, the quote table."""
    return maintain_rollups(
        stream_topic(spark, topic),
        store_root,
        progress,
        every,
        channels=channels,
        quotes=quotes,
    )


def maintain_rollups(
    records: DataFrame,
    store_root: str,
    progress: str,
    every: str | None = None,
    *,
    grains: Sequence[str] = tuple(GRAINS),
    channels: Sequence[str] | None = None,
    quotes: bool = False,
) -> MarketStore:
    """Aggregate the topic's trades into the store at ``store_root``, creating it if needed.

    A single stream parses each message once for all ``grains`` and, if enabled, for ``quotes``. A new progress
    directory replays the topic, which overwrites rather than increments the totals of the keys it contains. Trades
    without a symbol or a valid timestamp go to the store's `QUARANTINE` table.
    """
    store = MarketStore(records.sparkSession, store_root)
    quarantine_table = KeyedTable(store.spark, store_root, QUARANTINE)
    state_table = KeyedTable(store.spark, progress, STREAMED_MINUTES)
    periods = [GRAINS[grain] for grain in grains]

    def process_batch(batch: Batch) -> None:
        valid_df = batch.rows.filter(has_symbol_and_timestamp())
        invalid_df = batch.rows.filter(~has_symbol_and_timestamp())
        run_writes_concurrently(
            store.spark,
            partial(
                state_table.upsert_distinct,
                roll_up_trades(valid_df, MINUTE),
                batch.receipt,
            ),
            partial(
                quarantine_table.upsert,
                invalid_df.withColumn("written_at", lit(batch.written_at)),
                batch.receipt,
            ),
            *(
                [
                    partial(
                        upsert_quotes,
                        store.quotes,
                        to_one_sided_quotes(valid_df),
                        batch,
                    )
                ]
                if quotes
                else []
            ),
        )
        updated_totals = _compute_updated_totals(state_table, valid_df, periods, batch)
        run_writes_concurrently(
            store.spark,
            *(
                partial(_publish_totals, store, period, updated_totals[period], batch)
                for period in periods
            ),
        )
        state_table.purge()

    trades_df = flatten_trades(records, channels).select(
        "msg_id", "element_no", "side", *TRADE_COLUMNS
    )
    apply_batches(trades_df, process_batch, progress, every)
    return store


def _compute_updated_totals(
    state_table: KeyedTable, trades: DataFrame, periods: Sequence[int], batch: Batch
) -> dict[int, DataFrame]:
    """Return the stream's totals for the windows affected by the batch's ``trades``, keyed by period."""
    if batch.receipt.number == 1:
        return {
            period: (
                state_table.read()
                if period == MINUTE
                else downsample_rollup(state_table.read(), period)
            )
            for period in periods
        }
    # Materializing gives Spark the size of the key set, so a small one is broadcast to filter rows before any shuffle.
    keys_df = materialize(trades.select("symbol", bucket(min(periods))).distinct())
    minutes_df = state_table.read_unmerged(state_table.days_of(keys_df))

    def compute_totals(period: int) -> DataFrame:
        stored_df, affected_keys_df = (
            df.withColumn("bucket_ts", bucket(period, "bucket_ts"))
            for df in (minutes_df, keys_df)
        )
        return downsample_rollup(
            stored_df.join(affected_keys_df, list(ROLLUP_KEY), "left_semi"), period
        )

    return {period: compute_totals(period) for period in periods}


def _publish_totals(
    store: MarketStore, period: int, totals: DataFrame, batch: Batch
) -> None:
    """Upsert totals into the rollup table for ``period``. For downsampled days, add the batch's trades instead."""
    table = store.minutes if period == MINUTE else store.hours
    if cutoff := get_downsample_cutoff(table):
        is_downsampled = utc_date("bucket_ts") < cutoff
        late_totals_df = roll_up_trades(
            batch.rows.filter(has_symbol_and_timestamp()), period
        ).filter(is_downsampled)
        add_to_downsampled_days(
            store,
            late_totals_df,
            batch.stream_started_at,
            batch.written_at,
            batch.receipt,
        )
        totals = totals.filter(~is_downsampled)
    table.upsert_distinct(to_rollup_writes(totals, batch.written_at), batch.receipt)
