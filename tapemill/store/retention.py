"""Retention for the minute table: past days are downsampled to one row per symbol and day.

Downsampling updates two tables. It first writes the daily rows under a new run ID, then drops the minute rows and
records that ID in a single commit. Daily rows become visible only once their run ID is committed, so no minute is
ever missing or double-counted, even after a crash.

Streamed trades for a downsampled day are written directly to the daily table. As with minute rows, they replace
whatever was stored for that symbol and day before the stream started: late trades add to the downsampled totals,
and a replay supersedes them.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tapemill.columns import ROLLUP_KEY
from tapemill.functions.time import DAY, EPOCH, utc_moment
from tapemill.functions.trades import rollup_total_aggs
from tapemill.market.rollups import downsample_rollup
from tapemill.store.keyed_table import KeyedTable, IdempotencyToken, TableSpec
from tapemill.store.market_store import MarketStore
from tapemill.store.write_logs import to_totals

# Each row is written by either a downsampling run or a stream.
DOWNSAMPLED_DAYS = TableSpec(
    "folded_days",
    "symbol string, bucket_ts timestamp, written_at timestamp, fold string, stream_started_at timestamp,"
    " total_trades bigint, trades_volume double",
    (*ROLLUP_KEY, "written_at"),
)

_DOWNSAMPLE_PREFIX = "fold "


def downsample_minutes_before(store: MarketStore, cutoff: date) -> None:
    """Replace the minute rows of all days before ``cutoff`` with daily rows.

    The streaming job must be stopped, with no batch or replay left incomplete.
    """
    expired_days = store.minutes.days(last=cutoff - timedelta(days=1))
    if not expired_days:
        return
    run_id = _DOWNSAMPLE_PREFIX + uuid.uuid4().hex
    get_downsampled_table(store).upsert_distinct(
        _to_daily_rows(
            to_totals(store.minutes.read(expired_days)), utc_moment(), run_id, None
        )
    )
    store.minutes.replace(
        expired_days, None, IdempotencyToken(run_id, cutoff.toordinal())
    )


def get_downsampled_table(store: MarketStore) -> KeyedTable:
    """Return the store's table of downsampled daily rows."""
    return KeyedTable(store.spark, store.root, DOWNSAMPLED_DAYS)


def get_downsample_cutoff(minute_table: KeyedTable) -> date | None:
    """Return the table's latest downsampling cutoff, or ``None`` if it has never been downsampled."""
    cutoffs = [
        ordinal
        for writer, ordinal in minute_table.receipts().items()
        if writer.startswith(_DOWNSAMPLE_PREFIX)
    ]
    return date.fromordinal(max(cutoffs)) if cutoffs else None


def add_to_downsampled_days(
    store: MarketStore,
    increments: DataFrame,
    stream_started_at: datetime,
    written_at: datetime,
    token: IdempotencyToken,
) -> None:
    """Write a micro-batch's increments for days that have already been downsampled."""
    get_downsampled_table(store).upsert_distinct(
        _to_daily_rows(increments, written_at, None, stream_started_at), token
    )


def read_retained_totals(store: MarketStore) -> DataFrame:
    """Return all retained totals, with ``grain`` set to ``day`` for downsampled rows and ``minute`` for the rest."""
    latest_stream_start = F.max("stream_started_at").over(
        Window.partitionBy(*ROLLUP_KEY)
    )
    daily_totals = (
        get_downsampled_table(store)
        .read()
        .filter(col("fold").isNull() | col("fold").isin(*store.minutes.receipts()))
        .withColumn(
            "stands", col("written_at") >= coalesce(latest_stream_start, lit(EPOCH))
        )
        .filter("stands")
        .groupBy(*ROLLUP_KEY)
        .agg(*rollup_total_aggs())
    )
    minute_totals = to_totals(store.minutes.read())
    return daily_totals.select(lit("day").alias("grain"), "*").union(
        minute_totals.select(lit("minute"), "*")
    )


def _to_daily_rows(
    totals: DataFrame,
    written_at: datetime,
    run_id: str | None,
    stream_started_at: datetime | None,
) -> DataFrame:
    metadata = {
        "written_at": written_at,
        "fold": run_id,
        "stream_started_at": stream_started_at,
    }
    return downsample_rollup(totals, DAY).withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
