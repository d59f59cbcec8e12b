"""Streaming activity views: volume rankings, trade bursts and connection silence alerts.

Late data is never dropped. Each micro-batch updates only the day partitions that its rows can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, unix_micros

from tapemill.columns import ROLLUP_KEY, TRADE_COLUMNS
from tapemill.files.scratch import materialize
from tapemill.functions.time import (
    EPOCH,
    HOUR,
    MINUTE,
    SECOND,
    timestamp_literal,
    micros_between,
    period_start,
    add_micros,
    utc_date,
)
from tapemill.functions.trades import trade_value
from tapemill.market.rollups import roll_up_trades
from tapemill.operators.blocks import assign_day_blocks
from tapemill.operators.intervals import merge_intervals
from tapemill.operators.keyed import sum_columns, keep_max_row
from tapemill.operators.scan import lead_value, scan
from tapemill.operators.windows import (
    aggregate_sliding_hour,
    top_n_per_group,
    explode_window_hours,
)
from tapemill.store.keyed_table import KeyedTable, IdempotencyToken, TableSpec
from tapemill.streaming.runner import Batch, apply_batches

MINUTE_VOLUMES = TableSpec(
    "minute_volumes",
    "symbol string, bucket_ts timestamp, trades_volume double",
    ROLLUP_KEY,
    (sum_columns("trades_volume"),),
    dated_by="bucket_ts",
)
RANKINGS = TableSpec(
    "volume_rankings",
    "minute_ts timestamp, rank int, symbol string, total_volume double, revised_at timestamp",
    ("minute_ts", "rank"),
    (keep_max_row("revised_at", "symbol", "total_volume"),),
    dated_by="minute_ts",
)

# Intervals are keyed and partitioned by end time, because a new event can only affect intervals that end after it or
# shortly before it.
BURSTS = TableSpec(
    "trade_bursts",
    "symbol string, burst_start timestamp, burst_end timestamp, total_trades bigint, trades_volume double",
    ("symbol", "burst_end"),
    dated_by="burst_end",
)
LIVE_INTERVALS = TableSpec(
    "live_spans",
    "tag string, heard_from timestamp, silent_since timestamp",
    ("tag", "silent_since"),
    dated_by="silent_since",
)
SILENCE_ALERTS = TableSpec(
    "silence_alerts",
    "tag string, silent_since timestamp, resumed_at timestamp",
    ("tag", "silent_since"),
    dated_by="silent_since",
)


def maintain_rankings(
    trades: DataFrame,
    store_root: str,
    progress: str,
    every: str | None = None,
    *,
    n: int = 4,
) -> DataFrame:
    """Maintain and return per-minute rankings of the top ``n`` symbols by volume over the trailing hour."""
    volumes = KeyedTable(trades.sparkSession, store_root, MINUTE_VOLUMES)
    rankings = KeyedTable(trades.sparkSession, store_root, RANKINGS)

    def process_batch(batch: Batch) -> None:
        batch.claim(volumes)
        increments = materialize(roll_up_trades(batch.rows, MINUTE))
        volumes.upsert_distinct(increments, batch.receipt)
        updates = _recompute_rankings(volumes, increments, n)
        rankings.upsert_distinct(
            updates.withColumn("revised_at", lit(batch.written_at)), batch.receipt
        )

    apply_batches(trades.select(*TRADE_COLUMNS), process_batch, progress, every)
    return rankings.read().drop("revised_at")


def _recompute_rankings(
    volumes: KeyedTable, increments: DataFrame, n: int
) -> DataFrame:
    """Recompute the rankings for every minute of the clock hours affected by ``increments``."""
    affected_hours = (
        explode_window_hours(increments, "bucket_ts").select("hour").distinct()
    )
    hour_start = period_start(col("hour"), HOUR)
    days = volumes.days_of(
        affected_hours.select(
            explode(array(add_micros(hour_start, -HOUR), hour_start)).alias("bucket_ts")
        )
    )
    window_rows = explode_window_hours(volumes.read(days), "bucket_ts").join(
        affected_hours, "hour", "left_semi"
    )
    totals = aggregate_sliding_hour(
        window_rows, "symbol", "bucket_ts", F.sum("trades_volume").alias("total_volume")
    )
    return top_n_per_group(totals, ["minute_ts"], [desc("total_volume"), "symbol"], n)


def maintain_bursts(
    trades: DataFrame,
    store_root: str,
    progress: str,
    every: str | None = None,
    *,
    pause: int = 10 * SECOND,
) -> DataFrame:
    """Maintain and return each symbol's trade bursts: sessions split by gaps longer than ``pause`` microseconds."""
    bursts = KeyedTable(trades.sparkSession, store_root, BURSTS)

    def process_batch(batch: Batch) -> None:
        batch.claim(bursts)
        events = batch.rows.withColumns(
            {"burst_start": col("burst_end"), "total_trades": lit(1)}
        )
        _upsert_intervals(bursts, events, "burst_start", pause, batch.receipt)

    events = trades.select(
        "symbol",
        col("event_ts").alias("burst_end"),
        trade_value().alias("trades_volume"),
    )
    apply_batches(events, process_batch, progress, every)
    return bursts.read()


def maintain_silence_alerts(
    frames: DataFrame,
    store_root: str,
    progress: str,
    every: str | None = None,
    *,
    timeout: int = 10 * MINUTE,
) -> DataFrame:
    """Maintain and return an alert for each period in which a connection is silent for over ``timeout`` microseconds.

    The latest frame across all connections defines the current time. An alert is open while ``resumed_at`` is null.
    """
    intervals = KeyedTable(frames.sparkSession, store_root, LIVE_INTERVALS)
    alerts = KeyedTable(frames.sparkSession, store_root, SILENCE_ALERTS)

    def process_batch(batch: Batch) -> None:
        events = batch.rows.withColumn("heard_from", col("silent_since"))
        _upsert_intervals(intervals, events, "heard_from", timeout, batch.receipt)
        current = materialize(_detect_silences(intervals.read(), timeout))
        stored = alerts.read()
        days = alerts.days_of(
            current.exceptAll(stored).union(stored.exceptAll(current))
        )
        alerts.replace(
            days,
            current.filter(utc_date("silent_since").cast("string").isin(days)),
            batch.receipt,
        )

    apply_batches(
        frames.select("tag", col("received_at").alias("silent_since")),
        process_batch,
        progress,
        every,
    )
    return alerts.read()


def _detect_silences(intervals: DataFrame, timeout: int) -> DataFrame:
    latest_ts = intervals.agg(F.max("silent_since")).scalar()
    gaps = scan(
        assign_day_blocks(intervals, "silent_since"),
        ["tag"],
        ["silent_since"],
        resumed_at=lead_value(col("heard_from")),
    )
    return gaps.filter(micros_between("silent_since", latest_ts) > timeout).select(
        "tag", "silent_since", "resumed_at"
    )


def _upsert_intervals(
    table: KeyedTable,
    events: DataFrame,
    start_col: str,
    gap: int,
    token: IdempotencyToken,
) -> None:
    """Merge events into an interval table, rewriting only the partitions with intervals they can affect."""
    key_col, end_col = table.spec.key
    days = (
        [] if table.is_empty() else _find_affected_days(table, events, start_col, gap)
    )
    sum_cols = [
        name for name in events.columns if name not in (key_col, start_col, end_col)
    ]
    table.replace(
        days,
        merge_intervals(
            table.read(days).unionByName(events),
            key_col,
            start_col,
            end_col,
            gap,
            sum_cols,
        ),
        token,
    )


def _find_affected_days(
    table: KeyedTable, events: DataFrame, start_col: str, gap: int
) -> list[str]:
    """Return the partitions with intervals within ``gap`` of the time range covered by any day's events.

    An interval may end long after such a range, so later partitions are queried too, but Parquet statistics let the
    scan skip their non-matching data.
    """
    (_, end_col), micros = table.spec.key, unix_micros(start_col)
    daily_ranges = [
        row[1:]
        for row in events.groupBy(utc_date(start_col))
        .agg(F.min(micros), F.max(micros))
        .collect()
    ]
    if not daily_ranges:
        return []

    def is_within_gap(ranges: list[tuple[int, int]]) -> Column:
        if len(ranges) > 1:
            return is_within_gap(ranges[::2]) | is_within_gap(ranges[1::2])
        return (col(end_col) >= timestamp_literal(ranges[0][0] - gap)) & (
            col(start_col) <= timestamp_literal(ranges[0][1] + gap)
        )

    first_day = (EPOCH + timedelta(microseconds=min(daily_ranges)[0] - gap)).date()
    return table.days_of(
        table.read(table.days(first_day)).filter(is_within_gap(daily_ranges))
    )
