"""Batch jobs that load, backfill and rebuild rollup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from tapemill.columns import MEASURES, ROLLUP_KEY
from tapemill.files.scratch import materialize, scratch_scope
from tapemill.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    timestamp_literal,
    utc_date,
)
from tapemill.functions.trades import rollup_total_aggs, trade_total_aggs
from tapemill.market.rollups import bucket, roll_up_minutes_to_hours, roll_up_trades
from tapemill.operators.keyed import keep_max_row
from tapemill.store.keyed_table import KeyedTable, IdempotencyToken, TableSpec
from tapemill.store.market_store import MarketStore, to_rollup_writes
from tapemill.store.retention import get_downsample_cutoff, get_downsampled_table
from tapemill.store.write_logs import to_totals

# The archive is append-only, so the version of an hour with the most trades is the latest.
LOADED_HOURS = TableSpec(
    "loaded_hours",
    "symbol string, bucket_ts timestamp, total_trades bigint, trades_volume double, loads int, last_load date",
    ROLLUP_KEY,
    (keep_max_row(*MEASURES, "loads", "last_load"),),
    dated_by="bucket_ts",
)
# Partial hourly totals for each arrival day.
LOAD_CONTRIBUTIONS = TableSpec(
    "load_shares",
    "symbol string, bucket_ts timestamp, arrived_on timestamp, total_trades bigint, trades_volume double",
    (*ROLLUP_KEY, "arrived_on"),
    dated_by="arrived_on",
)


def apply_write_log(table: KeyedTable, writes: DataFrame, num_batches: int) -> None:
    """Upsert a rollup write log in ``num_batches`` equal write-time intervals, then compact the table.

    Each batch is committed separately and is idempotent.
    """
    written_at = col("written_at")
    min_micros, max_micros = writes.agg(
        unix_micros(F.min(written_at)), unix_micros(F.max(written_at))
    ).first()
    if min_micros is None:
        return
    step = (max_micros - min_micros) // num_batches + 1
    for start in range(min_micros, max_micros + 1, step):
        table.upsert(
            writes.filter(
                written_at.between(
                    timestamp_literal(start), timestamp_literal(start + step - 1)
                )
            )
        )
    table.compact()


def restore_from_log(table: KeyedTable, writes: DataFrame) -> None:
    """Restore a rollup table from its write log. Only the first call writes, so expired rows are not reinserted."""
    table.upsert(writes, IdempotencyToken("write log"))


def rebuild_rollups(store: MarketStore, trades: DataFrame) -> DataFrame:
    """Overwrite the minute table with a rollup of ``trades``, and the hour table with a rollup of those minutes.

    Downsampled days are replaced as well. Returns the hourly rollup with its ``active_minutes`` counts.
    """
    store.minutes.replace(None, to_rollup_writes(roll_up_trades(trades, MINUTE)))
    if get_downsample_cutoff(store.minutes):
        get_downsampled_table(store).replace(None, None)
    hours = roll_up_minutes_to_hours(store.minutes.read())
    store.hours.replace(None, to_rollup_writes(hours))
    return hours


def backfill_minutes(minute_table: KeyedTable, trades: DataFrame) -> DataFrame:
    """Recompute the minute rollup of ``trades`` and upsert it, leaving other stored minutes unchanged.

    Returns the merged table with each row's ``outcome``: ``replaced``, ``inserted`` or ``kept``. Raises ValueError
    for downsampled days, because their minutes can no longer be replaced individually.
    """
    recomputed = materialize(to_rollup_writes(roll_up_trades(trades, MINUTE)))
    days = minute_table.days_of(recomputed)
    cutoff = get_downsample_cutoff(minute_table)
    if days and cutoff and days[0] < cutoff.isoformat():
        raise ValueError(
            f"the minutes before {cutoff} are folded; backfill later trades only, or rebuild the table"
        )
    unchanged = minute_table.read(set(minute_table.days()) - set(days)).withColumn(
        "outcome", lit("kept")
    )

    row = struct(
        *MEASURES, col("write_id").cast("bigint").alias("write_id"), "written_at"
    )
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("replaced")
    )
    merged = materialize(
        minute_table.read(days)
        .select(*ROLLUP_KEY, row.alias("old"))
        .join(
            recomputed.select(*ROLLUP_KEY, row.alias("new")),
            list(ROLLUP_KEY),
            "full_outer",
        )
        .select(*ROLLUP_KEY, coalesce(new, old).alias("row"), outcome.alias("outcome"))
        .select(*ROLLUP_KEY, "row.*", "outcome")
    )
    minute_table.replace(days, merged)
    return to_totals(merged.unionByName(unchanged), "outcome")


def load_new_days(store_root: str, trades: DataFrame) -> list[str]:
    """Incrementally load archived ``trades`` into `LOADED_HOURS` under ``store_root``, one arrival day at a time.

    A day is pending if it has more trades than its last idempotency token records, regardless of when or in what
    order they were archived. Loading it overwrites its partial totals and recomputes the affected hours, so an
    interrupted or repeated load never double-counts. The trades are read once. Returns the loaded days as ISO dates.
    """
    hours, partials = (
        KeyedTable(trades.sparkSession, store_root, spec)
        for spec in (LOADED_HOURS, LOAD_CONTRIBUTIONS)
    )
    arrival_day = utc_date("arrived_on")
    loaded_counts = hours.receipts()
    grouped = trades.groupBy(
        floor_timestamp("received_at", DAY).alias("arrived_on"), "symbol", bucket(HOUR)
    )
    hourly_aggs = [
        *rollup_total_aggs(),
        F.count("*").alias("loads"),
        F.max(arrival_day).alias("last_load"),
    ]
    with scratch_scope():
        staged = materialize(grouped.agg(*trade_total_aggs()))
        counts = (
            staged.groupBy(arrival_day.cast("string"))
            .agg(F.sum("total_trades"))
            .collect()
        )
        pending = sorted(
            IdempotencyToken(day, count)
            for day, count in counts
            if count > loaded_counts.get(day, 0)
        )
        for token in pending:
            day_partials = staged.filter(arrival_day == token.writer)
            partials.replace([token.writer], day_partials)
            affected = partials.read().join(day_partials, list(ROLLUP_KEY), "left_semi")
            hours.upsert_distinct(
                affected.groupBy(*ROLLUP_KEY).agg(*hourly_aggs), token
            )
    return [token.writer for token in pending]
