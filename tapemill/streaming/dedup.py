"""Deduplicated hourly totals: each trade is counted once, however often or late it is redelivered.

``dropDuplicates`` would keep whichever delivery it processes first and hold every trade ID in the state store.
Instead, counted deliveries are persisted in a ledger table. A small index maps ID ranges to the ledger's day
partitions, so a micro-batch reads only the partitions that may already contain its trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    shiftright,
    struct,
)

from tapemill.columns import DELIVERY_ORDER, MEASURES, ROLLUP_KEY, TRADE_COLUMNS
from tapemill.files.scratch import materialize
from tapemill.functions.time import DAY, HOUR, floor_timestamp
from tapemill.market.rollups import roll_up_trades
from tapemill.operators.keyed import sum_columns, keep_max_row
from tapemill.store.keyed_table import KeyedTable, TableSpec
from tapemill.streaming.runner import Batch, apply_batches

# Broadcast the trade IDs of batches up to this size, so that only matching ledger rows are shuffled.
MAX_BROADCAST_IDS = 1_000_000
# IDs that differ only in this many low-order bits belong to the same range.
RANGE_BITS = 12

DISTINCT_HOURS = TableSpec(
    "distinct_hours",
    "symbol string, bucket_ts timestamp, total_trades bigint, trades_volume double",
    ROLLUP_KEY,
    (sum_columns(*MEASURES),),
    dated_by="bucket_ts",
)

# A delivery is marked as displaced when an earlier delivery of the same trade arrives in a later batch.
LEDGER = TableSpec(
    "counted_deliveries",
    "trade_id bigint, tick_id bigint, received_at timestamp, symbol string, event_ts timestamp, size int,"
    " price double, displaced boolean, written_at timestamp",
    ("trade_id", "tick_id"),
    (keep_max_row("written_at", "displaced", "received_at", *TRADE_COLUMNS),),
    dated_by="event_ts",
)
LEDGER_INDEX = TableSpec(
    "delivery_ranges",
    "id_range bigint, event_ts timestamp, deliveries bigint",
    ("id_range", "event_ts"),
    (sum_columns("deliveries"),),
)


def maintain_distinct_hours(
    trades: DataFrame, store_root: str, progress: str, every: str | None = None
) -> DataFrame:
    """Maintain and return hourly totals of each trade's first delivery. Trades with a null ID are not deduplicated."""
    hours = KeyedTable(trades.sparkSession, store_root, DISTINCT_HOURS)
    ledger = KeyedTable(trades.sparkSession, store_root, LEDGER)
    index = KeyedTable(trades.sparkSession, store_root, LEDGER_INDEX)

    def process_batch(batch: Batch) -> None:
        batch.claim(ledger)
        by_range = batch.rows.groupBy(
            _id_range(), floor_timestamp("event_ts", DAY).alias("event_ts")
        )
        id_ranges = materialize(by_range.agg(count("*").alias("deliveries")))
        index.upsert_distinct(id_ranges, batch.receipt)
        candidate_days = ledger.days_of(
            index.read_unmerged()
            .join(id_ranges, "id_range", "left_semi")
            .unionByName(id_ranges)
        )

        candidates = _find_duplicate_candidates(
            ledger.read_unmerged(candidate_days), id_ranges, batch
        )
        ledger.upsert_distinct(
            _compute_ledger_changes(candidates, batch), batch.receipt
        )
        changes = ledger.read_unmerged(candidate_days).filter(
            col("written_at") == batch.written_at
        )
        if changes.filter("displaced").isEmpty():
            hours.upsert_distinct(roll_up_trades(changes, HOUR), batch.receipt)
        else:
            # Subtracting a very large trade would introduce floating-point error, so recompute the affected days.
            days = ledger.days_of(changes)
            hours.replace(
                days,
                roll_up_trades(ledger.read(days).filter(~col("displaced")), HOUR),
                batch.receipt,
            )

    apply_batches(
        trades.select("trade_id", *DELIVERY_ORDER, *TRADE_COLUMNS),
        process_batch,
        progress,
        every,
    )
    return hours.read()


def _compute_ledger_changes(candidates: DataFrame, batch: Batch) -> DataFrame:
    """Return the batch's deliveries that should be counted, and the previously counted deliveries they displace."""
    trade_id = col("trade_id")
    delivery = struct(*DELIVERY_ORDER, *TRADE_COLUMNS)
    rows_with_id = batch.rows.filter(trade_id.isNotNull())
    rows_without_id = batch.rows.filter(trade_id.isNull())
    new, old = col("new"), col("old")
    changes = array(
        new.withField("displaced", lit(False)), old.withField("displaced", lit(True))
    )
    return (
        rows_with_id.select(trade_id, delivery.alias("new"))
        .unionByName(
            candidates.select(trade_id, delivery.alias("old")), allowMissingColumns=True
        )
        .groupBy(trade_id)
        .agg(F.min(new).alias("new"), F.min(old).alias("old"))
        .filter(new.isNotNull() & (old.isNull() | (new < old)))
        .select(trade_id, inline(changes))
        .filter(col("tick_id").isNotNull())
        .unionByName(rows_without_id.withColumn("displaced", lit(False)))
        .withColumn("written_at", lit(batch.written_at))
    )


def _find_duplicate_candidates(
    ledger_rows: DataFrame, id_ranges: DataFrame, batch: Batch
) -> DataFrame:
    """Return the ``ledger_rows`` that match the batch's trade IDs or, for a large batch, its ``id_ranges``."""
    if batch.receipt.number == 1:
        return ledger_rows
    if batch.rows.count() <= MAX_BROADCAST_IDS:
        return ledger_rows.join(
            broadcast(batch.rows.select("trade_id")), "trade_id", "left_semi"
        )
    return ledger_rows.select("*", _id_range()).join(id_ranges, "id_range", "left_semi")


def _id_range() -> Column:
    return shiftright("trade_id", RANGE_BITS).alias("id_range")
