"""Join buy and sell trades on symbol and timestamp across batches, using a watermark to bound lateness.

A stream-stream join would buffer every micro-batch row in its state store, which does not scale to a backlog, and send
a hot key to a single task. Instead, each batch runs a regular join, and the only state is a stored table of the trades
that are newer than the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from tapemill.columns import QUOTE_KEY
from tapemill.functions.time import MINUTE, timestamp_literal
from tapemill.market.quotes import to_one_sided_quotes
from tapemill.operators.skew import tiled_outer_join
from tapemill.store.keyed_table import KeyedTable, TableSpec
from tapemill.streaming.runner import Batch, apply_batches

PAIRS = TableSpec(
    "trade_pairs",
    "symbol string, quote_ts timestamp, buy_tick_id bigint, buy_price double, sell_tick_id bigint, sell_price double",
    (*QUOTE_KEY, "buy_tick_id", "sell_tick_id"),
    dated_by="quote_ts",
)
PENDING_TRADES = TableSpec(
    "waiting_trades",
    "symbol string, quote_ts timestamp, buy_price double, sell_price double, tick_id bigint",
    (*QUOTE_KEY, "tick_id"),
)
LATE_TRADES = TableSpec(
    "late_trades", PENDING_TRADES.schema, PENDING_TRADES.key, dated_by="quote_ts"
)


def maintain_pairs(
    trades: DataFrame,
    store_root: str,
    progress: str,
    every: str | None = None,
    *,
    lateness: int = MINUTE,
) -> DataFrame:
    """Append each pair as soon as both of its trades have arrived, and return the full pairs table.

    A timestamp closes once a trade at least ``lateness`` microseconds newer arrives. Its trades are then evicted from
    state, unmatched ones are appended with a null opposite side, and any later arrivals go to the `LATE_TRADES` table.
    """
    pairs_table = KeyedTable(trades.sparkSession, store_root, PAIRS)
    pending_table = KeyedTable(trades.sparkSession, store_root, PENDING_TRADES)
    late_table = KeyedTable(trades.sparkSession, store_root, LATE_TRADES)

    def process_batch(batch: Batch) -> None:
        batch.claim(pending_table)
        pending_df = pending_table.read()
        is_late = _is_closed(pending_df, lateness)
        late_table.upsert_distinct(batch.rows.filter(is_late), batch.receipt)
        on_time_df = batch.rows.filter(~is_late)
        combined_df = pending_df.withColumn("is_new", lit(False)).unionByName(
            on_time_df.withColumn("is_new", lit(True))
        )
        is_closed = _is_closed(combined_df, lateness)
        pairs_table.upsert_distinct(
            _get_rows_to_emit(combined_df, is_closed), batch.receipt
        )
        # Commit the state last, so that a retry after an earlier failure recomputes the same rows.
        pending_table.replace(None, combined_df.filter(~is_closed), batch.receipt)
        pending_table.purge()

    apply_batches(
        to_one_sided_quotes(trades, "tick_id"), process_batch, progress, every
    )
    return pairs_table.read()


def _is_closed(trades: DataFrame, lateness: int) -> Column:
    """Return a predicate for rows at or before the watermark: the latest timestamp in ``trades`` minus ``lateness``."""
    max_ts_micros = trades.agg(unix_micros(F.max("quote_ts"))).first()[0]
    return (
        lit(False)
        if max_ts_micros is None
        else col("quote_ts") <= timestamp_literal(max_ts_micros - lateness)
    )


def _get_rows_to_emit(trades: DataFrame, is_closed: Column) -> DataFrame:
    """Return the pairs that include a new trade, plus the unmatched trades whose timestamp has closed."""

    def select_side(side: str) -> DataFrame:
        prefixed_cols = [
            col(column).alias(f"{side}_{column}") for column in ("tick_id", "is_new")
        ]
        return trades.filter(col(f"{side}_price").isNotNull()).select(
            *QUOTE_KEY, "tick_id", f"{side}_price", *prefixed_cols
        )

    is_pair = col("buy_tick_id").isNotNull() & col("sell_tick_id").isNotNull()
    should_emit = when(is_pair, col("buy_is_new") | col("sell_is_new")).otherwise(
        is_closed
    )
    return tiled_outer_join(
        select_side("buy"), select_side("sell"), QUOTE_KEY, "tick_id"
    ).filter(should_emit)
