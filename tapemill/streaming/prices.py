"""Incrementally maintain quotes, latest prices and the order book.

Each table's merge rule is order-independent and idempotent, so batches are upserted without reading existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tapemill.columns import QUOTE_KEY, QUOTE_PRICES
from tapemill.feed.messages import extract_valid_trades
from tapemill.market.book import (
    LEVEL_KEY,
    NEWEST_FIELDS,
    STATE_FIELDS,
    to_level_states,
    get_live_levels,
)
from tapemill.market.quotes import to_one_sided_quotes
from tapemill.operators.keyed import keep_max_row
from tapemill.store.keyed_table import KeyedTable, TableSpec
from tapemill.store.market_store import QUOTES, to_quote_writes
from tapemill.streaming.runner import Batch, apply_batches

LATEST_PRICES = TableSpec(
    "latest_prices",
    "symbol string, buy_price double, buy_ts timestamp, sell_price double, sell_ts timestamp",
    ("symbol",),
    (keep_max_row("buy_ts", "buy_price"), keep_max_row("sell_ts", "sell_price")),
)

# Deleted levels are kept as tombstones, so that an older, out-of-order change cannot restore them.
BOOK_LEVELS = TableSpec(
    "book_levels",
    "symbol string, level_id bigint, "
    + ", ".join(
        f"{name} struct<event_ts timestamp, delta_id bigint, value {data_type}>"
        for name, data_type in STATE_FIELDS.items()
    ),
    LEVEL_KEY,
    (NEWEST_FIELDS,),
)


def maintain_quotes(
    records: DataFrame, store_root: str, progress: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the store's quote table, with the highest buy and sell price per symbol and timestamp."""
    table = KeyedTable(records.sparkSession, store_root, QUOTES)
    quotes_df = to_one_sided_quotes(extract_valid_trades(records))
    apply_batches(
        quotes_df,
        lambda batch: upsert_quotes(table, batch.rows, batch),
        progress,
        every,
    )
    return table.read().select(*QUOTE_KEY, *QUOTE_PRICES)


def upsert_quotes(table: KeyedTable, quotes: DataFrame, batch: Batch) -> None:
    """Upsert a batch's quotes. A stream's batches share one write time, so merging them keeps the highest price."""
    table.upsert(to_quote_writes(quotes, batch.stream_started_at), batch.receipt)


def maintain_latest_prices(
    records: DataFrame, store_root: str, progress: str, every: str | None = None
) -> DataFrame:
    """Maintain and return a table with the price and timestamp of each symbol's latest buy and sell."""
    table = KeyedTable(records.sparkSession, store_root, LATEST_PRICES)
    timestamp_cols = {
        f"{side}_ts": when(col(f"{side}_price").isNotNull(), col("quote_ts"))
        for side in ("buy", "sell")
    }

    def process_batch(batch: Batch) -> None:
        table.upsert(batch.rows.withColumns(timestamp_cols), batch.receipt)

    apply_batches(
        to_one_sided_quotes(extract_valid_trades(records)),
        process_batch,
        progress,
        every,
    )
    return table.read()


def maintain_book(
    deltas: DataFrame, store_root: str, progress: str, every: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored order book, and return its live levels."""
    table = KeyedTable(deltas.sparkSession, store_root, BOOK_LEVELS)

    def process_batch(batch: Batch) -> None:
        table.upsert(to_level_states(batch.rows), batch.receipt)

    apply_batches(deltas, process_batch, progress, every)
    return get_live_levels(table.read())
