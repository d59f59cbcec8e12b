"""Maintain the history of each symbol's state, lot size and mark price from the topic's instrument channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, schema_of_variant, struct, when

from tapemill.feed.messages import INSTRUMENT, decode_messages, explode_elements
from tapemill.files.scratch import materialize
from tapemill.functions.json import parse_iso_timestamp
from tapemill.functions.time import DAY, EPOCH, timestamp_literal
from tapemill.operators.blocks import assign_blocks
from tapemill.operators.keyed import greatest, keep_max_row
from tapemill.operators.scan import lead_value, latest, scan
from tapemill.store.keyed_table import KeyedTable, TableSpec
from tapemill.streaming.runner import Batch, apply_batches

_KEY = ("symbol", "valid_from")
_FIELDS = {"state": "string", "lot_size": "bigint", "mark_price": "double"}
_JSON_FIELDS = {
    "symbol": "string",
    "timestamp": "string",
    "state": "variant",
    "lotSize": "bigint",
    "markPrice": "double",
}
_ARRIVAL_SCHEMA = "appended_at timestamp, msg_id bigint, element_no int"

# Field updates per symbol and timestamp. Each value includes its topic position, so merges keep the last one received.
CHANGES = TableSpec(
    "instrument_changes",
    "symbol string, valid_from timestamp, "
    + ", ".join(
        f"{name} struct<{_ARRIVAL_SCHEMA}, value {data_type}>"
        for name, data_type in _FIELDS.items()
    ),
    _KEY,
    (greatest(*_FIELDS),),
    dated_by="valid_from",
)
HISTORY = TableSpec(
    "instrument_history",
    "symbol string, valid_from timestamp, valid_to timestamp, state string, lot_size bigint, mark_price double,"
    " revised_at timestamp",
    _KEY,
    (keep_max_row("revised_at", "valid_to", *_FIELDS),),
    dated_by="valid_from",
)


def maintain_instruments(
    records: DataFrame, store_root: str, progress: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the SCD Type 2 instrument history, with one row per symbol and change timestamp."""
    changes_table, history_table = (
        KeyedTable(records.sparkSession, store_root, spec)
        for spec in (CHANGES, HISTORY)
    )

    def process_batch(batch: Batch) -> None:
        changes_table.upsert(batch.rows, batch.receipt)
        if days := changes_table.days_of(batch.rows):
            updates_df = _compute_history_updates(
                changes_table, history_table, batch.rows, date.fromisoformat(days[0])
            )
            history_table.upsert_distinct(
                updates_df.withColumn("revised_at", lit(batch.written_at)),
                batch.receipt,
            )

    apply_batches(_parse_changes(records), process_batch, progress, every)
    return history_table.read().drop("revised_at")


def _parse_changes(records: DataFrame) -> DataFrame:
    is_instrument_change = (col("channel") == INSTRUMENT) & col("feed_action").isin(
        "partial", "insert", "update"
    )
    element = col("element")
    # Check the variant's type: parsing state directly as a string would also accept non-string JSON values.
    state = when(
        schema_of_variant(element["state"]) == "STRING", element["state"].cast("string")
    )
    change_cols = [
        when(
            value.isNotNull(),
            struct("appended_at", "msg_id", "element_no", value.alias("value")),
        ).alias(name)
        for name, value in zip(
            _FIELDS, (state, element["lotSize"], element["markPrice"])
        )
    ]
    elements_df = explode_elements(
        decode_messages(records, _JSON_FIELDS).filter(is_instrument_change)
    )
    valid_from = parse_iso_timestamp(element["timestamp"]).alias("valid_from")
    return elements_df.select("element.symbol", valid_from, *change_cols).dropna(
        subset=list(_KEY)
    )


def _compute_history_updates(
    changes_table: KeyedTable,
    history_table: KeyedTable,
    batch_df: DataFrame,
    first_day: date,
) -> DataFrame:
    """Recompute the history of the batch's symbols from ``first_day`` onward and return the new or changed rows."""
    start_ts = timestamp_literal((first_day - EPOCH.date()).days * DAY)
    stored_df = history_table.read_unmerged().filter(
        col("valid_to").isNull() | (col("valid_to") >= start_ts)
    )
    stored_df = stored_df.join(batch_df, "symbol", "left_semi")
    # The row in effect at start_ts reflects all earlier changes. The unmerged read may also return stale versions of it.
    prior_by_symbol = stored_df.filter(col("valid_from") < start_ts).groupBy("symbol")
    changes_df = changes_table.read(changes_table.days(first_day)).join(
        batch_df, "symbol", "left_semi"
    )
    timeline_df = materialize(
        prior_by_symbol.agg(*keep_max_row("valid_from", "revised_at", *_FIELDS)())
        .drop("revised_at")
        .unionByName(
            changes_df.withColumns({name: col(name)["value"] for name in _FIELDS})
        )
    )
    forward_fills = {
        f"last_{name}": latest([name], col(name).isNotNull()) for name in _FIELDS
    }
    blocked_df = assign_blocks(timeline_df, ["valid_from"])
    filled_df = scan(
        blocked_df,
        ["symbol"],
        ["valid_from"],
        valid_to=lead_value(col("valid_from")),
        **forward_fills,
    )
    recomputed_df = filled_df.select(
        *_KEY, "valid_to", *(f"last_{name}.{name}" for name in _FIELDS)
    )
    return recomputed_df.exceptAll(
        history_table.read(history_table.days(first_day)).drop("revised_at")
    )
