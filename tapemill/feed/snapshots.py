"""Reconcile order books derived from the topic's incremental updates against the exchange's snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, struct, when

from tapemill.feed.messages import ORDER_BOOK, decode_messages, explode_elements
from tapemill.files.scratch import materialize
from tapemill.operators.blocks import BlockPartitioner
from tapemill.operators.scan import running_total, scan

_ARRIVAL_ORDER = ("appended_at", "msg_id", "element_no")


def audit_snapshots(records: DataFrame) -> DataFrame:
    """Compare the order book levels immediately before and after each snapshot, for each symbol in it.

    The book is never replayed sequentially. A level's state before a snapshot is derived from two aggregates: its
    latest delete and its latest size since the previous snapshot.
    """
    action = col("feed_action")
    messages = decode_messages(
        records, {"symbol": "string", "id": "bigint", "size": "int"}
    )
    book_df = messages.filter(
        (col("channel") == ORDER_BOOK)
        & action.isin("partial", "insert", "update", "delete")
    )
    elements = explode_elements(book_df).select(*_ARRIVAL_ORDER, action, "element.*")
    events = materialize(elements.dropna(subset=["symbol", "id"]))

    is_snapshot = action == "partial"
    markers = (
        events.filter(is_snapshot)
        .select("symbol", *_ARRIVAL_ORDER)
        .withColumn("element_no", lit(0))
        .distinct()
    )
    timeline = events.unionByName(markers, allowMissingColumns=True)
    partitioned = BlockPartitioner.fit(events.select(*_ARRIVAL_ORDER)).assign(
        timeline, _ARRIVAL_ORDER
    )
    numbered = scan(
        partitioned,
        ["symbol"],
        _ARRIVAL_ORDER,
        snapshots=running_total(action.isNull().cast("int")),
    )

    # Each element feeds the next snapshot's "before" state; snapshot elements also feed their own "after" state.
    is_after = col("after")
    event = struct(*_ARRIVAL_ORDER, "size")
    after_flags = when(is_snapshot, lit([False, True])).when(~is_snapshot, lit([False]))

    def aggregate_level_state(condition: Column) -> Column:
        last_delete = F.max(when(condition & (action == "delete"), event))
        last_upsert = F.max(when(condition & (action != "delete"), event))
        last_size_update = F.max(
            when(condition & (action != "delete") & col("size").isNotNull(), event)
        )
        size = when(
            last_delete.isNull() | (last_size_update > last_delete),
            last_size_update["size"],
        )
        return when(
            coalesce(last_upsert > last_delete, last_upsert.isNotNull()),
            struct(size.alias("size")),
        )

    old, new = col("old"), col("new")
    return (
        numbered.withColumn("after", explode(after_flags))
        .groupBy(
            "symbol",
            (col("snapshots") + (~is_after).cast("int")).alias("snapshot"),
            "id",
        )
        .agg(
            F.max(when(is_after, col("msg_id"))).alias("msg_id"),
            count_if(~is_snapshot).alias("changes"),
            aggregate_level_state(~is_after).alias("old"),
            aggregate_level_state(is_after).alias("new"),
        )
        .groupBy("symbol", "snapshot")
        .agg(
            F.max("msg_id").alias("msg_id"),
            F.sum("changes").alias("changes"),
            count_if(old.isNull() & new.isNotNull()).alias("missing_levels"),
            count_if(old.isNotNull() & new.isNull()).alias("stale_levels"),
            count_if(old == new).alias("matching_levels"),
            count_if(old != new).alias("resized_levels"),
        )
        .filter(col("msg_id").isNotNull())
        .select(
            "msg_id",
            "symbol",
            "changes",
            "missing_levels",
            "stale_levels",
            "matching_levels",
            "resized_levels",
        )
    )
