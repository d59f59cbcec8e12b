"""Build topic records from socket frames and from archived trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from tapemill.columns import DELIVERY_ORDER
from tapemill.feed.messages import TRADE
from tapemill.functions.evaluation import prevent_filter_pushdown
from tapemill.functions.json import TIMESTAMP_OPTIONS, is_json_value, parse_object
from tapemill.functions.trades import is_finite
from tapemill.operators.blocks import assign_blocks
from tapemill.operators.scan import running_total, scan
from tapemill.sources.tables import SCHEMAS
from tapemill.sources.topic import record_columns

REPLAY_TAG = "replay"

# Output schema of `wrap_frames`, and therefore the schema of a topic directory of wrapped frames.
WRAPPED_FRAME_SCHEMA = (
    f"{SCHEMAS['topic_messages']}, tag string, channel string, feed_action string"
)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add ``decodable``, ``channel``, ``feed_action`` and ``is_greeting`` to socket frames.

    A frame is decodable if its body is exactly one JSON value. Heartbeats, for example, are plain text, not JSON.
    """
    body, header = col("body"), col("_header")
    parsed = parse_object(body, "table string, action string, info string")
    return frames.withColumn("_header", prevent_filter_pushdown(parsed)).select(
        *frames.columns,
        (header.isNotNull() | is_json_value(body)).alias("decodable"),
        header["table"].alias("channel"),
        header["action"].alias("feed_action"),
        header["info"].isNotNull().alias("is_greeting"),
    )


def wrap_frames(frames: DataFrame) -> DataFrame:
    """Return a topic record for each decodable frame, with its ``tag``, ``channel`` and ``feed_action``.

    The body is embedded in the envelope verbatim, which preserves undeclared fields and number formatting.
    """
    tag_array_json = to_json(array("tag"))
    quoted_tag = substring(tag_array_json, 2, length(tag_array_json) - 2)
    envelope = concat(lit('{"tag":'), quoted_tag, lit(',"data":'), "body", lit("}"))
    return (
        decode_frames(frames)
        .filter("decodable")
        .withColumn("envelope", envelope)
        .select(
            *record_columns("frame_id", "received_at", "envelope"),
            "tag",
            "channel",
            "feed_action",
        )
    )


def pack_trades(
    ticks: DataFrame, subscriptions: DataFrame, max_elements: int | None = None
) -> DataFrame:
    """Re-encode archived trades as topic records, with their ``symbol``, ``tag`` and ``n_elements``.

    Trades with the same symbol and arrival time form one message, in tick order, under the smallest tag subscribed
    to that symbol's trades. For topics with a record size limit, ``max_elements`` splits larger batches into as few
    messages as possible.
    """
    fields = {
        "id": col("trade_id"),
        "side": col("side"),
        "size": col("size"),
        "price": when(is_finite(col("price")), col("price")),
        "timestamp": col("event_ts"),
    }
    tick = struct("tick_id", *(value.alias(name) for name, value in fields.items()))
    trades = ticks.filter(col("symbol").isNotNull())
    chunk_key = []
    if max_elements is not None:
        row_num = running_total(lit(1))
        trades = scan(
            assign_blocks(trades, DELIVERY_ORDER),
            ["symbol", "received_at"],
            DELIVERY_ORDER,
            place=row_num,
        )
        chunk_key = [ceil(col("place") / max_elements)]
    batches = (
        trades.groupBy("received_at", "symbol", *chunk_key)
        .agg(sort_array(collect_list(tick)).alias("ticks"))
        .withColumn("n_elements", array_size("ticks"))
    )
    # Add the symbol to the elements after the aggregation to avoid shuffling a copy of it for every trade.
    symbols = array_repeat("symbol", "n_elements").alias("symbol")
    elements = arrays_zip(symbols, *(col("ticks")[name].alias(name) for name in fields))
    body = struct(
        lit(TRADE).alias("table"), lit("insert").alias("action"), elements.alias("data")
    )
    tags = (
        subscriptions.filter(col("channel") == TRADE)
        .groupBy("symbol")
        .agg(F.min("tag").alias("tag"))
    )
    return (
        batches.join(tags, "symbol", "left")
        .withColumn("tag", coalesce("tag", lit(REPLAY_TAG)))
        .withColumn("first_tick", col("ticks")[0]["tick_id"])
        .withColumn(
            "envelope", to_json(struct("tag", body.alias("data")), TIMESTAMP_OPTIONS)
        )
        .select(
            *record_columns("first_tick", "received_at", "envelope"),
            "symbol",
            "tag",
            "n_elements",
        )
    )
