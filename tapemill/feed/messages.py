"""Decode topic records using the declared message schema.

A payload is ``{"tag": connection, "data": {"table": channel, "action": action, "data": [elements]}}``. All
functions are stateless, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from tapemill.functions.evaluation import prevent_filter_pushdown, with_value
from tapemill.functions.json import (
    is_json_object,
    parse_iso_timestamp,
    parse_lenient,
    parse_object,
)

# The feed's channel names.
TRADE = "trade"
ORDER_BOOK = "orderBookL2_25"
LIQUIDATION = "liquidation"
INSTRUMENT = "instrument"
CHANNELS = (TRADE, ORDER_BOOK, LIQUIDATION, INSTRUMENT)

# Declared element schema. The timestamp stays a string until `parse_iso_timestamp` validates it.
ELEMENT_FIELDS = {
    "symbol": "string",
    "id": "bigint",
    "side": "string",
    "size": "int",
    "price": "double",
    "timestamp": "string",
}


def decode_messages(
    records: DataFrame, fields: Mapping[str, str] | None = ELEMENT_FIELDS
) -> DataFrame:
    """Add ``well_formed``, ``tag``, ``channel``, ``feed_action`` and ``elements`` to topic records.

    Elements are structs of ``fields`` or, if that is ``None``, maps from field name to variant. Missing or mistyped
    fields and non-object elements become null without affecting other fields or elements. If a payload is not
    exactly one UTF-8 JSON object, all of its decoded fields are null.
    """
    decoded = prevent_filter_pushdown(
        _parse_message(try_validate_utf8(col("payload").cast("string")), fields)
    )
    message = col("_message")
    return records.withColumn("_message", decoded).select(
        *records.columns,
        message.isNotNull().alias("well_formed"),
        message["tag"].alias("tag"),
        message["data"]["table"].alias("channel"),
        message["data"]["action"].alias("feed_action"),
        message["data"]["data"].alias("elements"),
    )


def _parse_message(text: Column, fields: Mapping[str, str] | None) -> Column:
    """Parse a message, in a single pass in nearly all cases.

    A non-object element makes Spark discard the whole array, so the fallback parses each element separately.
    """
    element_type = "map<string, variant>"
    if fields is not None:
        element_type = "struct<{}>".format(
            ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
        )

    def build_schema(item_type: str) -> str:
        return f"tag string, data struct<table string, action string, data array<{item_type}>>"

    def has_array(message: Column) -> Column:
        return message["data"]["data"].isNotNull()

    def parse_elements(message: Column) -> Column:
        elements = transform(
            message["data"]["data"], lambda item: parse_lenient(item, element_type)
        )
        return message.withField("data.data", elements)

    fallback = with_value(parse_lenient(text, build_schema("string")), parse_elements)
    return coalesce(
        parse_object(text, build_schema(element_type), has_array),
        when(is_json_object(text), fallback),
    )


def explode_elements(messages: DataFrame) -> DataFrame:
    """Explode decoded messages into one row per ``element``, with its 1-based position as ``element_no``."""
    return (
        messages.select("*", posexplode("elements").alias("element_no", "element"))
        .withColumn("element_no", col("element_no") + 1)
        .drop("elements")
    )


def extract_inserted_elements(
    records: DataFrame,
    channels: Sequence[str] | None = None,
    fields: Mapping[str, str] = ELEMENT_FIELDS,
) -> DataFrame:
    """Return the elements of insert messages on ``channels`` (default: all except the instrument channel)."""
    candidates = records.filter(_payload_may_contain(["insert"]))
    channel_filter = col("channel") != INSTRUMENT
    if channels is not None:
        candidates = candidates.filter(_payload_may_contain(channels))
        channel_filter = col("channel").isin(*channels)
    inserts = decode_messages(candidates, fields).filter(
        channel_filter & (col("feed_action") == "insert")
    )
    return explode_elements(inserts)


def _payload_may_contain(keywords: Sequence[str]) -> Column:
    """Build a prefilter to skip parsing payloads that cannot contain any of ``keywords``, literally or escaped."""
    text = col("payload").cast("string")
    return reduce(or_, [text.contains(keyword) for keyword in (*keywords, "\\")])


def flatten_trades(
    records: DataFrame, channels: Sequence[str] | None = None
) -> DataFrame:
    """Return one typed row per inserted element with a size and a price. Symbol and timestamp may still be null.

    Order-book and liquidation inserts count as trades too; pass ``channels=[TRADE]`` for real trades only.
    """
    element = col("element")
    return (
        extract_inserted_elements(records, channels)
        .filter(element["size"].isNotNull() & element["price"].isNotNull())
        .select(
            "msg_id",
            "element_no",
            "channel",
            *(
                element[name].alias(name)
                for name in ("symbol", "id", "side", "size", "price")
            ),
            prevent_filter_pushdown(parse_iso_timestamp(element["timestamp"])).alias(
                "event_ts"
            ),
        )
    )


def has_symbol_and_timestamp() -> Column:
    """Check that a flattened trade has the symbol and timestamp required by every keyed table."""
    return col("symbol").isNotNull() & col("event_ts").isNotNull()


def extract_valid_trades(
    records: DataFrame, channels: Sequence[str] | None = None
) -> DataFrame:
    """Return the trades that have a symbol and a timestamp. These feed the rollup and quote tables."""
    return flatten_trades(records, channels).filter(has_symbol_and_timestamp())


def summarize_messages(records: DataFrame) -> DataFrame:
    """Return each record's connection tag, channel, action, element count and distinct symbols."""
    symbols = array_join(sort_array(array_distinct("elements.symbol")), ",")
    n_elements = array_size("elements")
    return decode_messages(records, {"symbol": "string"}).select(
        "msg_id",
        "tag",
        "channel",
        "feed_action",
        n_elements.alias("n_elements"),
        symbols.alias("symbols"),
    )


def find_invalid_messages(records: DataFrame) -> DataFrame:
    """Return the messages that `extract_valid_trades` fully or partly rejects, with their payload and ``faults``.

    Each fault has an ``element_no`` (0 for a message-level fault) and the first matching ``reason``. There is one
    row per message regardless of how many elements are invalid, so the payload is not duplicated.
    """
    channel = col("channel")
    action = col("feed_action")
    message_reason = (
        when(~col("well_formed"), "malformed")
        .when(channel.isNull() | action.isNull(), "no_header")
        .when(channel == INSTRUMENT, "instrument")
        .when(action != "insert", "not_insert")
        .when(coalesce(array_size("elements"), lit(0)) == 0, "empty")
    )

    def build_fault(element_no: Column, reason: Column) -> Column:
        return struct(element_no.alias("element_no"), reason.alias("reason"))

    def validate_element(element: Column, index: Column) -> Column:
        reason = (
            when(element["size"].isNull(), "bad_size")
            .when(element["price"].isNull(), "bad_price")
            .when(element["symbol"].isNull(), "no_symbol")
            .when(parse_iso_timestamp(element["timestamp"]).isNull(), "bad_time")
        )
        return build_fault(index + 1, reason)

    element_faults = F.filter(
        transform("elements", validate_element),
        lambda fault: fault["reason"].isNotNull(),
    )
    faults = when(message_reason.isNull(), element_faults).otherwise(
        array(build_fault(lit(0), message_reason))
    )
    validated = decode_messages(records).select(
        "msg_id", prevent_filter_pushdown(faults).alias("faults"), "payload"
    )
    return validated.filter(array_size("faults") > 0)


def extract_subscribed_elements(
    records: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return non-null elements their connection subscribes to. A null subscription symbol matches all symbols."""
    elements = (
        explode_elements(decode_messages(records, {"symbol": "string"}))
        .filter(col("element").isNotNull())
        .select("msg_id", "element_no", "tag", "channel", "element.symbol")
        .alias("fed")
    )
    join_condition = (
        (col("fed.tag") == col("asked.tag"))
        & (col("fed.channel") == col("asked.channel"))
        & (col("asked.symbol").isNull() | (col("fed.symbol") == col("asked.symbol")))
    )
    return elements.join(subscriptions.alias("asked"), join_condition, "left_semi")
