"""Tests for topic message serialization round trips and invalid message handling."""

from __future__ import annotations

import json
import math

import pytest

from tapemill.feed import messages
from tapemill.feed.envelopes import pack_trades
from tapemill.plans import streams
from tapemill.sources.tables import SCHEMAS, read_table
from tapemill.sources.topic import from_kafka, parse_kafka_location
from tests.support import (
    UNDECODABLE,
    assert_rows,
    at,
    parse_strict_json,
    create_df,
    make_topic_record,
    collect_sorted_rows,
    fetch_sql_rows,
    make_tick,
)


def test_envelopes_round_trip_all_decodable_frames(spark, data):
    frames = fetch_sql_rows(
        data, "SELECT frame_id, tag, body FROM socket_frames ORDER BY frame_id"
    )
    expected = []
    for frame_id, tag, text in frames:
        if (body := parse_strict_json(text)) is not UNDECODABLE:
            header = body if isinstance(body, dict) else {}
            expected.append(
                (
                    frame_id,
                    tag,
                    header.get("table"),
                    header.get("action"),
                    {"tag": tag, "data": body},
                )
            )
    assert [
        (*row, json.loads(envelope))
        for *row, envelope in collect_sorted_rows(streams.feed_ingest(spark, data))
    ] == expected


def test_pack_trades_splits_only_oversized_batches_with_sparse_ids(spark):
    ticks_df = create_df(
        spark, "trade_ticks", [make_tick(i * 10**9, at(i > 2)) for i in range(10)]
    )
    packed_df = pack_trades(
        ticks_df, create_df(spark, "subscriptions", []), max_elements=3
    )
    assert_rows(
        packed_df.select("appended_at", "n_elements"),
        [(at(), 3), (at(1), 3), (at(1), 3), (at(1), 1)],
    )


def test_message_with_multiple_invalid_elements_is_quarantined_once(spark):
    # The invalid elements are synthetic test data.
    valid = ("A", at(), 1.0)
    missing_symbol = (None, at(), 1.0)
    records = [
        make_topic_record(1, valid),
        make_topic_record(2, missing_symbol, valid, ("A", at(), "1.0")),
    ]
    (row,) = messages.find_invalid_messages(
        create_df(spark, "topic_messages", records)
    ).collect()
    assert (row.msg_id, row.faults, row.payload) == (
        2,
        [(1, "no_symbol"), (3, "bad_price")],
        records[1][-1],
    )


def test_book_inserts_count_as_trades_without_channel_filter(spark):
    rows = [
        make_topic_record(i, ("A", at(), 1.0), channel=channel)
        for i, channel in enumerate(messages.CHANNELS)
    ]
    records_df = create_df(spark, "topic_messages", rows)
    assert_rows(
        messages.extract_valid_trades(records_df).select("channel"),
        [("trade",), ("orderBookL2_25",), ("liquidation",)],
    )
    assert_rows(
        messages.extract_valid_trades(records_df, [messages.TRADE]).select("channel"),
        [("trade",)],
    )


def test_from_kafka_returns_records_with_unique_ids(spark):
    rows = [(partition, 7, at(), b"{}") for partition in (0, 1)]
    records_df = from_kafka(
        create_df(
            spark,
            "partition int, offset bigint, timestamp timestamp, value binary",
            rows,
        )
    )
    assert records_df.dtypes == create_df(spark, "topic_messages", []).dtypes
    assert_rows(records_df, [(7, 0, 7, at(), b"{}"), (2**48 + 7, 1, 7, at(), b"{}")])


def test_parse_kafka_location_returns_servers_and_topic():
    # The hostnames are placeholders.
    assert parse_kafka_location("kafka://one:9092,two:9092/feed") == (
        "one:9092,two:9092",
        "feed",
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        parse_kafka_location("kafka://one:9092")
