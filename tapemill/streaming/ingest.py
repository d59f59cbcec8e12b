"""Ingestion jobs that publish the feed to the topic and load the topic into append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tapemill.feed.envelopes import wrap_frames
from tapemill.feed.messages import CHANNELS, decode_messages, flatten_trades
from tapemill.functions.time import utc_date
from tapemill.sources.topic import is_kafka, kafka_sink
from tapemill.streaming.runner import append_stream, run_stream


def publish_frames(
    frames: DataFrame, topic: str, progress: str, every: str | None = None
) -> None:
    """Publish each decodable socket frame to ``topic``, wrapped in an envelope with its connection tag."""
    records = wrap_frames(frames)
    if is_kafka(topic):
        run_stream(kafka_sink(records, topic), progress, every)
    else:
        append_stream(records, topic, progress, every)


def archive_topic(
    records: DataFrame, archive_path: str, progress: str, every: str | None = None
) -> DataFrame:
    """Archive raw records, partitioned by date and channel. Records without a known channel go to ``other``."""
    channel = when(col("channel").isin(*CHANNELS), col("channel")).otherwise("other")
    archive_rows = decode_messages(records, {"symbol": "string"}).select(
        *records.columns,
        utc_date("appended_at").alias("archive_date"),
        channel.alias("channel"),
    )
    return append_stream(
        archive_rows,
        archive_path,
        progress,
        every,
        partition_by=["archive_date", "channel"],
    )


def land_trades(
    records: DataFrame, table_path: str, progress: str, every: str | None = None
) -> DataFrame:
    """Append the topic's trades as typed rows partitioned by ``trade_date``, so downstream jobs skip JSON parsing."""
    trades = flatten_trades(records).withColumn("trade_date", utc_date("event_ts"))
    return append_stream(
        trades, table_path, progress, every, partition_by=["trade_date"]
    )
