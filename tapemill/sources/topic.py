"""Source and sink for the message topic. Its ``location`` is one of:

- ``kafka://host:port,host:port/topic``, which requires Spark's Kafka connector;
- a directory of Parquet files with the same records;
- a file or glob ending in ``.jsonl`` (read-only), such as a console consumer's payload dump.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.streaming import DataStreamWriter

from tapemill.sources.tables import SCHEMAS, is_json_lines, stream_files, stream_lines

# Records per core for each micro-batch when processing a Kafka backlog.
RECORDS_PER_CORE = 1_000_000
_OFFSET_BITS = 48


def stream_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read the topic as a stream, starting from the earliest record."""
    if is_json_lines(location):
        return _from_lines(stream_lines(spark, location))
    if not is_kafka(location):
        return stream_files(spark, location, SCHEMAS["topic_messages"])
    servers, topic = parse_kafka_location(location)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": RECORDS_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def kafka_sink(records: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that sends record payloads to Kafka with at-least-once delivery."""
    servers, topic = parse_kafka_location(location)
    values = records.select(col("payload").alias("value"))
    return (
        values.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
    )


def is_kafka(location: str) -> bool:
    """Return whether ``location`` is a Kafka URL rather than a filesystem path."""
    return location.startswith("kafka://")


def parse_kafka_location(location: str) -> tuple[str, str]:
    """Parse a ``kafka://`` location into its bootstrap servers and topic name."""
    url = urlsplit(location)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return url.netloc, topic


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records, deriving the message ID from the partition and offset."""
    partition = col("partition").cast("bigint")
    return records.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("msg_id"),
        partition.alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )


def _from_lines(lines: DataFrame) -> DataFrame:
    """Convert dumped payloads to topic records, with null offsets and the file modification time as ``appended_at``."""
    null_columns = [
        lit(None).cast("bigint").alias(name)
        for name in ("msg_id", "topic_partition", "topic_offset")
    ]
    appended_at = col("_metadata.file_modification_time").alias("appended_at")
    return lines.select(
        *null_columns, appended_at, col("value").cast("binary").alias("payload")
    )


def record_columns(id_col: str, timestamp_col: str, payload_col: str) -> list[Column]:
    """Return the record columns for a file-based topic, using the unique ``id_col`` as both message ID and offset.

    These offsets are not consecutive: gaps come from dropped frames or ticks that share a message, so offset gap
    detection cannot verify the completeness of a directory written with them.
    """
    return [
        col(id_col).alias("msg_id"),
        lit(0).cast("bigint").alias("topic_partition"),
        col(id_col).alias("topic_offset"),
        col(timestamp_col).alias("appended_at"),
        col(payload_col).cast("binary").alias("payload"),
    ]
