"""Batch and streaming readers for archived tables, using explicit schemas.

A data directory holds one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapemill.files.location import Location

_ROLLUP_WRITES = (
    "write_id bigint, symbol string, bucket_ts timestamp, total_trades int, trades_volume double,"
    " written_at timestamp"
)

SCHEMAS = {
    "socket_frames": "frame_id bigint, tag string, received_at timestamp, body string",
    "topic_messages": (
        "msg_id bigint, topic_partition bigint, topic_offset bigint, appended_at timestamp, payload binary"
    ),
    "trade_ticks": (
        "tick_id bigint, trade_id bigint, symbol string, side string, size int, price double,"
        " event_ts timestamp, received_at timestamp"
    ),
    "book_deltas": (
        "delta_id bigint, symbol string, level_id bigint, feed_action string, side string, size int,"
        " price double, event_ts timestamp"
    ),
    "minute_writes": _ROLLUP_WRITES,
    "hour_writes": _ROLLUP_WRITES,
    "quote_writes": (
        "write_id bigint, symbol string, quote_ts timestamp, buy_price float, sell_price float,"
        " written_at timestamp"
    ),
    "api_requests": "request_id bigint, requested_at timestamp, url_path string",
    "subscriptions": "tag string, channel string, symbol string",
    "watchlists": "list_name string, symbol string",
    "symbol_aliases": "old_symbol string, new_symbol string",
}

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream, starting from its first file."""
    return stream_files(spark, table_path(data_dir, table), SCHEMAS[table])


def stream_files(
    spark: SparkSession, path: str, schema: str, rationed: bool = True
) -> DataFrame:
    """Stream existing and new files at or under ``path``, as JSON Lines if `is_json_lines` and otherwise as Parquet.

    If ``rationed`` is true, a backlog is rate-limited to size-bounded micro-batches; otherwise it is one batch.
    """
    reader = spark.readStream.schema(schema).format(
        "json" if is_json_lines(path) else "parquet"
    )
    return _load_file_stream(spark, reader.option("timeZone", "UTC"), path, rationed)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of existing and new text files at ``path`` as a ``value`` column."""
    return _load_file_stream(
        spark, spark.readStream.format("text"), path, rationed=True
    )


def is_json_lines(path: str) -> bool:
    """Return whether a file path or glob such as ``inbox/*.jsonl`` has a JSON Lines extension."""
    return path.removesuffix(".gz").endswith(".jsonl")


def _load_file_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, rationed: bool
) -> DataFrame:
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    if rationed:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # By default, Spark skips files more than a week older than the latest file it has read.
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(path)
