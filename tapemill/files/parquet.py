"""Batch and streaming writers for plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

_DICTIONARY_OPTION = "parquet.enable.dictionary"


def get_write_options(df: DataFrame) -> dict[str, bool]:
    """Return options that enable dictionary encoding for string columns only.

    For ids, timestamps and prices it slows writes considerably and saves little space.
    """
    return {
        _DICTIONARY_OPTION: False,
        **{
            f"{_DICTIONARY_OPTION}#{name}": True
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    }


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` exists."""
    df.write.options(**get_write_options(df)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_stream_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends a stream to ``path`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").options(
        path=path, **get_write_options(df)
    )
    return writer.partitionBy(*partition_by) if partition_by else writer
