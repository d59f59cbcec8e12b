"""Replay an archived table into a streaming job in stages, with the job stopping between stages.

Each function yields one stream per stage. The job processes them sequentially with one checkpoint directory, so all
stages can be resubmitted after a crash without rereading processed files. Rows are not modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapemill.files.journal import Journal
from tapemill.files.location import Location
from tapemill.files.parquet import get_write_options
from tapemill.functions.time import DAY, period_index
from tapemill.sources.tables import SCHEMAS, read_table, stream_files, table_path

ARRIVAL_TIME_COLUMNS = {
    "socket_frames": "received_at",
    "topic_messages": "appended_at",
    "trade_ticks": "received_at",
}


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    interval_us: int = DAY,
    columns: Sequence[str] = ("*",),
) -> Iterator[DataFrame]:
    """Replay the table in arrival order, with one stage per non-empty interval of ``interval_us`` microseconds.

    Archive files are unordered, so a job with a watermark would treat most of their rows as late. The first call
    therefore copies the required ``columns`` to ``staging_dir``, partitioned by stage (the ``leg`` column). The
    stages, and hence which rows count as late, depend only on the data and ``interval_us``.
    """
    stage_index = period_index(ARRIVAL_TIME_COLUMNS[table], interval_us).alias("leg")
    copy_dir = _copy_if_absent(
        read_table(spark, data_dir, table).select(*columns, stage_index),
        staging_dir,
        "leg",
    )
    stages = sorted(
        int(name.removeprefix("leg=")) for name in _list_data_files(copy_dir)
    )
    for stage in stages or [0]:
        # Files within a stage are unordered, so the watermark must not advance until all of them are read.
        yield stream_files(
            spark,
            f"{copy_dir.path}/leg={stage}/*.parquet",
            SCHEMAS[table],
            rationed=False,
        ).select(*columns)


def replay_in_two_stages(
    spark: SparkSession, data_dir: str, table: str, staging_dir: str
) -> Iterator[DataFrame]:
    """Stream the table's first file, then the whole table. A single-file table is first split under ``staging_dir``."""
    source = Location(spark, table_path(data_dir, table))
    if len(_list_data_files(source)) < 2:
        df = read_table(spark, data_dir, table)
        source = _copy_if_absent(
            df.repartition(max(2, spark.sparkContext.defaultParallelism)), staging_dir
        )
    for first_file in _list_data_files(source)[:1]:
        # Use a glob pattern so that a resumed batch can still read sibling files.
        yield stream_files(spark, f"{source.path}/{{{first_file}}}", SCHEMAS[table])
    yield stream_files(spark, source.path, SCHEMAS[table])


def _copy_if_absent(df: DataFrame, staging_dir: str, *partition_by: str) -> Location:
    """Copy ``df`` under ``staging_dir`` unless a committed copy already exists, and return the copy's location."""
    root = Location(df.sparkSession, staging_dir)
    commit_log = Journal(root / "finished")
    if commit_log.latest() is None:
        name = uuid.uuid4().hex
        df.write.options(**get_write_options(df)).partitionBy(*partition_by).parquet(
            f"{root.path}/{name}"
        )
        commit_log.publish(1, {"copy": name})
    return root / commit_log.latest()["copy"]


def _list_data_files(directory: Location) -> list[str]:
    return [name for name in directory.names() if not name.startswith(("_", "."))]
