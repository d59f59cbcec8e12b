"""Run streaming queries that write either directly to a sink or to keyed tables.

Both modes rely on Spark's file sink, which commits every micro-batch exactly once. For keyed tables, each run stages
the parsed rows of all new input under a persisted batch number, passes them to a batch function, and then removes
them. Unlike ``foreachBatch``, this parses the input once for multiple tables and opens no callback port.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tapemill.files.journal import Journal
from tapemill.files.location import Location
from tapemill.files.parquet import build_stream_writer
from tapemill.files.scratch import scratch_scope
from tapemill.functions.time import EPOCH, utc_moment
from tapemill.store.keyed_table import KeyedTable, IdempotencyToken

_NUMBER = "staged_batch"
_MICROSECOND = timedelta(microseconds=1)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The input read by one run of a stream. After a crash it may be redelivered with the same values.

    Attributes:
        rows: the staged rows, which are cheap to re-read until the batch function returns.
        receipt: idempotency token with the stream ID and 1-based batch number. Keyed tables skip writes that reuse it.
        stream_started_at: when the stream using this progress directory staged its first batch.
        written_at: the batch's write timestamp, strictly increasing across batches even if the clock moves backward.
    """

    rows: DataFrame
    receipt: IdempotencyToken
    stream_started_at: datetime
    written_at: datetime

    def claim(self, table: KeyedTable) -> None:
        """Raise ValueError if another stream has written to ``table``, since a replay would double-count its rows."""
        if set(table.receipts()) - {self.receipt.writer}:
            raise ValueError(
                f"{table.spec.name} was filled under another progress folder; use that, or a new store"
            )


def run_stream(
    stream_writer: DataStreamWriter, progress: str, every: str | None = None
) -> None:
    """Run a stream until all available input is processed or, with a trigger interval ``every``, until it is stopped.

    The number of rows dropped by the watermark appears in Spark's progress reports and is logged on termination.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream_writer.trigger(**trigger).option("checkpointLocation", progress).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    state_operators = [
        operator
        for report in query.recentProgress
        for operator in report.stateOperators
    ]
    if num_dropped := sum(
        operator.numRowsDroppedByWatermark for operator in state_operators
    ):
        _log.warning(
            "%d partial totals came too late for their windows and were dropped: %s",
            num_dropped,
            progress,
        )


def append_stream(
    rows: DataFrame,
    path: str,
    progress: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to the Parquet directory ``path`` with exactly-once semantics, and return its contents."""
    spark = rows.sparkSession
    # With a new checkpoint, the sink would treat the first batches as already committed and silently skip them.
    if not Location(spark, progress).exists() and Location(spark, path).names():
        raise ValueError(
            f"{path} was filled under another progress folder; use that, or a new destination"
        )
    run_stream(build_stream_writer(rows, path, partition_by), progress, every)
    return spark.read.schema(rows.schema).parquet(path)


def apply_batches(
    rows: DataFrame,
    process_batch: Callable[[Batch], None],
    progress: str,
    every: str | None = None,
) -> None:
    """Pass a stream's new rows to ``process_batch`` once, or repeatedly with a delay of ``every`` until interrupted."""
    delay_seconds = None if every is None else pd.Timedelta(every).total_seconds()
    staging = _StagingArea(rows.sparkSession, progress)
    staging.apply_pending(rows, process_batch)
    while True:
        staging.stage(rows)
        staging.apply_pending(rows, process_batch)
        if delay_seconds is None:
            return
        time.sleep(delay_seconds)


def find_stale_progress_files(spark: SparkSession, progress: str) -> list[str]:
    """Return stale paths left under ``progress`` by earlier `apply_batches` runs. They can be deleted at any time."""
    return _StagingArea(spark, progress).unused_paths()


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run writes to different tables concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


@dataclass(frozen=True)
class _StreamPosition:
    """A stream's ID, its staged and applied batch counts, and the write times of its first and last batches."""

    writer: str = field(default_factory=lambda: f"stream {uuid.uuid4().hex}")
    staged: int = 0
    applied: int = 0
    first: int = 0
    last: int = 0


class _StagingArea:
    """Manages one stream's staged batches and the journal that tracks its position."""

    def __init__(self, spark: SparkSession, progress: str):
        self._progress = Location(spark, progress)
        self._folder = self._progress / "staged"
        self._journal = Journal(self._progress / "position")
        self._position = _StreamPosition(**self._journal.latest() or {})
        if (self._progress / "applied").exists():
            raise ValueError(
                f"{progress} has an older layout; replay the input under a new progress folder"
            )

    def stage(self, rows: DataFrame) -> None:
        """Stage all new input. A failed run resumes under the same batch number, so no rows are lost."""
        number = self._position.staged + 1
        self._part(number).reserve()
        stream_writer = build_stream_writer(
            rows.withColumn(_NUMBER, lit(number)), self._folder.path, [_NUMBER]
        )
        run_stream(stream_writer, f"{self._progress.path}/stream")
        if self._part(number).exists():
            write_micros = max(
                (utc_moment() - EPOCH) // _MICROSECOND, self._position.last + 1
            )
            self._advance(
                staged=number,
                first=self._position.first or write_micros,
                last=write_micros,
            )

    def apply_pending(
        self, rows: DataFrame, process_batch: Callable[[Batch], None]
    ) -> None:
        """Apply the pending staged batch, if any, and release its files."""
        position = self._position
        number = self._position.staged
        if position.applied == number:
            return
        # The reader uses the sink's commit log, so it ignores files left by failed tasks.
        staged_df = (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(self._folder.path)
            .where(col(_NUMBER) == number)
        )
        timestamps = (
            EPOCH + micros * _MICROSECOND for micros in (position.first, position.last)
        )
        with scratch_scope():
            process_batch(
                Batch(
                    staged_df.drop(_NUMBER),
                    IdempotencyToken(position.writer, number),
                    *timestamps,
                )
            )
        self._advance(applied=number)
        self._part(number).release()
        _log.info("applied batch %d of %s", number, self._progress.path)

    def unused_paths(self) -> list[str]:
        prefix = f"{_NUMBER}="
        batch_numbers = [
            int(name.removeprefix(prefix))
            for name in self._folder.names()
            if name.startswith(prefix)
        ]
        applied_paths = [
            self._part(number).path
            for number in batch_numbers
            if number <= self._position.applied
        ]
        return applied_paths + self._journal.unused_paths()

    def _advance(self, **changes: int) -> None:
        self._position = replace(self._position, **changes)
        self._journal.supersede(asdict(self._position))

    def _part(self, number: int) -> Location:
        return self._folder / f"{_NUMBER}={number}"
