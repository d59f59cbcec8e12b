"""Default parameters and input readers shared across plans."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tapemill.files.scratch import create_scratch_folder
from tapemill.market.trades import countable_trades, filter_priced_trades
from tapemill.sources.tables import read_table
from tapemill.store.write_logs import build_rollup_table

# Plans default to fixed timestamps rather than the current time, so results are reproducible.
AS_OF = datetime(2025, 3, 12, 4, 34, 56, tzinfo=timezone.utc)
CUTOFF = datetime(2025, 3, 12, tzinfo=timezone.utc)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise the path of a new scratch directory."""
    return out_dir or create_scratch_folder(spark).path


def resolve_job_dirs(
    spark: SparkSession, out_dir: str | None, job_name: str, output_name: str = "store"
) -> tuple[str, str]:
    """Return a job's output and checkpoint directories. Rerunning with the same ``out_dir`` resumes the job."""
    base_dir = resolve_output_dir(spark, out_dir)
    return f"{base_dir}/{output_name}", f"{base_dir}/progress/{job_name}"


def read_minute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current minute table from its write log."""
    return build_rollup_table(read_table(spark, data_dir, "minute_writes"))


def read_hour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current hour table from its write log."""
    return build_rollup_table(read_table(spark, data_dir, "hour_writes"))


def read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived topic messages."""
    return read_table(spark, data_dir, "topic_messages")


def read_archived_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived trades that pass `countable_trades`, including redeliveries."""
    return countable_trades(read_table(spark, data_dir, "trade_ticks"))


def read_archived_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived trades that pass `filter_priced_trades`, including redeliveries."""
    return filter_priced_trades(read_table(spark, data_dir, "trade_ticks"))
