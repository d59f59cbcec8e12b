"""SparkSession setup for the CLI and tests.

The library itself works on any session: no result depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default INT96 timestamps have no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` cluster, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("tapemill").config(map=_SPARK_CONF)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        # Local tables are small, and Spark would otherwise read a few megabytes of JSON as a single partition.
        builder = builder.config("spark.sql.files.openCostInBytes", "256k")
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
