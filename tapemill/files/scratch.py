"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapemill.files.location import TemporaryFolder
from tapemill.files.parquet import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to the system temp directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared directory, deleted when the enclosing `scratch_scope` ends or otherwise on application exit."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    scope = _scope.get()
    return folder if scope is None else scope.enter_context(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. Required for long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back, truncating its lineage.

    Unlike a cache, the written table survives executor loss and gives the optimizer accurate size statistics,
    so Spark broadcasts it only if it really is small.
    """
    return write_table(df, f"{create_scratch_folder(df.sparkSession).path}/rows")
