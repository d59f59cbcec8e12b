"""Data quality checks for the rollup tables and their write logs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, row_number, struct, when

from tapemill.columns import MEASURES, ROLLUP_KEY, WRITE_ORDER
from tapemill.files.scratch import materialize
from tapemill.functions.time import HOUR, floor_timestamp
from tapemill.operators.blocks import assign_blocks
from tapemill.operators.scan import (
    lead_value,
    lag_value,
    running_total,
    scan,
    scan_whole,
)
from tapemill.operators.skew import find_hot_keys

MAX_WRITES_PER_WINDOW = 20_000


def preview_rollups(tables: Mapping[str, DataFrame], num_rows: int = 15) -> DataFrame:
    """Return the first ``num_rows`` rows of each rollup table in key order, with the table name as ``grain``."""
    previews = [
        table.orderBy(*ROLLUP_KEY)
        .limit(num_rows)
        .select(lit(grain).alias("grain"), *ROLLUP_KEY, *MEASURES)
        for grain, table in tables.items()
    ]
    row_no = row_number().over(Window.partitionBy("grain").orderBy(*ROLLUP_KEY))
    return reduce(DataFrame.union, previews).select(
        "grain", row_no.alias("row_no"), *ROLLUP_KEY, *MEASURES
    )


def reconcile_rollups(
    minute_rollups: DataFrame, hour_rollups: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the (symbol, hour) pairs where minute and hour rollups differ, with the mismatch type as ``problem``.

    Volumes match if they differ by at most ``tolerance`` times the larger absolute value.
    """

    def select_measures(table: DataFrame, prefix: str) -> DataFrame:
        return table.select(
            "symbol",
            floor_timestamp("bucket_ts", HOUR).alias("hour_start"),
            col("total_trades").alias(f"{prefix}_trades"),
            col("trades_volume").alias(f"{prefix}_volume"),
        )

    measures = ("minute_trades", "hour_trades", "minute_volume", "hour_volume")
    minute_trades, hour_trades, minute_volume, hour_volume = map(col, measures)
    max_diff = tolerance * greatest(F.abs(minute_volume), F.abs(hour_volume))
    mismatch_type = (
        when(hour_trades.isNull(), "hour_missing")
        .when(minute_trades.isNull(), "minutes_missing")
        .when(minute_trades != hour_trades, "count_differs")
        .when(F.abs(minute_volume - hour_volume) > max_diff, "volume_differs")
    )
    return (
        select_measures(minute_rollups, "minute")
        .unionByName(select_measures(hour_rollups, "hour"), allowMissingColumns=True)
        .groupBy("symbol", "hour_start")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select("symbol", "hour_start", mismatch_type.alias("problem"), *measures)
        .filter(col("problem").isNotNull())
    )


def build_version_history(
    writes: DataFrame, max_writes: int = MAX_WRITES_PER_WINDOW
) -> DataFrame:
    """Build the SCD Type 2 history of each rollup key, with a validity interval per version.

    No-op writes do not create a version. ``went_down`` flags decreased counts, which occur during a replay.
    Most keys have few writes and use a plain window. Only hot keys with over ``max_writes`` are split into blocks.
    """
    key = list(ROLLUP_KEY)
    hot_keys = find_hot_keys(writes, key, max_writes)
    if hot_keys.isEmpty():
        return _build_versions(writes, scan_whole)
    # Deduplicate before the shuffle, because duplicates of a write would all land in the same block.
    hot_writes = assign_blocks(
        materialize(writes.join(hot_keys, key, "left_semi").distinct()), WRITE_ORDER
    )
    return _build_versions(writes.join(hot_keys, key, "left_anti"), scan_whole).union(
        _build_versions(hot_writes, scan)
    )


def _build_versions(writes: DataFrame, scan_fn: Callable[..., DataFrame]) -> DataFrame:
    measures = struct(*MEASURES)
    prev_measures = col("before")
    with_previous = scan_fn(writes, ROLLUP_KEY, WRITE_ORDER, before=lag_value(measures))
    versions = scan_fn(
        with_previous.filter(~measures.eqNullSafe(prev_measures)),
        ROLLUP_KEY,
        WRITE_ORDER,
        version_no=running_total(lit(1)),
        valid_to=lead_value(col("written_at")),
    )
    return versions.select(
        *ROLLUP_KEY,
        col("version_no").cast("int"),
        col("total_trades").cast("bigint"),
        "trades_volume",
        col("written_at").alias("valid_from"),
        "valid_to",
        coalesce(col("total_trades") < prev_measures["total_trades"], lit(False)).alias(
            "went_down"
        ),
    )
