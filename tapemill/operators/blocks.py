"""Range partitioning of ordered rows into blocks of bounded size.

A window partitioned only by symbol would put a third of the market into one task. To avoid this skew, ordered
computations run per key and *block*, an id that is non-decreasing in sort order. Block boundaries affect only
load balancing, not results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.types import TimestampType

from tapemill.functions.time import DAY, period_index

BLOCK = "_block"

ROWS_PER_BLOCK = 1_000_000
BLOCKS_PER_CORE = 4
# Beyond this count the blocks grow instead, which bounds the sample collected to choose split points.
MAX_BLOCKS = 100_000
SAMPLES_PER_BLOCK = 24
MIN_SAMPLES = 1_000
# From this limit on, distinct integers can map to one double, so splitting by the next column would misorder them.
_DOUBLE_EXACT_INT_LIMIT = 2.0**53


def assign_day_blocks(df: DataFrame, ts_col: str) -> DataFrame:
    """Assign one block per UTC day. Suitable for rollups and other series with bounded rows per key and day."""
    return df.withColumn(BLOCK, period_index(ts_col, DAY))


@dataclass(frozen=True)
class _ColumnSplits:
    """Split points for one sort column, and its skewed values (``crowded``) that are too frequent for one block."""

    points: list[float]
    crowded: list[float]

    @classmethod
    def of(cls, sample: np.ndarray, stride: int) -> _ColumnSplits:
        """Split every ``stride`` sampled values, and on both sides of any value seen more than ``stride`` times."""
        values, counts = np.unique(sample, return_counts=True)
        skewed_values = values[
            (counts > stride) & (np.abs(values) < _DOUBLE_EXACT_INT_LIMIT)
        ]
        points = np.unique(
            [
                *np.sort(sample)[stride::stride],
                *skewed_values,
                *np.nextafter(skewed_values, math.inf),
            ]
        )
        # Bucketizer requires at least one interior split point.
        return cls(
            points[np.isfinite(points)].tolist() or [0.0], skewed_values.tolist()
        )


@dataclass(frozen=True)
class BlockPartitioner:
    """Range partitioner that produces roughly equal-sized blocks from raw rows that may be skewed in time.

    Split points are sampled quantiles of the first sort column. A value too frequent for one block, such as a
    timestamp shared by millions of rows, is split further by the next column.

    Attributes:
        levels: splits for the first sort column and as many subsequent columns as needed.
        rows_per_block: target number of rows per block.
    """

    levels: tuple[_ColumnSplits, ...]
    rows_per_block: int

    @classmethod
    def fit(
        cls,
        sort_keys: DataFrame,
        at_least: int | None = None,
        max_rows: int = ROWS_PER_BLOCK,
    ) -> BlockPartitioner:
        """Choose split points by sampling ``sort_keys``, whose numeric or timestamp columns define the sort order.

        Targets up to ``max_rows`` rows per block and a minimum of ``at_least`` blocks (by default, a few per core).
        """
        num_rows = sort_keys.count()
        at_least = (
            at_least
            or BLOCKS_PER_CORE * sort_keys.sparkSession.sparkContext.defaultParallelism
        )
        num_blocks = min(max(at_least, math.ceil(num_rows / max_rows)), MAX_BLOCKS)
        fraction = min(
            1.0, max(SAMPLES_PER_BLOCK * num_blocks, MIN_SAMPLES) / max(num_rows, 1)
        )
        numeric_cols = [
            _to_sortable_double(sort_keys, name).alias(name)
            for name in sort_keys.columns
        ]
        sampled_rows = (
            sort_keys.sample(fraction=fraction, seed=0).select(*numeric_cols).collect()
        )
        sample = np.array(sampled_rows, dtype=float).reshape(
            len(sampled_rows), len(numeric_cols)
        )

        stride = max(1, math.ceil(len(sample) / num_blocks))
        levels = []
        for col_idx in range(len(numeric_cols)):
            levels.append(column_splits := _ColumnSplits.of(sample[:, col_idx], stride))
            if not column_splits.crowded:
                break
            sample = sample[np.isin(sample[:, col_idx], column_splits.crowded)]
        return cls(tuple(levels), math.ceil(num_rows / num_blocks))

    def assign(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Add the block id to ``df``. ``order_cols`` must correspond to the columns used for fitting."""
        df = df.withColumn(BLOCK, lit(0).cast("bigint"))
        needs_split = lit(True)
        for name, column_splits in zip(order_cols, self.levels):
            sort_value = _to_sortable_double(df, name)
            splits = [-math.inf, *column_splits.points, math.inf]
            bucketizer = Bucketizer(
                splits=splits, inputCol="_number", outputCol="_bucket"
            )
            bucket = when(needs_split, col("_bucket").cast("bigint"))
            df = (
                bucketizer.transform(df.withColumn("_number", sort_value))
                .withColumn(BLOCK, col(BLOCK) * len(splits) + coalesce(bucket, lit(0)))
                .drop("_number", "_bucket")
            )
            needs_split &= sort_value.isin(column_splits.crowded)
        return df


def assign_blocks(
    df: DataFrame,
    order_cols: Sequence[str],
    partitioner: BlockPartitioner | None = None,
) -> DataFrame:
    """Assign rows to balanced blocks ordered by ``order_cols``.

    Fitting scans ``df`` twice. If it is expensive to compute, pass a ``partitioner`` fitted on its stored source
    table.
    """
    return (partitioner or BlockPartitioner.fit(df.select(*order_cols))).assign(
        df, order_cols
    )


def _to_sortable_double(df: DataFrame, col_name: str) -> Column:
    """Cast a column to an order-preserving double, nulls first. Rounding may create ties but never reorders."""
    is_timestamp = isinstance(df.schema[col_name].dataType, TimestampType)
    value = unix_micros(col_name) if is_timestamp else col(col_name)
    return coalesce(value.cast("double"), lit(-math.inf))
