"""Merge rules for aggregating to one row per key.

Every rule is commutative and associative. Spark can therefore partially aggregate before the shuffle, even for
hot keys, and updates can be merged into a stored table regardless of order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# A rule builds the aggregate expressions for a set of output columns. It is a callable so that tables can be
# declared before a Spark session exists.
MergeRule = Callable[[], list[Column]]


def keep_max_row(*columns: str) -> MergeRule:
    """Take all ``columns`` from the row where they are greatest, compared left to right."""
    return lambda: [F.max(struct(*columns))[name].alias(name) for name in columns]


def greatest(*columns: str) -> MergeRule:
    """Keep the maximum non-null value of each column."""
    return lambda: [F.max(name).alias(name) for name in columns]


def sum_columns(*columns: str) -> MergeRule:
    """Sum each column. This is the only rule that is not idempotent: duplicate rows change the result."""
    return lambda: [F.sum(name).alias(name) for name in columns]


def merge_by_key(df: DataFrame, key: Sequence[str], *rules: MergeRule) -> DataFrame:
    """Aggregate to one row per ``key``, with the columns defined by ``rules``."""
    aggregates = [column for rule in rules for column in rule()]
    # Key columns are ordered coarse to fine. Sort-based aggregation is faster with the most granular one first.
    merged_df = df.groupBy(*reversed(key)).agg(*aggregates)
    return merged_df.select(*key, *merged_df.columns[len(key) :])
