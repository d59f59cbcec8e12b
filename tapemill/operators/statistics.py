"""Exact statistics whose built-in equivalents hold a whole group in memory or shuffle every distinct value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from tapemill.files.scratch import materialize
from tapemill.operators.blocks import BlockPartitioner
from tapemill.operators.scan import overall_total, running_total, scan

# Hash buckets per possible frequent value. At worst, about 1 in 32 infrequent rows collides with a frequent value.
_BUCKETS_PER_VALUE = 32


def exact_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of the non-null column ``value_col`` and the row count ``n_rows`` for each key.

    Equal values are counted before the shuffle, and a prefix scan over the counts finds the middle ranks.
    """
    value_counts_df = df.groupBy(*key, value_col).agg(count("*").alias("_copies"))
    partitioned_df = BlockPartitioner.fit(df.select(value_col)).assign(
        value_counts_df, [value_col]
    )
    value_count = col("_copies")
    cumulative_count = col("_through")
    total_count = col("n_rows")
    ranked_df = scan(
        partitioned_df,
        key,
        [value_col],
        _through=running_total(value_count),
        n_rows=overall_total(value_count),
    )
    middle_values_df = ranked_df.filter(
        (2 * cumulative_count >= total_count)
        & (2 * (cumulative_count - value_count) <= total_count)
    )
    return middle_values_df.groupBy(*key, "n_rows").agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return values of ``columns`` with relative frequency >= ``min_support``, along with ``n_rows`` and ``all_rows``.

    Uses coarse counting (Fang et al., "Computing Iceberg Queries Efficiently", 1998): the first pass counts rows per
    hash bucket, and the second computes exact counts only for values in buckets that reach the threshold. This
    avoids shuffling the long tail of infrequent values.
    """
    bucket = pmod(xxhash64(*columns), lit(math.ceil(_BUCKETS_PER_VALUE / min_support)))
    hashed_df = df.select(*columns, bucket.alias("_bucket"))
    bucket_counts_df = materialize(hashed_df.groupBy("_bucket").count())
    total_count = bucket_counts_df.agg(F.sum("count")).first()[0] or 0
    threshold = min_support * total_count
    # Safe to broadcast: at most 1 / min_support buckets can reach the threshold.
    candidate_buckets_df = broadcast(bucket_counts_df.filter(col("count") >= threshold))
    return (
        hashed_df.join(candidate_buckets_df, "_bucket", "left_semi")
        .groupBy(*columns)
        .agg(
            count("*").alias("n_rows"),
            lit(total_count).cast("bigint").alias("all_rows"),
        )
        .filter(col("n_rows") >= threshold)
    )
