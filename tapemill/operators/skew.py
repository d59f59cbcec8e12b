"""Data skew handling: hot key detection and a salted full outer join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tapemill.files.scratch import materialize

ROWS_PER_TILE = 2_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_AT_THRESHOLD = 20
# Enough buckets that a hot key can go undetected in its bucket only if it is a small fraction of a task.
_BUCKETS_PER_TASK = 8


def find_hot_keys(df: DataFrame, key: Sequence[str], max_rows: int) -> DataFrame:
    """Return a materialized DataFrame of the keys with more than approximately ``max_rows`` rows.

    Sampling keeps the shuffle small. Use the estimate only to choose an execution strategy; it must not affect results.
    """
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / max_rows)
    sample_counts_df = (
        df.select(*key).sample(fraction=fraction, seed=0).groupBy(*key).count()
    )
    return materialize(
        sample_counts_df.filter(col("count") > max_rows * fraction).drop("count")
    )


def split_by_duplication(
    df: DataFrame, key: Sequence[str], subkey: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of low-duplication keys and the rows of high-duplication keys.

    Duplication is high if grouping by ``key`` and ``subkey`` would at least halve the row count. A key is never split
    across outputs. Duplication is estimated per hash bucket, with a few buckets per task, so the statistics do not
    grow with key cardinality. This costs an extra pass over ``df``. Use the split only to choose an execution
    strategy; it must not affect results.
    """
    num_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    approx_group_count = approx_count_distinct(xxhash64(*key, subkey), rsd=0.1)
    bucket_stats_df = df.groupBy(bucket.alias("bucket")).agg(
        (count("*") < 2 * approx_group_count).alias("is_quiet")
    )
    low_dup_buckets = {
        row.bucket for row in bucket_stats_df.filter("is_quiet").collect()
    }
    high_dup_buckets = set(range(num_buckets)) - low_dup_buckets
    return df.filter(bucket.isin(low_dup_buckets)), df.filter(
        bucket.isin(high_dup_buckets)
    )


def tiled_outer_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    row_id_col: str,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Perform a full outer equi-join, salting hot keys to distribute their matches across tasks.

    Spark's skew join optimization does not apply to full outer joins. A key's matches are the cross product of its
    left and right rows. If either side exceeds ``rows_per_tile``, that product is split into tiles, each identified
    by a (left salt, right salt) pair that is added to the join key. The salt is derived from ``row_id_col``, which
    must exist on both sides and is dropped from the output. Both sides are read several times.
    """
    key = list(key)
    keys_df = left.select(*key, lit(True).alias("_is_left")).union(
        right.select(*key, lit(False))
    )
    hot_keys_df = find_hot_keys(keys_df, key, rows_per_tile)
    if hot_keys_df.isEmpty():
        return left.drop(row_id_col).join(right.drop(row_id_col), key, "full_outer")
    hot_key_counts_df = materialize(
        keys_df.join(hot_keys_df, key, "left_semi")
        .groupBy(*key)
        .agg(
            count_if("_is_left").alias("_lefts"),
            count_if(~col("_is_left")).alias("_rights"),
        )
    )

    def get_salt_count(count_col: str) -> Column:
        return greatest(ceil(col(count_col) / rows_per_tile), lit(1))

    def salt_and_replicate(
        df: DataFrame, count_col: str, other_count_col: str
    ) -> DataFrame:
        return df.join(hot_key_counts_df, key, "left").select(
            *df.drop(row_id_col).columns,
            pmod(xxhash64(row_id_col), get_salt_count(count_col)).alias(
                f"{count_col}_strip"
            ),
            explode(sequence(lit(0), get_salt_count(other_count_col) - 1)).alias(
                f"{other_count_col}_strip"
            ),
            coalesce(col(other_count_col) > 0, lit(False)).alias(f"{count_col}_paired"),
        )

    joined_df = salt_and_replicate(left, "_lefts", "_rights").join(
        salt_and_replicate(right, "_rights", "_lefts"),
        [*key, "_lefts_strip", "_rights_strip"],
        "full_outer",
    )
    # Hashing can leave a salt bucket empty. Drop the resulting unmatched rows, which have matches in other tiles.
    left_has_match = col("_lefts_paired")
    right_has_match = col("_rights_paired")
    is_spurious_unmatched = (
        left_has_match.isNull() | right_has_match.isNull()
    ) & coalesce(left_has_match, right_has_match)
    return joined_df.filter(~is_spurious_unmatched).drop(
        "_lefts_strip", "_rights_strip", "_lefts_paired", "_rights_paired"
    )
