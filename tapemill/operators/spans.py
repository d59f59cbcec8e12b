"""Point-in-interval join of timestamped rows (*probes*) to time intervals, without shuffling the join output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tapemill.files.scratch import materialize
from tapemill.operators.blocks import BLOCK, BlockPartitioner

# Larger blocks replicate long intervals less, but compare short intervals with more non-matching probes.
PROBES_PER_BLOCK = 256
INTERVALS_PER_TILE = 20_000

_TILE_KEY = (BLOCK, "_probes_strip", "_spans_strip")


def interval_join(
    probes: DataFrame,
    intervals: DataFrame,
    *,
    probe_ts: str,
    start: str,
    end: str,
    probes_per_block: int = PROBES_PER_BLOCK,
    spans_per_tile: int = INTERVALS_PER_TILE,
) -> DataFrame:
    """Join each probe to every interval where start <= probe_ts < end. As in SQL, null timestamps never match.

    Time is range-partitioned into blocks of about ``probes_per_block`` probes, and each interval is replicated to
    the blocks it overlaps. Matches are produced after that shuffle, so they can be written or aggregated in the
    same task. Blocks that are skewed on either side are further split into tiles by salting.

    The inputs must have no column names in common. Both are read several times.
    """
    partitioner = BlockPartitioner.fit(
        probes.select(probe_ts), max_rows=probes_per_block
    )
    probe_blocks_df = partitioner.assign(probes, [probe_ts])
    start_blocks_df = partitioner.assign(
        intervals.filter(col(start) < col(end)), [start]
    ).withColumnRenamed(BLOCK, "_first")
    interval_blocks_df = partitioner.assign(start_blocks_df, [end]).select(
        *intervals.columns, explode(sequence("_first", BLOCK)).alias(BLOCK)
    )

    def get_salt_counts(
        df: DataFrame, output_col: str, rows_per_salt: int
    ) -> DataFrame:
        return df.groupBy(BLOCK).agg(ceil(count("*") / rows_per_salt).alias(output_col))

    # Sampled boundaries make block sizes approximate, so only blocks over twice the target size count as skewed.
    probe_salt_counts_df = get_salt_counts(
        probe_blocks_df, "_probes", 2 * probes_per_block
    )
    # The number of blocks is bounded, so this table can always be broadcast.
    salt_counts_df = broadcast(
        materialize(
            probe_salt_counts_df.join(
                get_salt_counts(interval_blocks_df, "_spans", spans_per_tile), BLOCK
            )
        )
    )
    # Set the partition count explicitly, or Spark would size tasks by the small input rather than the join output.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, count_col: str, other_count_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(count_col)).alias(f"{count_col}_strip")
        other_salts = explode(sequence(lit(0), col(other_count_col) - 1)).alias(
            f"{other_count_col}_strip"
        )
        return (
            df.join(salt_counts_df, BLOCK)
            .select(*df.columns, salt, other_salts)
            .repartition(num_partitions, *_TILE_KEY)
        )

    # A sort-merge join buffers only the right-side rows of one tile in memory.
    return (
        salt_and_replicate(interval_blocks_df, "_spans", "_probes")
        .join(
            salt_and_replicate(probe_blocks_df, "_probes", "_spans").hint("merge"),
            list(_TILE_KEY),
        )
        .filter((col(start) <= col(probe_ts)) & (col(probe_ts) < col(end)))
        .select(*probes.columns, *intervals.columns)
    )
