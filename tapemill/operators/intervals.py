"""Interval operators: gap-based merging (sessionization) and maximum values over intervals covering a point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    when,
)

from tapemill.functions.time import DAY, micros_between, period_index, add_micros

# Key columns of a segment: a range of 2 ** level integers that starts at a multiple of its length.
SEGMENT = ("_level", "_segment")
# Top-level segments in `max_over_covering_intervals` span 2 ** _TOP_LEVEL points.
_TOP_LEVEL = 10


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` microseconds apart, summing ``sum_cols``.

    An event is a zero-length interval. The output has the same schema as the input, so earlier results can be
    merged with new events in any order.

    Merging is hierarchical. Intervals that start in the same ``max_gap``-wide bucket always merge, so they are
    aggregated map-side, which bounds the rows per key and day regardless of event count. Each day is then merged
    independently, including earlier intervals that extend into it. Only a day's first and last intervals can merge
    with those of other days.
    """
    aggs = [F.max(end).alias(end), *(F.sum(name).alias(name) for name in sum_cols)]

    def merge_within_groups(df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(start)
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = coalesce(micros_between("_reach", start) > max_gap, lit(True))
        session_start = F.max(when(is_new_session, col(start))).over(window)
        labelled = df.withColumn("_reach", prev_max_end).withColumn(
            "_opened", session_start
        )
        return labelled.groupBy(*group_cols, col("_opened").alias(start)).agg(*aggs)

    buckets = intervals.groupBy(key, period_index(start, max_gap)).agg(
        F.min(start).alias(start), *aggs
    )
    first_day = period_index(start, DAY)
    last_day = period_index(add_micros(greatest(start, end), max_gap), DAY)
    exploded = buckets.withColumn("_day", explode_outer(sequence(first_day, last_day)))
    counted_once = exploded.withColumns(
        {name: when(col("_day") == first_day, col(name)) for name in sum_cols}
    )
    daily = merge_within_groups(counted_once, key, "_day").withColumn(
        "_inside", when(first_day == last_day, first_day)
    )
    return merge_within_groups(daily, key, "_inside").drop("_inside")


def max_over_covering_intervals(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    *,
    start: str,
    end: str,
    at: str,
    values: Sequence[str],
) -> DataFrame:
    """Return the maximum ``values`` for each distinct point over its key's intervals with start <= at < end.

    Positions must be integers; uncovered points are omitted. As in a segment tree, each interval is decomposed
    into aligned power-of-two segments, and each point looks up its containing segment at every level. Segments
    are aggregated before the join, so points are never joined to individual intervals.

    All segments of a point lie within its top-level segment. Both sides are partitioned by that segment, so each
    point is shuffled once rather than once per level, and its matches are aggregated map-side.
    """
    # Ranges of points are more skewed than individual lookups. Double the partition count to keep the largest small.
    num_partitions = 2 * int(
        points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def partition_by_top_segment(df: DataFrame, position: Column) -> DataFrame:
        partition_id = pmod(
            F.hash(key, shiftright(position.cast("bigint"), _TOP_LEVEL)),
            lit(num_partitions),
        )
        # A plain repartition on a subset of the join keys would make the join shuffle again.
        return df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )

    segments = (
        explode_interval_segments(intervals, start, end, _TOP_LEVEL)
        .groupBy(key, *SEGMENT)
        .agg(*(F.max(name).alias(name) for name in values))
    )
    segment_start = call_function("shiftleft", col("_segment"), col("_level"))
    # Spark's size estimate for the points ignores the explode, so it might broadcast them without the merge hint.
    return (
        explode_point_segments(
            partition_by_top_segment(points.select(key, at), col(at)), at, _TOP_LEVEL
        )
        .join(
            partition_by_top_segment(segments, segment_start).hint("merge"),
            [key, *SEGMENT, "_task"],
        )
        .groupBy(key, at)
        .agg(*(F.max(name).alias(name) for name in values))
    )


def explode_interval_segments(
    intervals: DataFrame, start: str, end: str, top_level: int
) -> DataFrame:
    """Explode each integer interval [start, end) into its minimal aligned cover, with one row per `SEGMENT`."""
    level = col("_level")
    low = col("_low")
    high = col("_high")
    max_level = least(floor(log2(col(end) - col(start)) + 1e-9), lit(top_level)).cast(
        "int"
    )
    # At each level, segments low to high - 1 lie inside the interval. Below the top level, keep only boundary
    # segments that have no sibling to form a parent segment with.
    unpaired_ends = array(when(low % 2 != 0, low), when(high % 2 != 0, high - 1))
    segment_indices = when(level == top_level, sequence(low, high - 1)).otherwise(
        unpaired_ends
    )
    return (
        intervals.filter(col(start) < col(end))
        .withColumn("_level", explode(sequence(lit(0), max_level)))
        .withColumns(
            {"_low": -_segment_index(-col(start)), "_high": _segment_index(col(end))}
        )
        .filter(low < high)
        .withColumn("_segment", explode(segment_indices))
        .filter(col("_segment").isNotNull())
        .drop("_low", "_high")
    )


def explode_point_segments(points: DataFrame, at: str, top_level: int) -> DataFrame:
    """Explode each point into one row per level, with the `SEGMENT` that contains it."""
    with_levels = points.withColumn("_level", explode(sequence(lit(0), lit(top_level))))
    return with_levels.withColumn("_segment", _segment_index(col(at)))


def is_segment_before(position: Column) -> Column:
    """Return whether a row's `SEGMENT` lies entirely before ``position``."""
    return col("_segment") < _segment_index(position)


def _segment_index(position: Column) -> Column:
    return call_function("shiftright", position, col("_level"))
