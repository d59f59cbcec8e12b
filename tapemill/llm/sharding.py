"""Split a corpus into shards of roughly equal size using histogram sort (Kale and Krishnan, 1993).

Shard boundaries are computed from exact byte counts, without shuffling any documents. Each pass counts the bytes
between evenly spaced probes of the key range, and the next pass refines only the bins in which a boundary is still
too far from its target. The documents are then shuffled once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from tapemill.files.scratch import materialize, scratch_scope
from tapemill.llm.frames import (
    get_unused_column_names,
    long_array_literal,
    get_shuffle_partitions,
    text_or_empty,
)

# A sort key is a hash of the text followed by a hash of the id: the order is random, but equal texts are adjacent.
_TEXT_BITS, _ID_BITS = 42, 20
_KEY_BITS = _TEXT_BITS + _ID_BITS
# Each pass splits every unresolved bin into 2 ** _PROBE_BITS bins.
_PROBE_BITS = 10
_BINS_PER_TASK = 16


class _Boundary(NamedTuple):
    """A key boundary with the exact cumulative byte and row counts below it."""

    key: int
    size: int
    rows: int


@dataclass(frozen=True)
class _HistogramBin:
    """The key range between two adjacent probes, with its min and max observed keys and its max document size."""

    lower: _Boundary
    upper: _Boundary
    least: int
    greatest: int
    largest: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (position in the shard). Shards and slots are consecutive from 0.

    The size is the text's UTF-8 byte length plus one, so a null or empty text has size 1. Each boundary is within
    ``tolerance`` times the shard size of its target or, where documents are too large for that, within half the
    largest document. Equal texts share a shard unless that bound requires splitting them. Rows with the same id and
    text, null ids included, are never split but each get a slot. With few documents, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, partition_col = get_unused_column_names(docs, "key", "stretch")
    size = octet_length(text_or_empty(text_col)).cast("bigint") + 1
    keyed_docs = docs.withColumns({key_col: _sort_key(id_col, text_col), "size": size})
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    shift = _KEY_BITS - max(_PROBE_BITS, (_BINS_PER_TASK * num_tasks).bit_length())

    with scratch_scope():
        doc_sizes = materialize(keyed_docs.select(col(key_col).alias("key"), "size"))
        bins = _build_histogram(doc_sizes, [_Boundary(0, 0, 0)], _KEY_BITS, shift)
        shard_bounds = (
            _find_shard_boundaries(doc_sizes, bins, shift, num_shards, tolerance)
            if bins
            else []
        )
        partition_bounds = (
            _find_partition_boundaries(doc_sizes, bins, shift, num_tasks)
            if bins
            else []
        )

    # The histograms give each range partition's row offset, so no task has to number a whole shard or duplicate group.
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col, id_col))
        - 1
    )
    return (
        keyed_docs.withColumns(
            {
                partition_col: _count_boundaries_up_to(col(key_col), partition_bounds),
                "shard": _count_boundaries_up_to(col(key_col), shard_bounds),
            }
        )
        .withColumn(
            "slot",
            _rows_before(col(partition_col), partition_bounds)
            + row_index
            - _rows_before(col("shard"), shard_bounds),
        )
        .drop(key_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as one directory per shard, each file in slot order, without a shuffle."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _sort_key(id_col: str, text_col: str) -> Column:
    text_hash = shiftrightunsigned(xxhash64(text_or_empty(text_col)), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64(id_col), 64 - _ID_BITS
    )


def _count_boundaries_up_to(key: Column, boundaries: list[_Boundary]) -> Column:
    """Count the sorted ``boundaries`` at or below ``key`` using binary search."""
    keys = long_array_literal(boundary.key for boundary in boundaries)
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(boundaries).bit_length()))
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        return when(try_element_at(keys, index + step) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _rows_before(range_index: Column, boundaries: list[_Boundary]) -> Column:
    return long_array_literal([0, *(boundary.rows for boundary in boundaries)])[
        range_index
    ]


def _build_histogram(
    doc_sizes: DataFrame,
    lower_bounds: Iterable[_Boundary],
    parent_shift: int,
    shift: int,
) -> list[_HistogramBin]:
    """Return the sorted non-empty bins of ``2 ** shift`` keys in the ``2 ** parent_shift`` keys from each lower bound."""
    running_totals = {
        boundary.key >> parent_shift: boundary for boundary in lower_bounds
    }
    bin_stats = (
        doc_sizes.filter(shiftright("key", parent_shift).isin(*running_totals))
        .groupBy(shiftright("key", shift))
        .agg(F.sum("size"), count("*"), F.min("key"), F.max("key"), F.max("size"))
    )
    bins = []
    for bin_index, size, num_rows, min_key, max_key, max_doc_size in sorted(
        bin_stats.collect()
    ):
        lower = running_totals[min_key >> parent_shift]._replace(key=bin_index << shift)
        upper = running_totals[min_key >> parent_shift] = _Boundary(
            (bin_index + 1) << shift, lower.size + size, lower.rows + num_rows
        )
        bins.append(_HistogramBin(lower, upper, min_key, max_key, max_doc_size))
    return bins


def _find_shard_boundaries(
    doc_sizes: DataFrame,
    bins: list[_HistogramBin],
    shift: int,
    num_shards: int,
    tolerance: float,
) -> list[_Boundary]:
    """Refine the initial histogram until each of the ``num_shards - 1`` boundaries is close enough to its target."""
    total_size = bins[-1].upper.size
    max_doc_size = max(bin_.largest for bin_ in bins)
    targets = [total_size * shard // num_shards for shard in range(1, num_shards)]
    boundaries = []
    while True:
        unresolved = []
        for target in targets:
            target_bin = bins[
                bisect_right(bins, target, key=lambda bin_: bin_.lower.size) - 1
            ]
            error, nearest = min(
                (abs(bound.size - target), bound)
                for bound in (target_bin.lower, target_bin.upper)
            )
            keep_duplicates_together = (
                target_bin.least >> _ID_BITS == target_bin.greatest >> _ID_BITS
                and 2 * error <= max_doc_size
            )
            if (
                error <= tolerance * total_size / num_shards
                or keep_duplicates_together
                or target_bin.least == target_bin.greatest
            ):
                boundaries.append(nearest)
            else:
                unresolved.append((target, target_bin.lower))
        if not unresolved:
            return sorted(boundaries)
        targets, lower_bounds = zip(*unresolved)
        bins, shift = _refine_histogram(doc_sizes, lower_bounds, shift)


def _find_partition_boundaries(
    doc_sizes: DataFrame, bins: list[_HistogramBin], shift: int, num_tasks: int
) -> list[_Boundary]:
    """Find range partition boundaries that balance row counts, refining bins with over one task's share of rows."""
    total_rows, boundaries = bins[-1].upper.rows, {}
    while True:
        skewed_bin_starts = []
        for bin_ in bins:
            boundaries.setdefault(
                bin_.lower.rows * _BINS_PER_TASK * num_tasks // total_rows, bin_.lower
            )
            if (
                bin_.upper.rows - bin_.lower.rows
            ) * num_tasks > total_rows and bin_.least < bin_.greatest:
                skewed_bin_starts.append(bin_.lower)
        if not skewed_bin_starts:
            return sorted(boundaries.values())
        bins, shift = _refine_histogram(doc_sizes, skewed_bin_starts, shift)


def _refine_histogram(
    doc_sizes: DataFrame, lower_bounds: Iterable[_Boundary], shift: int
) -> tuple[list[_HistogramBin], int]:
    """Subdivide the bins that start at ``lower_bounds`` and return the finer histogram and its shift."""
    # One pass stops exactly at the text hash bits, so that a group of duplicate texts is only split when necessary.
    next_shift = max(shift - _PROBE_BITS, _ID_BITS if shift > _ID_BITS else 0)
    return _build_histogram(doc_sizes, lower_bounds, shift, next_shift), next_shift
