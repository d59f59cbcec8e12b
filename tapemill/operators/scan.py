"""Running aggregates over a key's full history, without sorting that history in a single task.

This is a two-level prefix scan. Each block (see `tapemill.operators.blocks`) is aggregated to one summary row per
key. A window over the summaries computes each block's carry from the other blocks, which is then combined with
the result of a window within the block. The rows are shuffled once, by key and block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapemill.operators.blocks import BLOCK


@dataclass(frozen=True)
class Scan:
    """A window computation expressed as a two-level prefix scan.

    Attributes:
        inside: computes the block-local result, given the window over the row's block.
        summary: aggregates a whole block, given the sort key expression.
        across: computes the carry from other blocks, given the block summaries and the window over them.
        combine: computes the final value from the results of ``inside`` and ``across``.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def scan(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per entry in ``scans``, partitioned by ``key`` and ordered by ``order``.

    ``rows`` must have block ids assigned for this ordering, and no null keys. It is read twice, so materialize it
    first if it is a small aggregate of a large table. The block column is retained for subsequent scans.
    """
    partition_cols = [*key, BLOCK]
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    block_window = Window.partitionBy(*partition_cols).orderBy(*order)
    summary_window = Window.partitionBy(*key or [lit(0)]).orderBy(BLOCK)
    carry_cols = {name: f"_carried_{name}" for name in scans}

    summary_df = rows.groupBy(*partition_cols).agg(
        *(spec.summary(sort_key).alias(name) for name, spec in scans.items())
    )
    carry_df = summary_df.select(
        *partition_cols,
        *(
            spec.across(col(name), summary_window).alias(carry_cols[name])
            for name, spec in scans.items()
        ),
    )
    return (
        rows.withColumns(
            {name: spec.inside(block_window) for name, spec in scans.items()}
        )
        .join(carry_df, partition_cols, "left")
        .withColumns(
            {
                name: spec.combine(col(name), col(carry_cols[name]))
                for name, spec in scans.items()
            }
        )
        .drop(*carry_cols.values())
    )


def scan_whole(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Compute the same columns as `scan` without blocks, for keys known to have few rows each."""
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumns(
        {
            name: spec.combine(spec.inside(window), lit(None))
            for name, spec in scans.items()
        }
    )


def running_total(value: Column) -> Scan:
    """Compute the cumulative sum through the current row, treating nulls as zero."""
    return Scan(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda block_sum, window: F.sum(block_sum).over(
            _preceding_frame(window)
        ),
        combine=lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def overall_total(value: Column) -> Scan:
    """Compute the sum over all rows with the same key."""
    return Scan(
        inside=lambda window: F.sum(value).over(
            _frame_up_to(window, Window.unboundedFollowing)
        ),
        summary=lambda _: F.sum(value),
        across=lambda block_sum, window: F.sum(block_sum).over(
            _frame_up_to(window, Window.unboundedFollowing)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


def running_max(value: Column) -> Scan:
    """Compute the cumulative maximum through the current row."""
    return Scan(
        inside=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda _: F.max(value),
        across=lambda block_max, window: F.max(block_max).over(
            _preceding_frame(window)
        ),
        combine=greatest,
    )


def lag_value(value: Column) -> Scan:
    """Get the previous row's value, or null for a key's first row. ``value`` itself must never be null."""
    return Scan(
        inside=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda block_last, window: lag(block_last).over(window),
    )


def lead_value(value: Column) -> Scan:
    """Get the next row's value, or null for a key's last row. ``value`` itself must never be null."""
    return Scan(
        inside=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda block_first, window: lead(block_first).over(window),
    )


def latest(columns: Sequence[str], where: Column) -> Scan:
    """Forward-fill a struct of ``columns`` from the latest row matching ``where``; null before the first match."""

    def summarize_block(sort_key: Column) -> Column:
        # Aggregate each field separately rather than as one struct to keep the aggregation hash-based.
        matching_sort_key = when(where, sort_key)
        fields = [max_by(name, matching_sort_key).alias(name) for name in columns]
        return when(bool_or(where), struct(*fields))

    value = when(where, struct(*columns))
    return Scan(
        inside=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=summarize_block,
        across=lambda block_last, window: last(block_last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, -1)
