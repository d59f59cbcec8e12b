"""Exponential moving averages (EMAs) over each key's full history, computed with window functions.

The recurrence ``average += weight * (value - average)`` is linear. After ``i`` rows of a block it equals
``decay ** i * (start + sum of weight * value_j / decay ** j)``, where ``start`` is the average before the block.
Each block therefore needs just a running sum, and only the block summaries are processed sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    floor,
    get,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tapemill.operators.blocks import BLOCK

# Blocks are split into chunks short enough to keep decay ** -length below this limit, well clear of double overflow.
_MAX_GROWTH = 1e150


def add_exponential_moving_averages(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    weights: Mapping[str, float],
) -> DataFrame:
    """Add one EMA of ``value_col`` per entry in ``weights``, seeded with each key's first value.

    ``df`` must have block ids assigned by ``order_col``.
    """
    if not all(0 < weight < 1 for weight in weights.values()):
        raise ValueError("weights must lie strictly between 0 and 1")
    chunk_size = max(
        1, int(math.log(_MAX_GROWTH) / -math.log1p(-max(weights.values())))
    )
    chunk_key = [key, BLOCK, "_run"]
    step = col("_step")
    row_index = row_number().over(Window.partitionBy(key, BLOCK).orderBy(order_col)) - 1
    chunked_df = df.withColumns(
        {"_run": floor(row_index / chunk_size), "_step": row_index % chunk_size + 1}
    )

    def compute_decay(name: str, steps: Column) -> Column:
        return F.pow(lit(1 - weights[name]), steps)

    def compute_weighted_term(name: str) -> Column:
        return weights[name] * col(value_col) / compute_decay(name, step)

    def compute_initial_emas(name: str) -> Column:
        """Return an array of the EMA before each of the key's chunks, in order."""

        def append_next_ema(acc: Column, summary: Column) -> Column:
            total = element_at(acc, -1) + summary[name]
            return array_append(acc, compute_decay(name, summary["length"]) * total)

        return aggregate(
            "_runs", array(col("_runs")[0]["first"]), append_next_ema
        ).alias(f"_start_{name}")

    summary = struct(BLOCK, "_run", "length", "first", *weights)
    carry_df = (
        chunked_df.groupBy(*chunk_key)
        .agg(
            F.max(step).alias("length"),
            min_by(value_col, step).alias("first"),
            *(F.sum(compute_weighted_term(name)).alias(name) for name in weights),
        )
        .groupBy(key)
        .agg(sort_array(collect_list(summary)).alias("_runs"))
        .select(key, "_runs", *map(compute_initial_emas, weights))
        .select("*", posexplode("_runs").alias("_index", "_summary"))
        .select(
            key,
            f"_summary.{BLOCK}",
            "_summary._run",
            "_index",
            *(
                get(f"_start_{name}", "_index").alias(f"_start_{name}")
                for name in weights
            ),
        )
    )

    cumulative_window = (
        Window.partitionBy(*chunk_key)
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first_row = (col("_index") == 0) & (step == 1)

    def compute_ema(name: str) -> Column:
        ema = compute_decay(name, step) * (
            col(f"_start_{name}")
            + F.sum(compute_weighted_term(name)).over(cumulative_window)
        )
        return when(is_first_row, col(value_col)).otherwise(ema).alias(name)

    return chunked_df.join(carry_df, chunk_key).select(
        *df.drop(BLOCK).columns, *map(compute_ema, weights)
    )
