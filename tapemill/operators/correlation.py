"""Correlation matrix for many time series with missing values.

A self-join on time would emit every pair once per time step. Instead, series are hashed into buckets (*panels*)
and time is split into chunks (*stretches*). Each task uses dense arrays to compute the moments for a pair of panels
(a *tile*) over one stretch, so each pair of series is emitted once per stretch. A task holds about
``2 * SERIES_PER_PANEL * STEPS_PER_STRETCH`` values.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tapemill.operators.tasks import register_module_by_value

SERIES_PER_PANEL = 64
STEPS_PER_STRETCH = 1024

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "low_a",
    "high_a",
    "low_b",
    "high_b",
)

register_module_by_value(__name__)


def pairwise_correlation(
    series: DataFrame, name_col: str, step_col: str, value_col: str
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of series over their ``n_steps`` overlapping steps.

    ``series`` must have one row per ``name_col`` and integer ``step_col``, and is scanned twice. Each pair appears
    once, with ``name_a`` < ``name_b``; its correlation is null if either series is constant over the overlap.
    """
    num_series = series.agg(approx_count_distinct(name_col)).first()[0]
    num_panels = max(1, math.ceil(num_series / SERIES_PER_PANEL))
    tiled = series.select(
        col(name_col).alias("name"),
        col(step_col).alias("step"),
        col(value_col).alias("value"),
        floor(col(step_col) / STEPS_PER_STRETCH).alias("stretch"),
        pmod(xxhash64(name_col), lit(num_panels)).alias("panel"),
        explode(sequence(lit(0), lit(num_panels - 1))).alias("partner"),
    ).withColumn(
        "tile", least("panel", "partner") * num_panels + greatest("panel", "partner")
    )
    schema = ", ".join(
        ["name_a string", "name_b string", *(f"{moment} double" for moment in _MOMENTS)]
    )
    moments = tiled.groupBy("stretch", "tile").applyInArrow(
        _compute_tile_moments, schema
    )

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    ratio = try_divide(
        _pooled_comoment("a", "b"),
        sqrt(_pooled_comoment("a", "a") * _pooled_comoment("b", "b")),
    )
    correlation = nanvl(ratio, lit(None))
    return moments.groupBy("name_a", "name_b").agg(
        F.sum("n").cast("bigint").alias("n_steps"),
        when(both_vary, correlation).alias("correlation"),
    )


def _pooled_comoment(x: str, y: str) -> Column:
    """Pool co-moments (sums of centred products) by adding the within-stretch and between-stretch terms."""
    n = col("n")
    mean_x = col(f"mean_{x}")
    mean_y = col(f"mean_{y}")
    between_term = F.sum(n * mean_x * mean_y) - F.sum(n * mean_x) * F.sum(
        n * mean_y
    ) / F.sum(n)
    return F.sum(x + y) + when(count("*") > 1, between_term).otherwise(0.0)


def _compute_tile_moments(tile: pa.Table) -> pa.Table:
    """Compute centred moments for each pair of series in one tile over one stretch."""
    names, row_idx = np.unique(tile["name"].to_numpy(), return_inverse=True)
    steps, col_idx = np.unique(tile["step"].to_numpy(), return_inverse=True)
    values = np.zeros((len(names), len(steps)))
    present = np.zeros(values.shape, dtype=bool)
    values[row_idx, col_idx], present[row_idx, col_idx] = tile["value"].to_numpy(), True
    panel, partner = np.zeros((2, len(names)), dtype=np.int64)
    panel[row_idx], partner[row_idx] = (
        tile["panel"].to_numpy(),
        tile["partner"].to_numpy(),
    )

    idx_a, idx_b = np.nonzero(
        np.triu((partner[:, None] == panel) & (present @ present.T), k=1)
    )
    overlap_mask = present[idx_a] & present[idx_b]
    moments = {"n": overlap_mask.sum(axis=1, dtype=float)}
    centred = {}
    for side, side_values in (("a", values[idx_a]), ("b", values[idx_b])):
        mean = side_values.sum(axis=1, where=overlap_mask) / moments["n"]
        centred[side] = np.where(overlap_mask, side_values - mean[:, None], 0.0)
        moments[f"mean_{side}"] = mean
        moments[f"low_{side}"] = side_values.min(
            axis=1, where=overlap_mask, initial=math.inf
        )
        moments[f"high_{side}"] = side_values.max(
            axis=1, where=overlap_mask, initial=-math.inf
        )
    for x, y in ("aa", "bb", "ab"):
        moments[x + y] = np.einsum("ij,ij->i", centred[x], centred[y])
    pairs = {
        "name_a": pa.array(names[idx_a], pa.string()),
        "name_b": pa.array(names[idx_b], pa.string()),
    }
    return pa.table({**pairs, **{moment: moments[moment] for moment in _MOMENTS}})
