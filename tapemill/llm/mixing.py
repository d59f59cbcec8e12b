"""Temperature sampling: weight each source by a power of its token share and sample its documents accordingly.

An exponent of 1 keeps the natural distribution, and 0 weights all sources equally. Sampling is planned from a small
table of token counts per source and block, which avoids sorting the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapemill.llm.frames import (
    get_unused_column_names,
    materialize_and_release_shuffles,
    text_or_empty,
)

_BISECTION_STEPS = 60


class SourceSizes:
    """Computes mixture statistics from a histogram mapping each positive token count to its number of sources."""

    def __init__(self, size_histogram: Mapping[int, int]):
        self.total = sum(
            tokens * num_sources for tokens, num_sources in size_histogram.items()
        )
        tokens, self._sources = np.array(sorted(size_histogram.items()), float).T
        self._shares = tokens / self.total

    def normaliser(self, exponent: float) -> float:
        """Return the normalising constant: the sum of each source's token share raised to ``exponent``."""
        return float(self._sources @ self._shares**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the source weights in bits. It increases as the exponent decreases."""
        weights = self._shares**exponent / self.normaliser(exponent)
        return float(-self._sources @ (weights * np.log2(weights)))

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the epochs the smallest source needs to fill its share of ``budget``. Lower exponents need more."""
        return float(
            self._shares[0] ** (exponent - 1)
            / self.normaliser(exponent)
            * budget
            / self.total
        )

    def exponent_for(
        self, target_entropy: float, max_epochs: float, budget: float
    ) -> float:
        """Return the largest exponent <= 1 that reaches ``target_entropy``, raised as needed to meet ``max_epochs``."""
        if budget > max_epochs * self.total:
            raise ValueError(
                f"{budget} tokens cannot be drawn from {self.total} in {max_epochs} epochs"
            )
        return max(
            _bisect_exponent(lambda exponent: self.entropy(exponent) < target_entropy),
            _bisect_exponent(
                lambda exponent: self.most_epochs(exponent, budget) <= max_epochs
            ),
        )


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words, as an approximation when token counts are unavailable."""
    return regexp_count(text_or_empty(text_col), lit(r"\S+")).cast("bigint")


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    *,
    evenness: float = 0.9,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
    blocks: int = 2**16,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Sample ``budget`` tokens (default: the total token count) from the sources using temperature-scaled weights.

    The exponent is found by bisection so that the weights have ``target_entropy`` bits. By default, the target is
    interpolated by ``evenness`` between the entropies of the natural and uniform distributions. If any source would
    then exceed ``max_epochs`` epochs, the exponent is increased until none does.

    Each source's documents are hashed into ``blocks`` blocks. Every epoch uses its own permutation of the blocks,
    and the last epoch stops at the block boundary closest to the source's share of the budget.

    Returns each row of ``docs`` once per time it is sampled, with its zero-based ``epoch``, its source's ``weight``,
    the ``exponent``, and ``position``, a sort key from 0 to about 1 that interleaves the sources evenly.
    A null source is treated as its own source, a null or negative ``token_count`` counts as zero, and sources
    without tokens are excluded. Rows with the same id, including null, are assigned to the same block.
    """
    source_key, block_key, plan_col = get_unused_column_names(
        docs, "source", "block", "plan"
    )
    keyed_df = docs.withColumns(
        {
            source_key: col(source_col),
            block_key: pmod(xxhash64(lit(seed), id_col), lit(blocks)),
        }
    )
    sizes_df = keyed_df.groupBy(source_key, block_key).agg(
        F.sum(greatest(token_count.cast("bigint"), lit(0)))
    )
    sizes_df = materialize_and_release_shuffles(
        sizes_df.toDF("source", "block", "tokens")
    )
    # Safe to collect: n tokens yield at most sqrt(2 n) distinct totals, regardless of the number of sources.
    histogram_df = (
        sizes_df.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
        .groupBy("tokens")
        .count()
    )
    sources = SourceSizes(dict(histogram_df.collect()) or {1: 1})

    budget = (
        sources.total
        if budget is None or sizes_df.filter("tokens > 0").isEmpty()
        else budget
    )
    if target_entropy is None:
        target_entropy = (1 - evenness) * sources.entropy(
            1
        ) + evenness * sources.entropy(0)
    exponent = sources.exponent_for(target_entropy, max_epochs, budget)
    plan_df = materialize_and_release_shuffles(
        _build_sampling_plan(sizes_df, sources, exponent, budget, seed)
    ).select(struct("*").alias(plan_col))

    epoch = col("epoch")
    full_epochs = floor(col(plan_col)["epochs"]).cast("int")
    block_position = _permutation_position(col(source_key), epoch, col(block_key), seed)
    return (
        keyed_df.join(plan_df, col(source_key).eqNullSafe(col(plan_col)["source"]))
        .withColumn("epoch", explode(sequence(lit(0), full_epochs)))
        .filter((epoch < full_epochs) | (block_position <= col(plan_col)["last_turn"]))
        .withColumn("weight", col(plan_col)["weight"])
        .withColumn("exponent", lit(exponent))
        .withColumn(
            "position", try_divide(epoch + block_position, col(plan_col)["epochs"])
        )
        .drop(source_key, block_key, plan_col)
    )


def _build_sampling_plan(
    sizes_df: DataFrame, sources: SourceSizes, exponent: float, budget: int, seed: int
) -> DataFrame:
    """Compute each source's ``weight``, ``epochs`` and ``last_turn`` (the last block position in its partial epoch)."""
    source_window = Window.partitionBy("source")
    total = col("total")
    epochs = col("epochs")
    tokens = col("tokens")
    midpoint = F.sum(tokens).over(source_window.orderBy("turn")) - tokens / 2
    return (
        sizes_df.withColumn("total", F.sum(tokens).over(source_window))
        .filter(total > 0)
        .withColumn(
            "weight",
            F.pow(total / sources.total, exponent) / sources.normaliser(exponent),
        )
        # Round so that floating-point error cannot make a whole number of epochs fractional.
        .withColumn("epochs", F.round(col("weight") * budget / total, 9))
        .withColumn(
            "turn",
            _permutation_position(
                col("source"), floor(epochs).cast("int"), col("block"), seed
            ),
        )
        .withColumn("last_turn", when(midpoint < epochs % 1 * total, col("turn")))
        .groupBy("source")
        .agg(*(F.max(name).alias(name) for name in ("weight", "epochs", "last_turn")))
    )


def _permutation_position(
    source: Column, epoch: Column, block: Column, seed: int
) -> Column:
    """Return a block's position in an epoch's pseudorandom permutation, as a value in [0, 1)."""
    return shiftrightunsigned(
        xxhash64(lit(seed), source, epoch, block), 11
    ) * math.ldexp(1, -53)


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
