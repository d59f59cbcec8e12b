"""Reconstruct the store's tables from their write logs.

Filters on a table's key are pushed down through these aggregations to the log scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from tapemill.columns import MEASURES, QUOTE_KEY, QUOTE_PRICES, ROLLUP_KEY, WRITE_ORDER
from tapemill.operators.keyed import keep_max_row, merge_by_key

LAST_WRITE_WINS = keep_max_row(*WRITE_ORDER, *MEASURES)


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each rollup key, even if its totals are lower or null."""
    widened = writes.withColumn("total_trades", col("total_trades").cast("bigint"))
    return merge_by_key(widened, ROLLUP_KEY, LAST_WRITE_WINS)


def to_totals(rollup: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the rollup key, measures and ``extra_cols`` for reporting, replacing null measures with 0."""
    return rollup.select(
        *ROLLUP_KEY,
        *(coalesce(name, lit(0)).alias(name) for name in MEASURES),
        *extra_cols,
    )


def build_rollup_table(writes: DataFrame) -> DataFrame:
    """Build the current rollup totals from a write log."""
    return to_totals(get_latest_writes(writes))


def build_quote_table(writes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each side's latest non-null price per symbol and quote timestamp, plus any ``extra_aggs``."""
    # Keys are never null, but filtering explicitly stops a downstream join from inferring this filter on only one
    # branch of its plan, which would prevent Spark from reusing the shuffle exchange across branches.
    non_null_writes = writes.filter(
        col("symbol").isNotNull() & col("quote_ts").isNotNull()
    )
    return merge_by_key(
        non_null_writes,
        QUOTE_KEY,
        lambda: [*map(_last_price, QUOTE_PRICES), *extra_aggs],
    )


def get_latest_quotes(writes: DataFrame) -> DataFrame:
    """Return each symbol's latest `build_quote_table` row, shuffling one row per symbol instead of the full table."""
    price_aggs = [_last_price(name, "quote_ts") for name in QUOTE_PRICES]
    return writes.groupBy("symbol").agg(
        F.max("quote_ts").alias("quote_ts"), *price_aggs
    )


def _last_price(price: str, *first_by: str) -> Column:
    return max_by(price, struct(*first_by, col(price).isNotNull(), *WRITE_ORDER)).alias(
        price
    )
