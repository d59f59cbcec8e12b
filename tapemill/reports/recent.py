"""Reports on recent activity from the minute table.

``as_of`` sets the reference time so that results are reproducible; it defaults to now.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from tapemill.columns import MEASURES
from tapemill.functions.time import HOUR, MINUTE, floor_datetime, add_micros, utc_moment
from tapemill.functions.trades import sum_or_zero
from tapemill.operators.windows import top_n_per_group

# Maximum number of symbols in a top-volume report.
MAX_TOP = 4

# Name of the watchlist used by the report service.
DEFAULT_WATCHLIST = "default"


def _in_last_minutes(n: int, as_of: datetime | None) -> Column:
    """Return a predicate matching the ``n`` complete minutes before the current minute."""
    current_minute = lit(floor_datetime(as_of, MINUTE))
    return col("bucket_ts").between(
        add_micros(current_minute, -n * MINUTE), add_micros(current_minute, -MINUTE)
    )


def in_last_hour(as_of: datetime | None) -> Column:
    """Return a predicate matching the current minute, up to ``as_of``, and the preceding 59 minutes."""
    as_of = utc_moment(as_of)
    hour_ago = add_micros(lit(floor_datetime(as_of, MINUTE)), -HOUR)
    return (col("bucket_ts") > hour_ago) & (col("bucket_ts") <= as_of)


def trade_count(
    minute_df: DataFrame, symbol: str, n: int, as_of: datetime | None = None
) -> DataFrame:
    """Return one row with the symbol's trade count over the last ``n`` complete minutes; 0 for an unknown symbol."""
    return minute_df.filter((col("symbol") == symbol) & _in_last_minutes(n, as_of)).agg(
        lit(symbol).alias("symbol"), sum_or_zero("total_trades").alias("total_trades")
    )


def lookback_totals(
    minute_df: DataFrame, lookback_minutes: Sequence[int], as_of: datetime | None = None
) -> DataFrame:
    """Compute trade count and volume for every symbol in the table over each window in ``lookback_minutes``."""
    as_of = utc_moment(as_of)
    recent_df = minute_df.filter(_in_last_minutes(max(lookback_minutes), as_of))

    def build_totals_struct(n: int) -> Column:
        aggs = [
            sum_or_zero(when(_in_last_minutes(n, as_of), col(name))).alias(name)
            for name in MEASURES
        ]
        return struct(lit(n).alias("n_minutes"), *aggs)

    return (
        recent_df.unionByName(
            minute_df.select("symbol").distinct(), allowMissingColumns=True
        )
        .groupBy("symbol")
        .agg(array(*map(build_totals_struct, lookback_minutes)).alias("lookbacks"))
        .select("symbol", inline("lookbacks"))
    )


def rank_by_volume(volumes: DataFrame, group_col: str, n: int = MAX_TOP) -> DataFrame:
    """Return the top ``n`` symbols per group by ``volume``, in the top-volume report schema."""
    ranked_df = top_n_per_group(
        volumes, [group_col], [desc("volume"), "symbol"], min(n, MAX_TOP)
    )
    return ranked_df.select(
        group_col,
        "rank",
        col("symbol").alias("cryptocurrency"),
        F.round("volume", 2).alias("total_volume"),
    )


def top_volume(
    minute_df: DataFrame,
    watchlists: DataFrame,
    n: int = MAX_TOP,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each watchlist's top ``n`` symbols by volume in the `in_last_hour` window, using 0 if none traded."""
    volumes = (
        minute_df.filter(in_last_hour(as_of))
        .groupBy("symbol")
        .agg(F.sum("trades_volume").alias("volume"))
    )
    watchlist_volumes = (
        watchlists.select("list_name", "symbol")
        .distinct()
        .join(volumes, "symbol", "left")
    )
    return rank_by_volume(
        watchlist_volumes.withColumn("volume", coalesce("volume", lit(0.0))),
        "list_name",
        n,
    )


def to_json_documents(ranking: DataFrame) -> DataFrame:
    """Serialize each watchlist in a `top_volume` ranking to a JSON ``answer`` with keys ``top1``, ``top2``, etc."""
    map_entry = struct(
        concat(lit("top"), "rank"), struct("cryptocurrency", "total_volume")
    )
    return ranking.groupBy("list_name").agg(
        F.max("rank").alias("entries"),
        min_by("cryptocurrency", "rank").alias("leader"),
        to_json(map_from_entries(sort_array(collect_list(map_entry)))).alias("answer"),
    )
