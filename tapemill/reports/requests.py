"""Batch point-in-time responses for a request log, each computed as of its request timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tapemill.columns import MEASURES
from tapemill.files.scratch import materialize
from tapemill.functions.time import HOUR, MINUTE, floor_timestamp, add_micros
from tapemill.functions.trades import sum_or_zero, rollup_total_aggs
from tapemill.operators.blocks import BlockPartitioner
from tapemill.operators.joins import as_of_join, as_of_sum
from tapemill.reports.hourly import explode_report_hours
from tapemill.reports.recent import DEFAULT_WATCHLIST, rank_by_volume
from tapemill.reports.routes import matches_route, filter_requests_by_route


def answer_trade_counts(requests: DataFrame, minute_rollups: DataFrame) -> DataFrame:
    """Answer each last-N-minutes request as the difference of two running totals, regardless of the size of N."""
    count_requests = filter_requests_by_route(
        requests, "trade_count"
    ).withColumnRenamed("n", "n_minutes")
    current_minute = floor_timestamp("requested_at", MINUTE)
    sign = col("sign")
    upper_bound = add_micros(current_minute, -MINUTE)
    lower_bound = least(
        add_micros(current_minute, -col("n_minutes").cast("bigint") * MINUTE - 1),
        upper_bound,
    )
    bounds = count_requests.withColumn("sign", explode(lit([-1, 1]))).withColumn(
        "until", when(sign > 0, upper_bound).otherwise(lower_bound)
    )
    counts = materialize(minute_rollups.select("symbol", "bucket_ts", "total_trades"))
    return (
        as_of_sum(
            bounds,
            counts,
            "symbol",
            probe_ts="until",
            fact_ts="bucket_ts",
            measures=["total_trades"],
        )
        .groupBy("request_id", "symbol", "n_minutes")
        .agg(F.sum(sign * col("total_trades")).alias("total_trades"))
    )


def answer_prices(
    requests: DataFrame, quotes: DataFrame, partitioner: BlockPartitioner | None = None
) -> DataFrame:
    """Answer each price request with the latest quote as of the request time, or ``status`` 404 if none exists."""
    price_requests = filter_requests_by_route(requests, "price")
    joined = as_of_join(
        price_requests,
        quotes,
        "symbol",
        probe_ts="requested_at",
        fact_ts="quote_ts",
        blocks=partitioner,
    )
    status = when(col("quote_ts").isNull(), 404).otherwise(200)
    return joined.select(
        "request_id",
        "symbol",
        status.alias("status"),
        "quote_ts",
        "buy_price",
        "sell_price",
    )


def answer_top_volumes(
    requests: DataFrame,
    minute_rollups: DataFrame,
    watchlists: DataFrame,
    list_name: str = DEFAULT_WATCHLIST,
) -> DataFrame:
    """Answer each top-volume request.

    Requests that see the same minute rollup rows share a snapshot (the ``view`` column), which is ranked only once.
    """
    watchlist_symbols = watchlists.filter(col("list_name") == list_name).select(
        "symbol"
    )
    watchlist_rollups = materialize(
        minute_rollups.join(watchlist_symbols, "symbol", "left_semi")
    )
    top_requests = _assign_snapshots(
        filter_requests_by_route(requests, "top_volume").filter(col("n") > 0),
        watchlist_rollups,
    )
    snapshots = top_requests.select("view").distinct()

    minute_offsets = explode(sequence(lit(0).cast("bigint"), lit(HOUR // MINUTE)))
    visible_rows = (
        watchlist_rollups.withColumn("later", minute_offsets)
        .withColumn(
            "minute",
            add_micros(floor_timestamp("bucket_ts", MINUTE), col("later") * MINUTE),
        )
        .join(snapshots.withColumn("minute", floor_timestamp("view", MINUTE)), "minute")
        .filter(
            (col("bucket_ts") > add_micros("minute", -HOUR))
            & (col("bucket_ts") <= col("view"))
        )
    )
    with_symbols = snapshots.withColumn(
        "symbols", watchlist_symbols.agg(collect_set("symbol")).scalar()
    )
    volumes = (
        visible_rows.unionByName(
            with_symbols.select("view", explode("symbols").alias("symbol")),
            allowMissingColumns=True,
        )
        .groupBy("view", "symbol")
        .agg(sum_or_zero("trades_volume").alias("volume"))
    )
    return (
        top_requests.join(rank_by_volume(volumes, "view"), "view")
        .filter(col("rank") <= col("n"))
        .select("request_id", "rank", "cryptocurrency", "total_volume")
    )


def _assign_snapshots(requests: DataFrame, minute_rollups: DataFrame) -> DataFrame:
    """Assign each request a snapshot timestamp, ``view``.

    This is the start of the request's minute, unless the request can see unaligned rows within that minute. In that
    case it is the earlier of the request time and the minute's last row timestamp.
    """
    bucket_minute = floor_timestamp("bucket_ts", MINUTE)
    unaligned_bounds = (
        minute_rollups.filter(col("bucket_ts") != bucket_minute)
        .groupBy(bucket_minute.alias("minute"))
        .agg(
            F.min("bucket_ts").alias("first_stamp"),
            F.max("bucket_ts").alias("last_stamp"),
        )
    )
    includes_unaligned = col("requested_at") >= col("first_stamp")
    return (
        requests.withColumn("minute", floor_timestamp("requested_at", MINUTE))
        .join(unaligned_bounds, "minute", "left")
        .withColumn(
            "view",
            when(includes_unaligned, least("requested_at", "last_stamp")).otherwise(
                col("minute")
            ),
        )
        .select("request_id", "n", "view")
    )


def answer_market_totals(requests: DataFrame, hour_rollups: DataFrame) -> DataFrame:
    """Answer each twelve-hour request with one row of market totals per hour that had trades."""
    total_requests = filter_requests_by_route(requests, "total_12h").withColumn(
        "report_hour", floor_timestamp("requested_at", HOUR)
    )
    market_totals = explode_report_hours(
        hour_rollups.groupBy("bucket_ts").agg(*rollup_total_aggs()), 12
    )
    return total_requests.join(market_totals, "report_hour").select(
        "request_id", col("bucket_ts").alias("hour_start"), *MEASURES
    )


def answer_symbol_hours(requests: DataFrame, hour_rollups: DataFrame) -> DataFrame:
    """Compute the two six-hour reports once per ``report_hour`` in which either was requested.

    A response has six rows per symbol and is constant within the hour, so requests are counted rather than
    answered individually.
    """
    is_trades_request = matches_route("trades_6h")
    is_volume_request = matches_route("volume_6h")
    request_counts = (
        requests.filter(is_trades_request | is_volume_request)
        .groupBy(floor_timestamp("requested_at", HOUR).alias("report_hour"))
        .agg(
            count_if(is_trades_request).alias("trade_requests"),
            count_if(is_volume_request).alias("volume_requests"),
        )
    )
    return request_counts.join(
        explode_report_hours(hour_rollups, 6), "report_hour"
    ).select(
        *request_counts.columns,
        "symbol",
        col("bucket_ts").alias("hour_start"),
        *MEASURES,
    )
