"""Reconstruct the response the store could have served for each request, using only writes up to the request time.

No step shuffles one row per (request, key) pair. Trade count and price requests are scanned on a shared timeline
with the writes. For the other reports, each row version has a validity interval and is joined to the requests in
that interval within the task that writes or aggregates their responses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tapemill.columns import MEASURES, QUOTE_PRICES, ROLLUP_KEY, WRITE_ORDER
from tapemill.files.scratch import materialize
from tapemill.functions.time import (
    HOUR,
    MINUTE,
    floor_timestamp,
    micros_between,
    period_index,
    add_micros,
)
from tapemill.functions.trades import sum_or_zero, rollup_total_aggs
from tapemill.operators.blocks import assign_blocks
from tapemill.operators.intervals import (
    SEGMENT,
    explode_point_segments,
    is_segment_before,
    explode_interval_segments,
)
from tapemill.operators.joins import as_of_scan, fit_timeline_partitioner
from tapemill.operators.scan import (
    lead_value,
    lag_value,
    running_max,
    running_total,
    scan,
)
from tapemill.operators.spans import interval_join
from tapemill.operators.windows import top_n_per_group
from tapemill.reports.recent import DEFAULT_WATCHLIST, MAX_TOP
from tapemill.reports.routes import matches_route, filter_requests_by_route
from tapemill.store.write_logs import to_totals

_REQUEST_COLUMNS = ("request_id", "requested_at")
_JOIN_TIME_COLUMNS = {"probe_ts": "requested_at", "fact_ts": "written_at"}


def reconstruct_responses(
    requests: DataFrame,
    minute_writes: DataFrame,
    hour_writes: DataFrame,
    quote_writes: DataFrame,
    watchlists: DataFrame,
    list_name: str = DEFAULT_WATCHLIST,
) -> DataFrame:
    """Return the response rows for every valid request. Writes at exactly the request time are visible to it.

    ``age_us`` is the time since the latest write contributing to a row, or null if there was none. Empty sums are
    0, and columns that do not apply to a route are null.
    """
    minute_versions = materialize(_build_versions(minute_writes))
    hour_versions = _build_versions(hour_writes)
    symbols = watchlists.filter(col("list_name") == list_name).select("symbol")
    responses = (
        _answer_trade_counts(
            filter_requests_by_route(requests, "trade_count"), minute_versions
        ),
        _answer_top_volumes(
            filter_requests_by_route(requests, "top_volume").filter(col("n") > 0),
            minute_versions,
            symbols,
        ),
        _answer_prices(filter_requests_by_route(requests, "price"), quote_writes),
        _answer_hourly_reports(requests, hour_versions),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), responses
    )
    age = micros_between("newest_write", "requested_at").alias("age_us")
    return combined.select(
        "request_id", *ROLLUP_KEY, "rank", *MEASURES, *QUOTE_PRICES, age
    )


def _build_versions(writes: DataFrame) -> DataFrame:
    """Return each write's totals, its ``replaced_at`` time (if any) and the key's trade count delta, ``change``.

    A write that is a duplicate or loses a tie-break is replaced at its own timestamp, so no request sees it.
    """
    trade_count = coalesce("total_trades", lit(0))
    # Wrap the symbol in a struct so that a null symbol is still a valid scan key.
    keyed = writes.filter(
        col("written_at").isNotNull() & col("bucket_ts").isNotNull()
    ).withColumns(
        {"symbol": struct("symbol"), "total_trades": col("total_trades").cast("bigint")}
    )
    scans = {
        "before": lag_value(trade_count),
        "replaced_at": lead_value(col("written_at")),
    }
    scanned = scan(
        assign_blocks(keyed, WRITE_ORDER),
        ["bucket_ts", "symbol"],
        [*WRITE_ORDER, *MEASURES],
        **scans,
    )
    with_deltas = scanned.withColumns(
        {
            "symbol": col("symbol.symbol"),
            "change": trade_count - coalesce("before", lit(0)),
        }
    )
    return to_totals(with_deltas, "written_at", "replaced_at", "change")


def _clip_to_report_window(
    versions: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Clip each version's validity interval to its key's report window, dropping empty intervals."""
    bounds = greatest("written_at", start).alias("since"), least(
        "replaced_at", end
    ).alias("until")
    return versions.select(*ROLLUP_KEY, *MEASURES, "written_at", *bounds).filter(
        col("since") < col("until")
    )


def _join_visible_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each request to every version whose validity interval contains the request time."""
    return interval_join(
        requests, versions, probe_ts="requested_at", start="since", end="until"
    )


def _answer_trade_counts(requests: DataFrame, minute_versions: DataFrame) -> DataFrame:
    """Sum each requested minute range from a segment tree's running totals, in O(log n) steps for length n."""
    bucket_index = _half_minute_index(col("bucket_ts"))
    min_index, max_index = (
        bound or 0
        for bound in minute_versions.agg(
            F.min(bucket_index), F.max(bucket_index)
        ).first()
    )
    max_level = (max_index - min_index + 1).bit_length() - 1
    current_index = 2 * period_index("requested_at", MINUTE)
    segment = struct("symbol", *SEGMENT).alias("segment")
    start = greatest(current_index - 2 * col("n").cast("bigint"), lit(min_index))
    end = least(_range_end("requested_at"), lit(max_index + 1))

    ranges = requests.withColumns({"start": start, "end": end})
    probes = materialize(
        explode_interval_segments(ranges, "start", "end", max_level).select(
            *_REQUEST_COLUMNS, "symbol", segment
        )
    )
    deltas = _segment_deltas(
        minute_versions.withColumn("at", bucket_index), max_level
    ).select(segment, "written_at", "change")
    partitioner = fit_timeline_partitioner(probes, "requested_at", deltas, "written_at")
    scans = {
        "trades": running_total(col("change")),
        "written": running_max(col("written_at")),
    }
    return (
        as_of_scan(
            probes, deltas, "segment", blocks=partitioner, **_JOIN_TIME_COLUMNS, **scans
        )
        .unionByName(requests, allowMissingColumns=True)
        .groupBy(*_REQUEST_COLUMNS, "symbol")
        .agg(
            sum_or_zero("trades").alias("total_trades"),
            F.max("written").alias("newest_write"),
        )
    )


def _segment_deltas(minute_versions: DataFrame, max_level: int) -> DataFrame:
    """Return the trade count deltas for each segment.

    No request queries a segment before it ends, so all writes up to then are pre-aggregated into one delta before
    the shuffle. A write remains a separate row only at the tree levels where it arrived late.
    """
    deltas = explode_point_segments(minute_versions, "at", max_level).select(
        "symbol", *SEGMENT, "written_at", "change"
    )
    is_late = is_segment_before(_range_end("written_at"))
    aggs = F.max("written_at").alias("written_at"), F.sum("change").alias("change")
    return deltas.filter(is_late).unionByName(
        materialize(deltas.filter(~is_late).groupBy("symbol", *SEGMENT).agg(*aggs))
    )


def _range_end(ts: str) -> Column:
    """Return the exclusive range end: the first `_half_minute_index` too recent to be counted at ``ts``."""
    return 2 * period_index(ts, MINUTE) - 1


def _half_minute_index(ts: Column) -> Column:
    """Index a minute's exact start (even) and its remainder (odd), so a range can end exactly on a minute boundary."""
    return 2 * period_index(ts, MINUTE) + (ts != floor_timestamp(ts, MINUTE)).cast(
        "int"
    )


def _answer_top_volumes(
    requests: DataFrame, minute_versions: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return the top N watchlist symbols by volume for each request.

    Volumes are summed key by key, because differencing running totals would add floating-point error and break ties.
    """
    # A row expires at the first minute boundary at least one hour after its bucket timestamp.
    expires_at = floor_timestamp(add_micros("bucket_ts", HOUR + MINUTE - 1), MINUTE)
    clipped = _clip_to_report_window(
        minute_versions.join(symbols, "symbol", "left_semi"),
        col("written_at"),
        expires_at,
    )
    visible_rows = _join_visible_versions(requests, clipped)

    with_symbols = requests.withColumn(
        "symbols", symbols.agg(collect_set("symbol")).scalar()
    )
    volumes = (
        visible_rows.unionByName(
            with_symbols.select(*requests.columns, explode("symbols").alias("symbol")),
            allowMissingColumns=True,
        )
        .groupBy(*_REQUEST_COLUMNS, "n", "symbol")
        .agg(
            sum_or_zero("trades_volume").alias("volume"),
            F.max("written_at").alias("newest_write"),
        )
    )
    ranked = top_n_per_group(
        volumes, ["request_id"], [desc("volume"), "symbol"], MAX_TOP
    ).filter("rank <= n")
    return ranked.select(
        *_REQUEST_COLUMNS,
        "symbol",
        "rank",
        F.round("volume", 2).alias("trades_volume"),
        "newest_write",
    )


def _answer_prices(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each side's latest price as of each request, ordered by quote time, non-null price, then write order."""
    scans = {
        f"standing_{price}": running_max(
            struct("quote_ts", col(price).isNotNull(), *WRITE_ORDER, price)
        )
        for price in QUOTE_PRICES
    }
    latest_quote = running_max(struct("quote_ts", "written_at"))
    partitioner = fit_timeline_partitioner(
        requests, "requested_at", writes, "written_at"
    )
    scanned = as_of_scan(
        requests,
        writes,
        "symbol",
        blocks=partitioner,
        newest=latest_quote,
        **_JOIN_TIME_COLUMNS,
        **scans,
    )
    prices = (f"standing_{price}.{price}" for price in QUOTE_PRICES)
    return scanned.select(
        *_REQUEST_COLUMNS,
        "symbol",
        *prices,
        col("newest.written_at").alias("newest_write"),
    )


def _answer_hourly_reports(requests: DataFrame, hour_versions: DataFrame) -> DataFrame:
    """Answer the six-hour and twelve-hour report requests.

    Once an hour ends, its rows are visible for twelve hours in market totals and six hours in per-symbol reports.
    """
    hour_end = add_micros(floor_timestamp("bucket_ts", HOUR), HOUR)
    versions_12h = materialize(
        _clip_to_report_window(hour_versions, hour_end, add_micros(hour_end, 12 * HOUR))
    )
    versions_6h = versions_12h.withColumn(
        "until", least("until", add_micros(hour_end, 6 * HOUR))
    )

    is_trades_request = matches_route("trades_6h")
    is_volume_request = matches_route("volume_6h")
    requests_6h = requests.filter(is_trades_request | is_volume_request).select(
        *_REQUEST_COLUMNS, is_trades_request.alias("for_trades")
    )
    by_symbol = _join_visible_versions(requests_6h, versions_6h).select(
        *_REQUEST_COLUMNS,
        *ROLLUP_KEY,
        when(col("for_trades"), col("total_trades")).alias("total_trades"),
        when(~col("for_trades"), col("trades_volume")).alias("trades_volume"),
        col("written_at").alias("newest_write"),
    )
    market_totals = (
        _join_visible_versions(
            filter_requests_by_route(requests, "total_12h"), versions_12h
        )
        .groupBy(*_REQUEST_COLUMNS, "bucket_ts")
        .agg(*rollup_total_aggs(), F.max("written_at").alias("newest_write"))
    )
    return by_symbol.unionByName(market_totals, allowMissingColumns=True)
