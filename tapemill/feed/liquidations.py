"""Deduplicate liquidations, which every subscribed connection reports, and measure their market impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, struct, when

from tapemill.feed.messages import LIQUIDATION, extract_inserted_elements
from tapemill.files.scratch import materialize
from tapemill.functions.time import MINUTE, add_micros
from tapemill.operators.joins import as_of_sum

# Element schema for the liquidation channel.
_ELEMENT_FIELDS = {
    "orderID": "string",
    "symbol": "string",
    "side": "string",
    "price": "double",
    "leavesQty": "bigint",
}


def extract_liquidation_reports(records: DataFrame) -> DataFrame:
    """Return every liquidation report in the topic, including duplicates."""
    return (
        extract_inserted_elements(records, [LIQUIDATION], _ELEMENT_FIELDS)
        .select("appended_at", "msg_id", "element_no", "tag", "element.*")
        .withColumnsRenamed({"orderID": "order_ref", "leavesQty": "leaves_qty"})
        .filter(col("order_ref").isNotNull())
    )


def deduplicate_liquidations(records: DataFrame) -> DataFrame:
    """Return each liquidation's earliest report, with counts of reports (``sightings``) and ``connections``."""
    detail_columns = ("symbol", "side", "price", "leaves_qty")
    first_report = F.min(struct("appended_at", "msg_id", "element_no", *detail_columns))
    return (
        extract_liquidation_reports(records)
        .groupBy("order_ref")
        .agg(
            first_report["appended_at"].alias("first_seen"),
            *(first_report[name].alias(name) for name in detail_columns),
            count("*").alias("sightings"),
            count_distinct("tag").alias("connections"),
        )
    )


def aggregate_trades_around_liquidations(
    records: DataFrame, trades: DataFrame, window: int = 5 * MINUTE
) -> DataFrame:
    """Compute the symbol's trade count and total size before and after each liquidation's first report.

    Each range is ``window`` microseconds long. Trades at exactly the report time count as after.
    """
    liquidations = materialize(
        extract_liquidation_reports(records)
        .filter(col("symbol").isNotNull())
        .groupBy("order_ref", "symbol")
        .agg(F.min("appended_at").alias("first_seen"))
    )
    # The two ranges are half-open, so take the as-of sum one microsecond before each of their three boundaries.
    boundaries = liquidations.withColumn("edge", explode(lit([-1, 0, 1]))).withColumn(
        "until", add_micros("first_seen", col("edge").cast("bigint") * window - 1)
    )
    measures = ("trades", "size")
    trade_facts = trades.select(
        "tick_id", "symbol", "event_ts", lit(1).alias("trades"), "size"
    )
    totals = as_of_sum(
        boundaries,
        trade_facts,
        "symbol",
        probe_ts="until",
        fact_ts="event_ts",
        measures=measures,
    )

    def sum_range(measure: str, start: int) -> Column:
        sign = when(col("edge") == start, -1).when(col("edge") == start + 1, 1)
        return F.sum(sign * col(measure))

    starts = {"before": -1, "after": 0}
    sums = [
        sum_range(name, start).alias(f"{name}_{period}")
        for period, start in starts.items()
        for name in measures
    ]
    return totals.groupBy(*liquidations.columns).agg(*sums)
