"""The market data store used by reports: a minute table, an hour table, a quote table and a watchlist."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, struct, when

from tapemill.columns import QUOTE_KEY, ROLLUP_KEY
from tapemill.files.location import Location
from tapemill.functions.time import utc_moment
from tapemill.operators.keyed import keep_max_row
from tapemill.store.keyed_table import KeyedTable, IdempotencyToken, TableSpec
from tapemill.store.write_logs import LAST_WRITE_WINS, build_quote_table

_ROLLUP_SCHEMA = (
    "symbol string, bucket_ts timestamp, total_trades bigint, trades_volume double, write_id bigint,"
    " written_at timestamp"
)

MINUTES = TableSpec(
    "minutes", _ROLLUP_SCHEMA, ROLLUP_KEY, (LAST_WRITE_WINS,), dated_by="bucket_ts"
)
HOURS = TableSpec(
    "hours", _ROLLUP_SCHEMA, ROLLUP_KEY, (LAST_WRITE_WINS,), dated_by="bucket_ts"
)

# Each side of a quote has its own write timestamp, which is null when the price is null. The last write therefore
# wins per side, a null never overwrites a price, and timestamp ties are broken by the highest price.
QUOTES = TableSpec(
    "quotes",
    "symbol string, quote_ts timestamp, buy_price float, sell_price float, buy_written_at timestamp,"
    " sell_written_at timestamp",
    QUOTE_KEY,
    (
        keep_max_row("buy_written_at", "buy_price"),
        keep_max_row("sell_written_at", "sell_price"),
    ),
    dated_by="quote_ts",
    newest_first=True,
)

WATCHLIST = TableSpec("watchlist", "symbol string", ("symbol",))

# Symbol, timestamp, buy price and sell price.
Quote = tuple[str, datetime, float, float]


class MarketStore:
    """The keyed tables under ``root``. Missing tables are created; existing ones are left unchanged."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.minutes = KeyedTable(spark, root, MINUTES)
        self.hours = KeyedTable(spark, root, HOURS)
        self.quotes = KeyedTable(spark, root, QUOTES)
        self.watchlist = KeyedTable(spark, root, WATCHLIST)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> MarketStore:
        """Open an existing store. A mistyped ``root`` raises instead of creating an empty store that reports zeros."""
        if not any(
            (Location(spark, root) / spec.name).exists()
            for spec in (MINUTES, HOURS, QUOTES)
        ):
            raise FileNotFoundError(f"there is no store at {root}")
        return cls(spark, root)

    def watch(self, symbols: DataFrame) -> None:
        """Overwrite the watchlist used by the top-volume report with the distinct ``symbol`` values."""
        self.watchlist.replace(None, symbols.select("symbol").distinct())

    def load_quote_log(self, writes: DataFrame) -> None:
        """Upsert the final state of each quote in a write log.

        Write timestamps are preserved, so an old log never overwrites a newer price. Future ones are capped at now.
        """
        written_at = least("written_at", lit(utc_moment()))
        written_at_aggs = [
            F.max(when(col(f"{side}_price").isNotNull(), written_at)).alias(
                f"{side}_written_at"
            )
            for side in ("buy", "sell")
        ]
        self.quotes.upsert_distinct(build_quote_table(writes, *written_at_aggs))

    def enter_quotes(
        self, quotes: Iterable[Quote], token: IdempotencyToken | None = None
    ) -> None:
        """Upsert manually entered quotes, overwriting both prices for each key."""
        rows = [
            struct(
                lit(symbol).alias("symbol"),
                lit(utc_moment(quote_ts)).alias("quote_ts"),
                lit(float(buy_price)).alias("buy_price"),
                lit(float(sell_price)).alias("sell_price"),
            )
            for symbol, quote_ts, buy_price, sell_price in quotes
        ]
        if rows:
            self.quotes.upsert(
                to_quote_writes(self.spark.tvf.inline(array(*rows))), token
            )


def create_symbols_df(spark: SparkSession, symbols: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct ``symbol``. Intended for short lists."""
    return spark.tvf.explode(lit(sorted(set(symbols))).cast("array<string>")).toDF(
        "symbol"
    )


def to_rollup_writes(
    totals: DataFrame, written_at: datetime | None = None
) -> DataFrame:
    """Add write metadata to rollup rows so that they supersede all writes before ``written_at`` (default: now)."""
    return totals.withColumns(
        {"write_id": lit(0), "written_at": lit(utc_moment(written_at))}
    )


def to_quote_writes(quotes: DataFrame, written_at: datetime | None = None) -> DataFrame:
    """Set the write timestamp of each non-null quote price to ``written_at`` (default: now)."""
    write_ts = lit(utc_moment(written_at))
    return quotes.withColumns(
        {
            f"{side}_written_at": when(col(f"{side}_price").isNotNull(), write_ts)
            for side in ("buy", "sell")
        }
    )
