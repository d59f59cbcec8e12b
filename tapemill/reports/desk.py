"""Serve individual report requests from a store, reading only the date partitions each request needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, max_by

from tapemill.columns import MEASURES, QUOTE_KEY, QUOTE_PRICES
from tapemill.functions.time import DAY, HOUR, MINUTE, utc_moment
from tapemill.reports import hourly, recent
from tapemill.store.keyed_table import KeyedTable
from tapemill.store.market_store import MarketStore, create_symbols_df
from tapemill.store.write_logs import to_totals


class ReportService:
    """Serve the six reports from ``store`` at time ``as_of`` (default: now), with one method per route.

    The top-volume report ranks the symbols in ``watchlist``, which defaults to the store's watchlist. If that is
    also empty, it ranks all symbols traded in the last hour.
    """

    def __init__(
        self,
        store: MarketStore,
        watchlist: Sequence[str] | None = None,
        as_of: datetime | None = None,
    ):
        self.store = store
        self.watchlist = watchlist
        self.as_of = utc_moment(as_of)

    def trade_count(self, symbol: str, n: int) -> DataFrame:
        return recent.trade_count(
            self._recent(self.store.minutes, n * MINUTE), symbol, n, self.as_of
        )

    def top_volume(self, n: int) -> DataFrame:
        minute_df = self._recent(self.store.minutes, HOUR)
        watchlist = self._watched().withColumn(
            "list_name", lit(recent.DEFAULT_WATCHLIST)
        )
        return recent.top_volume(minute_df, watchlist, n, self.as_of).drop("list_name")

    def price(self, symbol: str) -> DataFrame:
        """Return the symbol's latest quote, if any. Older partitions are scanned only if the latest has no match."""
        quote_table = self.store.quotes
        symbol_quotes = quote_table.read(quote_table.days()[-1:]).filter(
            col("symbol") == symbol
        )
        if symbol_quotes.isEmpty():
            symbol_quotes = quote_table.read().filter(col("symbol") == symbol)
        return (
            symbol_quotes.orderBy(desc("quote_ts"))
            .limit(1)
            .select(*QUOTE_KEY, *QUOTE_PRICES)
        )

    def trades_6h(self) -> DataFrame:
        return hourly.trades_by_hour(
            self._recent(self.store.hours, 6 * HOUR), self.as_of
        )

    def volume_6h(self) -> DataFrame:
        return hourly.volume_by_hour(
            self._recent(self.store.hours, 6 * HOUR), self.as_of
        )

    def total_12h(self) -> DataFrame:
        return hourly.market_totals(
            self._recent(self.store.hours, 12 * HOUR), self.as_of
        )

    def all_answers(
        self, n_minutes: int, top_n: int, symbol: str | None = None
    ) -> DataFrame:
        """Return all six responses, labeled by ``route``. Per-symbol routes default to every watchlist symbol."""
        symbols = (
            self._watched()
            if symbol is None
            else create_symbols_df(self.store.spark, [symbol])
        )
        totals = recent.lookback_totals(
            self._recent(self.store.minutes, n_minutes * MINUTE),
            [n_minutes],
            self.as_of,
        )
        quotes = self.store.quotes.read().join(symbols, "symbol", "left_semi")
        prices = quotes.groupBy("symbol").agg(
            *(max_by(name, "quote_ts").alias(name) for name in QUOTE_PRICES)
        )
        responses = {
            "trade_count": symbols.join(
                totals.select("symbol", "total_trades"), "symbol", "left"
            ).fillna(0),
            "top_volume": self.top_volume(top_n).toDF(
                "rank", "symbol", "trades_volume"
            ),
            "price": symbols.join(prices, "symbol", "left"),
            "trades_6h": self.trades_6h(),
            "volume_6h": self.volume_6h(),
            "total_12h": self.total_12h(),
        }
        labeled_dfs = (
            df.withColumn("route", lit(route)) for route, df in responses.items()
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
        )
        return combined_df.select(
            "route", "symbol", "hour_start", "rank", *MEASURES, *QUOTE_PRICES
        )

    def _watched(self) -> DataFrame:
        if self.watchlist is not None:
            return create_symbols_df(self.store.spark, self.watchlist)
        if not self.store.watchlist.is_empty():
            return self.store.watchlist.read()
        return (
            self._recent(self.store.minutes, HOUR)
            .filter(recent.in_last_hour(self.as_of))
            .select("symbol")
            .distinct()
        )

    def _recent(self, table: KeyedTable, lookback_us: int) -> DataFrame:
        end_date = self.as_of.date()
        start_date = date.fromordinal(
            max(1, end_date.toordinal() - lookback_us // DAY - 1)
        )
        return to_totals(table.read(table.days(start_date, end_date)))
