"""Key, sort-order and measure columns shared by the market data tables."""

# Columns required to aggregate a trade into a rollup.
TRADE_COLUMNS = ("symbol", "event_ts", "size", "price")
# All fills of an order share an event time, so the archive's tick id breaks ties.
TRADE_ORDER = ("event_ts", "tick_id")
DELIVERY_ORDER = ("received_at", "tick_id")

# `bucket_ts` is the start of the rollup row's minute, hour or day.
ROLLUP_KEY = ("symbol", "bucket_ts")
MEASURES = ("total_trades", "trades_volume")

QUOTE_KEY = ("symbol", "quote_ts")
QUOTE_PRICES = ("buy_price", "sell_price")

# Sort order for last-write-wins resolution of writes to the same key.
WRITE_ORDER = ("written_at", "write_id")
