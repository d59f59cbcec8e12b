"""Common table expressions for the plans' reference queries (DuckDB, with the time zone set to UTC)."""

_ROLLUP_TABLE = """
last_{grain}_writes AS (
    SELECT symbol, bucket_ts, total_trades::BIGINT AS total_trades, trades_volume, write_id, written_at
    FROM {grain}_writes
    QUALIFY row_number() OVER (PARTITION BY symbol, bucket_ts ORDER BY written_at DESC, write_id DESC) = 1
),
{grain}_table AS (
    SELECT symbol, bucket_ts, coalesce(total_trades, 0) AS total_trades,
           coalesce(trades_volume, 0) AS trades_volume
    FROM last_{grain}_writes
)"""
MINUTE_TABLE = _ROLLUP_TABLE.format(grain="minute")
HOUR_TABLE = _ROLLUP_TABLE.format(grain="hour")

QUOTE_TABLE = """
quote_table AS (
    SELECT symbol, quote_ts,
           last(buy_price ORDER BY written_at, write_id) FILTER (buy_price IS NOT NULL) AS buy_price,
           last(sell_price ORDER BY written_at, write_id) FILTER (sell_price IS NOT NULL) AS sell_price
    FROM quote_writes
    GROUP BY ALL
)"""

COUNTABLE_TRADES = """
trades AS (
    SELECT * FROM trade_ticks
    WHERE symbol IS NOT NULL AND size IS NOT NULL AND event_ts IS NOT NULL AND isfinite(price)
)"""

PRICED_TRADES = """
trades AS (
    SELECT * FROM trade_ticks
    WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND size > 0 AND price > 0 AND isfinite(price)
)"""

# Adds each trade's lag behind the maximum event time seen as of its arrival.
LAGGED_TRADES = """
lagged AS (
    SELECT *, epoch_us(max(event_ts) OVER (ORDER BY received_at)) - epoch_us(event_ts) AS lag_us,
           lag_us >= 60000000 AS late
    FROM trades
)"""

# Requires WITH RECURSIVE.
CANONICAL_SYMBOLS = """
walks(symbol, visited, reached) AS (
    SELECT old_symbol, [old_symbol], new_symbol FROM symbol_aliases
    UNION ALL
    SELECT symbol, list_append(visited, reached), new_symbol
    FROM walks JOIN symbol_aliases ON old_symbol = reached
    WHERE NOT list_contains(visited, reached)
),
finals AS (
    SELECT symbol, arg_max(
        if(list_contains(visited, reached), list_min(visited[list_position(visited, reached):]), reached),
        len(visited)
    ) AS final
    FROM walks
    GROUP BY ALL
)"""

TOPIC_MESSAGES = """
documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS document
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
messages AS (
    SELECT *, document ->> '$.tag' AS tag, document ->> '$.data.table' AS channel,
           document ->> '$.data.action' AS feed_action,
           CASE WHEN json_type(document, '$.data.data') = 'ARRAY'
                THEN json_extract(document, '$.data.data[*]') END AS items
    FROM documents
)"""

FRAME_MESSAGES = """
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM socket_frames),
messages AS (
    SELECT *, document ->> '$.table' AS channel, document ->> '$.action' AS feed_action,
           json_extract(document, '$.data[*]') AS items
    FROM documents
)"""

# Must follow one of the two `messages` CTEs above.
MESSAGE_TRADES = """
listed AS (
    SELECT * EXCLUDE (items, document), unnest(items) AS item, generate_subscripts(items, 1)::INT AS element_no
    FROM messages
),
elements AS (
    SELECT *, item ->> '$.symbol' AS symbol, item ->> '$.side' AS side,
           CASE WHEN json_type(item, '$.id') LIKE '%BIGINT' THEN try_cast(item ->> '$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(item, '$.size') LIKE '%BIGINT'
                THEN try_cast(item ->> '$.size' AS INT) END AS size,
           CASE WHEN json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (item ->> '$.price')::DOUBLE END AS price,
           CASE WHEN (item ->> '$.timestamp') LIKE '____-__-_____:__%'
                THEN try_cast(item ->> '$.timestamp' AS TIMESTAMPTZ) END AS event_ts
    FROM listed
),
flat_trades AS (
    SELECT * FROM elements
    WHERE channel <> 'instrument' AND feed_action = 'insert' AND size IS NOT NULL AND price IS NOT NULL
),
trades AS (SELECT * FROM flat_trades WHERE symbol IS NOT NULL AND event_ts IS NOT NULL)"""

TOPIC_TRADES = f"{TOPIC_MESSAGES},{MESSAGE_TRADES}"

_ROLLUP = """
SELECT symbol, date_trunc('{grain}', event_ts) AS bucket_ts, count(*) AS total_trades,
       sum(size * price) AS trades_volume
FROM trades
GROUP BY ALL"""
MINUTE_ROLLUP = _ROLLUP.format(grain="minute")
HOUR_ROLLUP = _ROLLUP.format(grain="hour")
