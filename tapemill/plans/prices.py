"""Price analytics over the trade archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapemill.market import alerts, backtest, prices, symbols
from tapemill.plans.common import read_archived_prices
from tapemill.plans.common_sql import PRICED_TRADES


def price_outliers(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Return trades whose relative deviation from the symbol's hourly median price exceeds ``tolerance``.

    These outliers would distort volumes and candles. Uses the exact median and skips hours with fewer than five trades.
    """
    return prices.find_price_outliers(read_archived_prices(spark, data_dir), tolerance)


PRICE_OUTLIERS_SQL = f"""
WITH {PRICED_TRADES}
SELECT tick_id, symbol, price, median(price) OVER same_hour AS median_price, price / median_price - 1 AS deviation
FROM trades
WINDOW same_hour AS (PARTITION BY symbol, date_trunc('hour', event_ts))
QUALIFY count(*) OVER same_hour >= 5 AND abs(deviation) > 0.05
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per symbol and hour.

    Volatility is the square root of the sum of squared log returns between consecutive trades. It is not annualized.
    """
    return prices.compute_hourly_volatility(read_archived_prices(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {PRICED_TRADES},
returns AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY event_ts, tick_id)) AS r FROM trades
)
SELECT symbol, date_trunc('hour', event_ts) AS hour_start, count(*) AS n_returns, sqrt(sum(r * r)) AS volatility
FROM returns
WHERE r IS NOT NULL
GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown over its full history, as a risk metric.

    Returns one row per symbol with the peak and trough. Outliers are not removed; use `price_outliers` to find them.
    """
    return prices.compute_max_drawdowns(read_archived_prices(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {PRICED_TRADES},
peaks AS (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_ts, tick_id) AS peak FROM trades)
SELECT symbol, 1 - price / peak AS max_drawdown, peak AS peak_price, price AS trough_price, event_ts AS trough_ts
FROM peaks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - price / peak DESC, event_ts, tick_id) = 1
"""


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's minute closes with fast and slow exponential moving averages (EMAs) as trend indicators.

    The EMAs span 12 and 26 periods and are seeded with the first close. Minutes without trades are skipped.
    """
    return prices.compute_close_emas(read_archived_prices(spark, data_dir))


def price_move_alerts(
    spark: SparkSession, data_dir: str, move: float = 0.01
) -> DataFrame:
    """Return trades where the relative price change since the previous alert reaches the ``move`` threshold.

    The reference price starts at the first price of each symbol and day. Each alert resets it to the alert's price, so
    a jump of any size triggers a single alert.
    """
    return alerts.detect_price_moves(read_archived_prices(spark, data_dir), move)


_CORRELATIONS = """
closes AS (
    SELECT symbol, date_trunc('hour', event_ts) AS hour, last(price ORDER BY event_ts, tick_id) AS price
    FROM trades
    GROUP BY ALL
),
returns AS (
    SELECT c.symbol, c.hour, ln(c.price / earlier.price) AS r
    FROM closes c JOIN closes earlier ON earlier.symbol = c.symbol AND earlier.hour = c.hour - INTERVAL 1 HOUR
),
correlations AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol
)"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of hourly returns between symbols.

    Returns one row per pair with at least five overlapping hours of returns. The correlation is null if either series
    is constant.
    """
    return symbols.compute_return_correlations(read_archived_prices(spark, data_dir))


RETURN_CORRELATION_SQL = f"WITH {PRICED_TRADES}, {_CORRELATIONS} SELECT * FROM correlations WHERE n_hours >= 5"


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with correlated returns to identify shared risk exposure.

    Groups are the connected components of a graph linking symbols with a correlation of at least 0.7 over twelve or
    more overlapping hours. Returns one row per symbol; each group is labeled with its lexicographically first symbol.
    """
    return symbols.group_correlated_symbols(read_archived_prices(spark, data_dir))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {PRICED_TRADES}, {_CORRELATIONS},
links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM correlations
    WHERE n_hours >= 12 AND correlation >= 0.7
),
reachable(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM trades
    UNION
    SELECT symbol, there FROM reachable JOIN links ON here = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY ALL
"""


def momentum_backtest(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = (5, 15, 60, 240)
) -> DataFrame:
    """Backtest a momentum strategy against buy-and-hold per symbol, day and lookback window.

    The position follows the sign of the change in minute close over each lookback, measured in bars. Fees are ignored.
    """
    return backtest.backtest_momentum(read_archived_prices(spark, data_dir), lookbacks)


MOMENTUM_BACKTEST_SQL = f"""
WITH {PRICED_TRADES},
bars AS (
    SELECT symbol, date_trunc('minute', event_ts) AS bar_ts, last(price ORDER BY event_ts, tick_id) AS price
    FROM trades
    GROUP BY ALL
),
signals AS (
    SELECT *, coalesce(sign(price - lag(price, lookback) OVER w), 0) AS signal,
           coalesce(price / lag(price) OVER w, 1) AS ratio
    FROM bars, (VALUES (5), (15), (60), (240)) given(lookback)
    WINDOW w AS (PARTITION BY symbol, lookback ORDER BY bar_ts)
),
stances AS (
    SELECT *, coalesce(lag(signal) OVER w, 0) AS held, coalesce(lag(signal, 2) OVER w, 0) AS held_before
    FROM signals
    WINDOW w AS (PARTITION BY symbol, lookback ORDER BY bar_ts)
)
SELECT symbol, lookback, bar_ts::DATE AS trade_date, count(*) AS n_bars,
       count(*) FILTER (held <> held_before) AS position_changes, product(pow(ratio, held)) AS strategy_growth,
       product(ratio) AS hold_growth
FROM stances
GROUP BY ALL
"""
