"""Model training and inference plans. The reference SQL for each plan covers the columns that are not learned."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapemill.models import anomalies, forecast, impact, regimes, sides
from tapemill.plans.common import CUTOFF, read_archived_prices, read_hour_table
from tapemill.plans.common_sql import HOUR_TABLE, PRICED_TRADES
from tapemill.sources.tables import read_table


def volume_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = CUTOFF
) -> DataFrame:
    """Forecast each symbol's volume one hour ahead.

    The model is trained on hours before ``train_before``. For each later hour, returns the ``predicted`` and
    ``actual`` log volume, plus the previous hour's value as a naive baseline.
    """
    return forecast.forecast_volume(read_hour_table(spark, data_dir), train_before)


FORECAST_HOURS_SQL = f"""
WITH {HOUR_TABLE}, traded AS (FROM hour_table WHERE trades_volume > 0 AND isfinite(trades_volume))
SELECT h.symbol, h.bucket_ts AS hour_start, ln(h.trades_volume) AS actual, ln(before.trades_volume) AS previous
FROM traded h JOIN traded before ON before.symbol = h.symbol AND before.bucket_ts = h.bucket_ts - INTERVAL 1 HOUR
WHERE h.bucket_ts >= '2025-03-12 00:00:00Z'
"""


def trade_side_model(
    spark: SparkSession, data_dir: str, train_before: datetime = CUTOFF
) -> DataFrame:
    """Predict each trade's side from price and timing features, to impute missing or invalid sides.

    The model is trained on trades before ``train_before``. Predictions for later trades never use side labels from
    that holdout period, so ``known_side`` can be used to measure accuracy without label leakage.
    """
    return sides.predict_sides(read_archived_prices(spark, data_dir), train_before)


PREDICTED_TRADES_SQL = f"""
WITH {PRICED_TRADES}
SELECT tick_id, if(side IN ('Buy', 'Sell'), side, NULL) AS known_side
FROM trades
WHERE event_ts >= '2025-03-12 00:00:00Z'
"""


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trading hours of all symbols into four regimes by trade count, volume and price range.

    Returns one row per symbol and hour. Regime ids are arbitrary cluster labels and have no ordering.
    """
    return regimes.assign_regimes(read_archived_prices(spark, data_dir))


HOUR_PROFILES_SQL = f"""
WITH {PRICED_TRADES}
SELECT symbol, date_trunc('hour', event_ts) AS hour_start, ln(count(*)) AS log_trades,
       ln(sum(size * price)) AS log_volume, ln(max(price) / min(price)) AS log_range
FROM trades
GROUP BY ALL
"""


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's price impact by regressing per-minute log returns on net order flow.

    ``slope`` is the log return per net contract bought, a measure of illiquidity. Each symbol requires at least ten
    minutes with two or more trades each.
    """
    return impact.fit_price_impact(read_archived_prices(spark, data_dir))


PRICE_IMPACT_FIT_SQL = f"""
WITH {PRICED_TRADES},
minutes AS (
    SELECT symbol, sum(CASE side WHEN 'Buy' THEN 1 WHEN 'Sell' THEN -1 ELSE 0 END * size::BIGINT) AS x,
           ln(last(price ORDER BY event_ts, tick_id) / first(price ORDER BY event_ts, tick_id)) AS y
    FROM trades
    GROUP BY symbol, date_trunc('minute', event_ts)
    HAVING count(*) >= 2
)
SELECT symbol, count(*) AS n_minutes, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM minutes
GROUP BY symbol
HAVING count(*) >= 10 AND min(x) < max(x)
"""


def unusual_trading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute anomaly scores against each symbol's baseline trading and order book activity.

    ``leading_signal`` names the most anomalous signal. For high scores, ``suspicion`` indicates whether it suggests
    market manipulation or a feed error.
    """
    ticks_df, book_deltas_df = (
        read_table(spark, data_dir, name) for name in ("trade_ticks", "book_deltas")
    )
    return anomalies.detect_anomalous_minutes(ticks_df, book_deltas_df)


ACTIVE_MINUTES_SQL = """
SELECT DISTINCT symbol, date_trunc('minute', event_ts) AS bucket_ts
FROM (FROM trade_ticks UNION ALL BY NAME FROM book_deltas)
WHERE symbol IS NOT NULL AND event_ts IS NOT NULL
"""
