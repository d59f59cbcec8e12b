"""Per-minute anomaly detection against each symbol's own baseline.

Each minute is described by a set of *signals*, each of which increases with a known type of anomaly. The baseline
level and spread per symbol and signal are estimated from quantiles, which are robust to outliers. For symbols with
little history, the spread is shrunk towards the market average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tapemill.files.scratch import materialize
from tapemill.functions.time import MINUTE, SECOND, micros_between
from tapemill.functions.trades import BUY, SELL, is_finite, when_side, sum_or_zero
from tapemill.market.rollups import bucket

MANIPULATION = "manipulation"
FEED_FAULT = "feed_fault"

# Maps each signal to the suspected cause of an abnormally high value.
SIGNALS = {
    "trade_burst": MANIPULATION,
    "one_sided_size": MANIPULATION,
    "matched_size": MANIPULATION,
    "book_churn": MANIPULATION,
    "cancellations": MANIPULATION,
    "posted_size": MANIPULATION,
    "price_range": FEED_FAULT,
    "delivery_delay": FEED_FAULT,
    "broken_ticks": FEED_FAULT,
    "repeated_ticks": FEED_FAULT,
    "repeated_changes": FEED_FAULT,
}

# Signals are log-scaled. This floor keeps near-constant signals from flagging minor deviations.
_MIN_SPREAD = 0.35
# Weight of the market-wide prior, expressed in minutes of a symbol's own history.
_PRIOR_MINUTES = 30
# The 90th percentile of a normal distribution, in standard deviations.
_NORMAL_P90 = 1.2816


def compute_minute_signals(ticks: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute `SIGNALS` for each symbol and minute with ticks or book deltas; null where a source has no data."""
    has_keys = col("symbol").isNotNull() & col("event_ts").isNotNull()
    is_valid = coalesce(
        (col("size") > 0) & (col("price") > 0) & is_finite(col("price")), lit(False)
    )
    price = when(is_valid, col("price"))
    size = when(is_valid, col("size"))
    buy_size = sum_or_zero(when_side(BUY, size))
    sell_size = sum_or_zero(when_side(SELL, size))
    # Duplicate deliveries are a feed fault and must not inflate the market activity signals.
    tick_dup_factor = _estimate_duplication_factor("trade_id")
    delta_dup_factor = _estimate_duplication_factor("delta_id")
    trade_aggs = {
        "trade_burst": count("*") / tick_dup_factor,
        "one_sided_size": F.abs(buy_size - sell_size) / tick_dup_factor,
        "matched_size": nullif(least(buy_size, sell_size), lit(0)) / tick_dup_factor,
        "price_range": when(
            count(price) > 1, 10_000 * (log(F.max(price)) - log(F.min(price)))
        ),
        "delivery_delay": F.min(F.abs(micros_between("event_ts", "received_at")))
        / SECOND,
        "broken_ticks": count_if(~is_valid),
        "repeated_ticks": tick_dup_factor - 1,
    }
    book_aggs = {
        "book_churn": count("*") / delta_dup_factor,
        "cancellations": count_if(col("feed_action") == "delete") / delta_dup_factor,
        "posted_size": F.max(when(col("size") > 0, col("size"))),
        "repeated_changes": delta_dup_factor - 1,
    }

    def aggregate_by_minute(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
        signals = [log1p(expr).alias(name) for name, expr in aggs.items()]
        return df.filter(has_keys).groupBy("symbol", bucket(MINUTE)).agg(*signals)

    return aggregate_by_minute(ticks, trade_aggs).join(
        aggregate_by_minute(deltas, book_aggs), ["symbol", "bucket_ts"], "full_outer"
    )


def _estimate_duplication_factor(id_column: str) -> Column:
    """Return an aggregate that estimates the mean deliveries per id, using a sketch of about 100 bytes."""
    return greatest(
        try_divide(count(id_column), approx_count_distinct(id_column, 0.1)), lit(1.0)
    )


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Fit per-symbol baselines, with one ``usual_<signal>`` struct of ``level`` and ``spread`` per signal."""

    def robust_stats(name: str) -> Column:
        quantiles = percentile_approx(name, [0.5, 0.9], 1_000)
        spread = (quantiles[1] - quantiles[0]) / _NORMAL_P90
        return struct(
            count(name).alias("n"), quantiles[0].alias("level"), spread.alias("spread")
        ).alias(name)

    symbol_stats = signals.groupBy("symbol").agg(*map(robust_stats, SIGNALS))
    market_spreads = symbol_stats.agg(
        struct(*(avg(col(name)["spread"]).alias(name) for name in SIGNALS))
    ).scalar()

    def apply_shrinkage(name: str) -> Column:
        n = col(name)["n"]
        spread = col(name)["spread"]
        pooled = (n * spread + _PRIOR_MINUTES * col("market")[name]) / (
            n + _PRIOR_MINUTES
        )
        floored = greatest(pooled, lit(_MIN_SPREAD))
        return struct(col(name)["level"].alias("level"), floored.alias("spread")).alias(
            f"usual_{name}"
        )

    return symbol_stats.withColumn("market", market_spreads).select(
        "symbol", *map(apply_shrinkage, SIGNALS)
    )


def score_minutes(
    signals: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Compute each minute's anomaly ``score`` as the L2 norm of its signals' positive robust z-scores.

    ``leading_signal`` has the highest z-score. ``suspicion`` is its suspected cause, or null if the score is below
    ``threshold``.
    """

    def positive_z_score(name: str) -> Column:
        baseline = col(f"usual_{name}")
        return greatest((col(name) - baseline["level"]) / baseline["spread"], lit(0.0))

    candidates = [
        struct(
            positive_z_score(name).alias("excess"),
            lit(name).alias("signal"),
            lit(cause).alias("cause"),
        )
        for name, cause in SIGNALS.items()
    ]
    top_signal = col("leader")
    score = sqrt(sum(positive_z_score(name) ** 2 for name in SIGNALS))
    return (
        signals.join(baselines, "symbol", "left")
        .withColumns({"score": score, "leader": greatest(*candidates)})
        .select(
            "symbol",
            "bucket_ts",
            "score",
            when(top_signal["excess"] > 0, top_signal["signal"]).alias(
                "leading_signal"
            ),
            when(col("score") >= threshold, top_signal["cause"]).alias("suspicion"),
        )
    )


def detect_anomalous_minutes(ticks: DataFrame, deltas: DataFrame) -> DataFrame:
    """Fit per-symbol baselines on the given history and score every minute against them."""
    signals = materialize(compute_minute_signals(ticks, deltas))
    return score_minutes(signals, materialize(fit_baselines(signals)))
