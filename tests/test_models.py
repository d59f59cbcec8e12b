"""Tests for model quality on held-out data and for data leakage."""

from __future__ import annotations

import math
from random import Random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, col, when

from tapemill.files.scratch import materialize
from tapemill.models import anomalies, forecast, regimes, sides
from tapemill.plans import models
from tapemill.plans.common import CUTOFF, read_archived_prices, read_hour_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    create_df,
    collect_sorted_rows,
    make_tick,
)


def test_every_held_out_hour_has_finite_forecast(spark, data):
    forecasts = models.volume_forecast(spark, data).toArrow()
    assert_matches_sql(forecasts.drop("predicted"), data, models.FORECAST_HOURS_SQL)
    assert np.isfinite(forecasts["predicted"].to_numpy()).all()


def test_forecast_outperforms_previous_hour_baseline(spark, sample_data):
    held_out = models.volume_forecast(spark, sample_data).toArrow().to_pydict()
    error, naive_error = (
        math.dist(held_out[name], held_out["actual"])
        for name in ("predicted", "previous")
    )
    assert error <= 0.9 * naive_error


def test_forecast_has_no_leakage_from_target_or_future_hours(spark, sample_data):
    hourly_df = read_hour_table(spark, sample_data)
    target_ts = at(days=2, hours=5)
    factor = when(col("bucket_ts") >= target_ts, 50).otherwise(1)
    perturbed_df = hourly_df.withColumns(
        {name: col(name) * factor for name in ("total_trades", "trades_volume")}
    )
    expected_df, actual_df = (
        forecast.forecast_volume(df, CUTOFF)
        .filter(col("hour_start") <= target_ts)
        .drop("actual")
        for df in (hourly_df, perturbed_df)
    )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_reloaded_forecaster_returns_same_predictions(spark, odd_data, tmp_path):
    examples_df = materialize(
        forecast.build_forecast_examples(read_hour_table(spark, odd_data))
    )
    fitted_model = forecast.fit_forecaster(examples_df)
    fitted_model.save(str(tmp_path / "model"))
    expected_df, actual_df = (
        model.transform(examples_df).select("symbol", "hour_start", "predicted")
        for model in (fitted_model, PipelineModel.load(str(tmp_path / "model")))
    )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_forecast_falls_back_to_previous_hour_without_training_data(spark):
    rows = [("A", at(hours=hour), 1, math.exp(hour)) for hour in range(3)]
    hourly_df = create_df(
        spark,
        "symbol string, bucket_ts timestamp, total_trades bigint, trades_volume double",
        rows,
    )
    assert_rows(
        forecast.forecast_volume(hourly_df, at()).select("previous", "predicted"),
        [(0.0, 0.0), (1.0, 1.0)],
    )


def test_every_held_out_trade_has_predicted_side(spark, data):
    predictions = models.trade_side_model(spark, data).toArrow()
    assert_matches_sql(
        predictions.select(["tick_id", "known_side"]), data, models.PREDICTED_TRADES_SQL
    )
    for _, _, probability, side in collect_sorted_rows(predictions):
        assert 0 <= probability <= 1
        assert side == ("Buy" if probability >= 0.5 else "Sell")


def test_side_classifier_meets_held_out_accuracy_threshold(spark, sample_data):
    labeled_df = models.trade_side_model(spark, sample_data).dropna()
    assert (
        labeled_df.agg(
            avg((col("known_side") == col("predicted_side")).cast("int"))
        ).first()[0]
        >= 0.8
    )


def test_side_classifier_has_no_leakage_from_held_out_labels(spark, odd_data):
    trades_df = read_archived_prices(spark, odd_data)
    perturbed_df = trades_df.withColumn(
        "side", when(col("event_ts") >= CUTOFF, "Sell").otherwise(col("side"))
    )
    expected_df, actual_df = (
        sides.predict_sides(df, CUTOFF).drop("known_side")
        for df in (trades_df, perturbed_df)
    )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_regimes_form_four_compact_clusters(spark, data):
    hourly_profiles = models.market_regimes(spark, data).toArrow()
    assert_matches_sql(hourly_profiles.drop("regime"), data, models.HOUR_PROFILES_SQL)

    points, labels = (
        np.column_stack([hourly_profiles[name] for name in regimes.FEATURES]),
        hourly_profiles["regime"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_single_hour_produces_one_regime(spark):
    assert_rows(
        regimes.assign_regimes(create_df(spark, "trade_ticks", [make_tick(1, at())])),
        [("A", at(), 0.0, 0.0, 0.0, 0)],
    )


def test_flags_exactly_the_injected_anomalies(spark):
    # The baseline market and the five injected anomaly types are synthetic test data.
    rng, ticks, deltas = Random(11), [], []

    def add_trades(
        minute: int, count: int, delay: float = 0.1, price: float = 100.0
    ) -> None:
        for _ in range(count):
            second = rng.uniform(0, 59)
            side = rng.choice(["Buy", "Sell"])
            size = rng.randrange(1, 20)
            event_ts = at(second, minutes=minute)
            received_at = at(second + delay, minutes=minute)
            noisy_price = price + rng.gauss(0, 0.02)
            ticks.append(
                make_tick(
                    len(ticks),
                    event_ts,
                    noisy_price,
                    side=side,
                    size=size,
                    received_at=received_at,
                )
            )

    def add_book_deltas(minute: int, count: int, action: str) -> None:
        for _ in range(count):
            deltas.append(
                (
                    len(deltas),
                    "A",
                    1,
                    action,
                    "Buy",
                    rng.randrange(50, 99),
                    99.0,
                    at(minutes=minute),
                )
            )

    for minute in range(600):
        add_trades(minute, rng.randrange(4, 10))
        add_book_deltas(minute, rng.randrange(3, 8), "update")
    add_trades(100, 1_500)
    add_book_deltas(200, 400, "delete")
    add_trades(300, 1, price=1_000.0)
    add_trades(600, 6, delay=7_200)
    add_trades(601, 6)
    ticks += [(-i, *row[1:]) for i, row in enumerate(ticks[-6:] * 200, 1)]

    scores_df = anomalies.detect_anomalous_minutes(
        create_df(spark, "trade_ticks", ticks), create_df(spark, "book_deltas", deltas)
    )
    injected_anomalies = {
        100: "manipulation",
        200: "manipulation",
        300: "feed_fault",
        600: "feed_fault",
        601: "feed_fault",
    }
    flagged_df = scores_df.select("bucket_ts", "suspicion").dropna()
    assert_rows(
        flagged_df,
        [(at(minutes=minute), cause) for minute, cause in injected_anomalies.items()],
    )


def test_every_active_minute_has_one_finite_score(spark, data):
    scores = models.unusual_trading_scores(spark, data).toArrow()
    assert_matches_sql(
        scores.select(["symbol", "bucket_ts"]), data, models.ACTIVE_MINUTES_SQL
    )
    assert np.isfinite(scores["score"].to_numpy()).all()
