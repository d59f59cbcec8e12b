"""Cluster the trading hours of all symbols into regimes by trade count, volume and price range."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log

from tapemill.files.scratch import materialize
from tapemill.functions.time import HOUR, floor_timestamp
from tapemill.functions.trades import trade_value

FEATURES = ("log_trades", "log_volume", "log_range")


def build_hourly_features(trades: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each symbol and hour with priced trades."""
    return trades.groupBy(
        "symbol", floor_timestamp("event_ts", HOUR).alias("hour_start")
    ).agg(
        log(count("*")).alias("log_trades"),
        log(F.sum(trade_value())).alias("log_volume"),
        log(F.max("price") / F.min("price")).alias("log_range"),
    )


def fit_regimes(
    features: DataFrame, num_regimes: int = 4, seed: int = 0
) -> PipelineModel:
    """Fit a pipeline that standardises `build_hourly_features` output and adds its k-means cluster as ``regime``.

    The model can be saved and reloaded to keep regime ids consistent on new data.
    """
    # Spark's k-means requires at least two distinct points.
    if len(features.select(*FEATURES).distinct().head(2)) < 2:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS regime FROM __THIS__")]
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=num_regimes, seed=seed, predictionCol="regime", maxIter=50, tol=0.01),
    ]
    return Pipeline(stages=stages).fit(features)


def assign_regimes(trades: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Fit regimes on all hourly features of ``trades`` and return the features with their ``regime``."""
    features = materialize(build_hourly_features(trades))
    return (
        fit_regimes(features, num_regimes)
        .transform(features)
        .select(*features.columns, "regime")
    )
