"""One-hour-ahead volume forecasting per symbol.

A ridge regression shared by all symbols predicts the change in log volume from the time of day and the previous
hour's deviation from the trailing average, both per symbol and market-wide. With little training data, predictions
shrink towards no change.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    greatest,
    lit,
    log,
    pmod,
    sin,
    stddev_pop,
    unix_micros,
)

from tapemill.files.scratch import materialize
from tapemill.functions.time import DAY, HOUR, utc_moment
from tapemill.functions.trades import is_finite
from tapemill.operators.windows import add_lagged_columns, add_trailing_aggregates

FEATURES = (
    "volume_surprise",
    "count_surprise",
    "market_surprise",
    "day_sine",
    "day_cosine",
)

# Strength of the ridge penalty, expressed as an equivalent number of zero-change examples.
_PRIOR_EXAMPLES = 10


def build_forecast_examples(hourly_totals: DataFrame) -> DataFrame:
    """Build examples with ``actual`` and ``previous`` log volume and `FEATURES` from consecutive hours with volume.

    Features use only earlier hours to avoid leakage.
    """
    volume = col("trades_volume")
    series = hourly_totals.filter((volume > 0) & is_finite(volume)).select(
        "symbol",
        col("bucket_ts").alias("hour_start"),
        log(volume).alias("actual"),
        log(greatest("total_trades", lit(1))).alias("log_count"),
    )
    with_baselines = add_trailing_aggregates(
        series,
        "symbol",
        "hour_start",
        DAY,
        usual_volume=avg("actual"),
        usual_count=avg("log_count"),
    )
    volume_deviation = col("actual") - col("usual_volume")
    with_deviations = with_baselines.withColumns(
        {
            "own_volume": volume_deviation,
            "own_count": col("log_count") - col("usual_count"),
            "market": avg(volume_deviation).over(Window.partitionBy("hour_start")),
        }
    )
    lagged_cols = {
        "previous": "actual",
        "volume_surprise": "own_volume",
        "count_surprise": "own_count",
        "market_surprise": "market",
    }
    angle = pmod(unix_micros("hour_start"), lit(DAY)) * (2 * math.pi / DAY)
    return (
        add_lagged_columns(with_deviations, "symbol", "hour_start", HOUR, **lagged_cols)
        .filter(col("previous").isNotNull())
        .withColumns({"day_sine": sin(angle), "day_cosine": cos(angle)})
        .select("symbol", "hour_start", "actual", "previous", *FEATURES)
    )


def fit_forecaster(examples: DataFrame) -> PipelineModel:
    """Fit a persistable model that adds ``predicted`` log volume to the output of `build_forecast_examples`."""
    labelled = examples.withColumn("change", col("actual") - col("previous"))
    num_examples, label_stddev = labelled.agg(count("*"), stddev_pop("change")).first()
    if not label_stddev:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, previous AS predicted FROM __THIS__")]
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(
            labelCol="change",
            solver="normal",
            regParam=label_stddev * _PRIOR_EXAMPLES / num_examples,
        ),
        SQLTransformer(
            statement="SELECT *, previous + prediction AS predicted FROM __THIS__"
        ),
    ]
    return Pipeline(stages=stages).fit(labelled)


def forecast_volume(hourly_totals: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the hours before ``train_before`` and return ``predicted`` log volume for the remaining hours."""
    examples = materialize(build_forecast_examples(hourly_totals))
    is_train = col("hour_start") < utc_moment(train_before)
    forecasts = fit_forecaster(examples.filter(is_train)).transform(
        examples.filter(~is_train)
    )
    return forecasts.select("symbol", "hour_start", "actual", "previous", "predicted")
