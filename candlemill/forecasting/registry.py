"""The model registry, and the jobs that score with and validate its models.

Each row holds either a linear model that maps a full scaled window to a close price, or a fine-tuned ``move_model``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from candlemill.forecasting.windows import (
    TRAINING_COLUMNS,
    FLAT_WINDOW_SIZE,
    get_latest_rows,
    get_latest_windows,
)
from candlemill.functions.numbers import is_finite_array
from candlemill.operators.arrays import arrow_schema, to_matrix, rms, trailing_windows
from candlemill.operators.cleaning import is_traded_bar
from candlemill.operators.features import (
    HORIZONS,
    MODEL_FEATURES,
    TARGETS,
    WINDOW_ROWS,
    feature_name,
    explode_horizons,
)

MODEL_KEY = ["ticker", "horizon"]
DRIFT_TOLERANCE = 1e-6

BACKTEST_SCHEMA = (
    "ticker string, horizon int, model_id bigint, forecasts bigint, "
    "rmse double, mae double, mean_error double, baseline_rmse double"
)


def get_latest_models(models_df: DataFrame) -> DataFrame:
    """Return the latest model and ``versions`` count per ticker and horizon, with no fallback to older versions."""
    model_struct = F.struct(
        *(name for name in models_df.columns if name not in MODEL_KEY)
    )
    return (
        models_df.groupBy(*MODEL_KEY)
        .agg(
            F.max_by(model_struct, "model_id").alias("newest"),
            F.count("*").alias("versions"),
        )
        .select(*MODEL_KEY, "versions", "newest.*")
    )


def has_valid_scaler() -> Column:
    """Return a predicate that is true when a model's scaler has finite bounds for every feature."""
    return is_finite_array("x_min", len(MODEL_FEATURES)) & is_finite_array(
        "x_max", len(MODEL_FEATURES)
    )


def predict_close_from_window() -> Column:
    """Predict the close price by applying each row's linear model to its ``inputs`` window."""
    min_sql, max_sql = (
        f"{bound}[i % {len(MODEL_FEATURES)}]" for bound in ("x_min", "x_max")
    )
    term_sql = f"weights[i] * ((x - {min_sql}) / if({max_sql} = {min_sql}, 1D, {max_sql} - {min_sql}))"
    return F.expr(
        f"y_min + aggregate(transform(inputs, (x, i) -> {term_sql}), bias, (a, b) -> a + b) * (y_max - y_min)"
    )


def detect_range_drift(features_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Find features with any of their latest 30 values outside the range a model's scaler was fitted on."""
    scalers_df = get_latest_models(
        models_df.select(*MODEL_KEY, "model_id", "x_min", "x_max")
    ).filter(has_valid_scaler())
    excesses = F.expr(
        "transform(features, (x, i) -> greatest(x_min[i] - x, x - x_max[i]))"
    )
    return (
        get_latest_rows(features_df)
        .join(scalers_df, "ticker")
        .select(
            *MODEL_KEY,
            "model_id",
            F.posexplode_outer(excesses).alias("place", "excess"),
        )
        .filter(F.col("excess") > DRIFT_TOLERANCE)
        .groupBy(*MODEL_KEY, feature_name("place").alias("feature"), "model_id")
        .agg(
            F.count("*").cast("int").alias("rows_outside"),
            F.max("excess").alias("max_excess"),
        )
    )
