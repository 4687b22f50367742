"""Entry points that run each forecasting job end to end on a directory of landed tables.

Each call writes its models and reports to a new working directory under ``spark.checkpoint.dir``. To
choose the output location, call the underlying job directly or use the CLI.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import InsufficientDataError
from candlemill.forecasting import diagnostics, evaluation, registry, ridge, windows
from candlemill.forecasting.autoregression import forecast_autoregression
from candlemill.operators.cleaning import clean_bars
from candlemill.operators.features import compute_features
from candlemill.session import new_work_dir
from candlemill.sources.stores import create_local_df
from candlemill.sources.tables import read_table

log = logging.getLogger(__name__)


def feature_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved models that need retuning because their inputs have drifted outside the scaler's range."""
    return registry.detect_range_drift(
        _load_scoring_features(spark, data_dir),
        read_table(spark, data_dir, "ticker_models"),
    )


def latest_feature_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 feature rows for each ticker, as input for external scoring services."""
    return windows.get_latest_rows(_load_scoring_features(spark, data_dir))


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale features and targets per ticker, and save the scalers for the inverse transform."""
    scaler_store = windows.get_scaler_store(spark, new_work_dir(spark, "scalers"))
    return windows.scale_per_ticker(
        _load_training_features(spark, data_dir), scaler_store
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 30-row input sequences and their labels for training sequence models."""
    return windows.build_sequences(
        _load_training_features(spark, data_dir), new_work_dir(spark, "scaler")
    )


def pooled_ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a reproducible ridge model on full feature windows, and return its weights."""
    weights_df = ridge.fit_pooled_ridge(
        _load_training_features(spark, data_dir), new_work_dir(spark, "ridge")
    )
    return weights_df.select("step", "feature", "weight")


def window_length_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's cross-validated RMSE for each window length and penalty."""
    return ridge.search_window_length(_load_training_features(spark, data_dir))


def ticker_autoregression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five trading days of returns and closes with a per-ticker autoregressive model."""
    return forecast_autoregression(_load_series(spark, data_dir))


def finetune_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled and fine-tuned forecasts for the last quarter to evaluate per-ticker fine-tuning."""
    return evaluation.compare_on_holdout(
        _load_series(spark, data_dir), new_work_dir(spark, "holdout-errors")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one year of next-close forecasts with monthly retraining."""
    return evaluation.run_walk_forward(
        _load_series(spark, data_dir), new_work_dir(spark, "monthly-errors")
    )


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close, using the last quarter as the holdout set."""
    return evaluation.predict_direction_probabilities(_load_series(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals for the next close, using the last quarter as the holdout set."""
    return evaluation.compute_prediction_intervals(_load_series(spark, data_dir))


def feature_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by year to reveal drift and outliers that distort min-max scaling."""
    return diagnostics.profile_distributions(_load_training_features(spark, data_dir))


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five principal components as a measure of feature redundancy."""
    return diagnostics.compute_principal_components(
        _load_training_features(spark, data_dir)
    )


def feature_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's correlation with the forward return over 1, 3 and 5 bars."""
    return diagnostics.compute_return_correlations(
        _load_training_features(spark, data_dir)
    )


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_table(spark, data_dir, "daily_bars"))


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_features(_load_series(spark, data_dir))


def _load_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_features(_load_series(spark, data_dir), require_targets=False)
