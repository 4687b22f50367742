"""Tests for training, tuning and backtesting: row coverage, forecast accuracy and absence of look-ahead bias."""

import os
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from candlemill.forecasting import queries, sql
from candlemill.operators.arrays import rms
from candlemill.operators.features import HORIZONS
from candlemill.operators.sql import FEATURES_CTE
from tests.support import frame, run_sql


def relative_error_ratio(pdf, forecast_col, baseline_col="close_price"):
    """Return the forecast's relative RMSE divided by that of the naive last-close baseline."""
    return rms((pdf[forecast_col] - pdf.actual) / pdf[baseline_col]) / rms(
        1 - pdf.actual / pdf[baseline_col]
    )


def keys(pdf):
    return sorted(zip(pdf.ticker, pdf.bar_time))


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    """Return the sample's feature rows with the next bar's time and train/test flags for a 90-day holdout."""
    query = f"""WITH RECURSIVE {FEATURES_CTE}
        SELECT f.*, s.bar_time AS next_time FROM features f JOIN series s ON s.ticker = f.ticker AND i = time_idx + 1
        ORDER BY f.ticker, f.bar_time"""
    features_pdf = run_sql(query, sample_dir).to_pandas()
    cutoff = features_pdf.bar_time.max() - timedelta(days=90)
    return features_pdf.assign(
        is_training=features_pdf.next_time <= cutoff,
        is_tested=features_pdf.bar_time > cutoff,
    )


def test_holdout_forecasts(spark, sample_dir, sample_rows):
    result = frame(queries.finetune_holdout_comparison(spark, sample_dir))
    expected = sample_rows[
        sample_rows.is_tested & (sample_rows.groupby("ticker").cumcount() >= 29)
    ]
    for horizon in HORIZONS:
        rows = result[result.horizon == horizon].sort_values(["ticker", "bar_time"])
        assert (keys(rows), list(rows.actual)) == (
            keys(expected),
            list(expected[f"target_close_t{horizon}"]),
        )
        assert max(
            relative_error_ratio(rows, "pooled_forecast"),
            relative_error_ratio(rows, "tuned_forecast"),
        ) < (1 if horizon == 1 else 1.05)
    assert (result.pooled_forecast != result.tuned_forecast).mean() > 0.5


def test_walk_forward_forecasts(spark, sample_dir, sample_rows):
    result = frame(queries.walk_forward_backtest(spark, sample_dir))
    months = sample_rows.bar_time.dt.to_period("M")
    assert keys(result) == keys(sample_rows[months > months.max() - 12])
    for month, rows in result.groupby(result.bar_time.dt.to_period("M")):
        assert set(rows.train_rows) == {
            (sample_rows.next_time < month.start_time).sum()
        }
    assert relative_error_ratio(result, "forecast") < 0.99


def test_direction_probabilities(spark, sample_dir, sample_rows):
    result = frame(queries.next_day_direction(spark, sample_dir))
    train_pdf = sample_rows[sample_rows.is_training]
    assert keys(result) == keys(sample_rows[sample_rows.is_tested])
    positive_probs, negative_probs = (
        result.probability[result.went_up == label].to_numpy()
        for label in (True, False)
    )
    assert np.greater.outer(positive_probs, negative_probs).mean() > 0.55
    base_rate = (train_pdf.target_close_t1 > train_pdf.close_price).mean()
    assert rms(result.probability - result.went_up) < rms(base_rate - result.went_up)


def test_intervals_have_90_percent_coverage_and_beat_fixed_baseline(
    spark, sample_dir, sample_rows
):
    result = frame(queries.forecast_intervals(spark, sample_dir))
    train_pdf = sample_rows[sample_rows.is_training]

    def interval_score(lower, upper):
        miss_distance = (result.actual - result.actual.clip(lower, upper)).abs()
        return ((upper - lower + 20 * miss_distance) / result.close_price).mean()

    assert keys(result) == keys(sample_rows[sample_rows.is_tested])
    assert (
        0.86
        <= result.actual.between(result.lower_price, result.upper_price).mean()
        <= 0.94
    )
    baseline_bounds = (
        result.close_price * ratio
        for ratio in (train_pdf.target_close_t1 / train_pdf.close_price).quantile(
            [0.05, 0.95]
        )
    )
    assert interval_score(result.lower_price, result.upper_price) < interval_score(
        *baseline_bounds
    )
