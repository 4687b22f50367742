"""Per-ticker autoregressive model of returns, used as a lightweight baseline for the sequence models."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.forecasting.moments import Moments, ridge_solution
from candlemill.functions.calendar import trading_date_after
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.features import MIN_TRAINING_ROWS
from candlemill.operators.series import BAR_LAYOUT, compute_bar_returns

AR_ORDER = 5
FORECAST_STEPS = 5
L2_PENALTY = 1.0

_FORECAST_SCHEMA = "ticker string, bar_time timestamp_ntz, step int, pred_return_pct double, pred_close double"


def forecast_autoregression(series_df: DataFrame) -> DataFrame:
    """Fit an AR(5) model for each ticker with at least 100 returns and forecast the next five trading days."""
    return (
        compute_bar_returns(series_df)
        .withColumn("returns", BAR_LAYOUT.overall("count(1)"))
        .filter(F.col("returns") >= MIN_TRAINING_ROWS)
        .select(*BAR_KEY, "close_price", "return_pct")
        .groupBy("ticker")
        .applyInArrow(_forecast_ticker, _FORECAST_SCHEMA)
        .withColumn("pred_date", trading_date_after("bar_time", F.col("step")))
        .select("ticker", "step", "pred_date", "pred_return_pct", "pred_close")
    )


def _forecast_ticker(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("bar_time")
    returns = bars["return_pct"].to_numpy()
    moments = Moments.of(sliding_window_view(returns, AR_ORDER + 1))
    bias, *weights = ridge_solution(moments.gram, L2_PENALTY / moments.rows)
    for _ in range(FORECAST_STEPS):
        returns = np.append(returns, bias + returns[-AR_ORDER:] @ weights)
    last_bar = bars.take([bars.num_rows - 1] * FORECAST_STEPS)
    return pa.table(
        {
            "ticker": last_bar["ticker"],
            "bar_time": last_bar["bar_time"],
            "step": np.arange(1, FORECAST_STEPS + 1, dtype=np.int32),
            "pred_return_pct": returns[-FORECAST_STEPS:],
            "pred_close": last_bar["close_price"].to_numpy()
            * np.cumprod(1 + returns[-FORECAST_STEPS:] / 100),
        }
    )
