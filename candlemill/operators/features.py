"""Build the feature table: indicators, lags and forward targets for every daily bar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.calendar import whole_days_between
from candlemill.functions.market import CEILING_FACTOR, FLOOR_FACTOR, price_limit_side
from candlemill.functions.numbers import is_finite
from candlemill.operators.cleaning import has_all_prices
from candlemill.operators.indicators import (
    PRICE_AVERAGE_BARS,
    WARM_UP_BARS,
    with_chart_indicators,
)
from candlemill.operators.series import BAR_LAYOUT
from candlemill.operators.smoothing import to_block_layout

HORIZONS = (1, 3, 5)
LAGS = (1, 3, 5)

# Reuse the sort order of the indicator output. A window ordered by ``bar_time`` would re-sort the wide rows.
FEATURE_LAYOUT = to_block_layout(BAR_LAYOUT)

# History thresholds: bars a ticker must exceed to get features, and feature rows needed to train and to forecast.
SHORT_HISTORY_BARS = 50
MIN_TRAINING_ROWS = 100
WINDOW_ROWS = 30

TARGETS = tuple(f"target_close_t{horizon}" for horizon in HORIZONS)

# Input features for every forecaster. Saved weights and scalers depend on this order.
MODEL_FEATURES = (
    "time_idx",
    "ceiling_floor",
    "price_change_pct",
    "historical_volatility_20",
    "volume_ma5",
    "volume_ma20",
    "volume_change_pct",
    "sma5_pct",
    "sma20_pct",
    "sma50_pct",
    "rsi14",
    "bb_high_pct",
    "bb_low_pct",
    "bb_mid_pct",
    "macd_pct",
    "macd_signal_pct",
    "day_of_week",
    "month",
    "days_since_start",
    "close_lag1_pct",
    "volume_lag1",
    "close_lag3_pct",
    "volume_lag3",
    "close_lag5_pct",
    "volume_lag5",
)

FEATURE_SCHEMA = """
    ticker string, bar_time timestamp_ntz,
    open_price double, high_price double, low_price double, close_price double, volume bigint,
    time_idx bigint, ref_price double, ceiling_price double, floor_price double, ceiling_floor int,
    price_change_pct double, historical_volatility_20 double,
    volume_ma5 double, volume_ma20 double, volume_change_pct double,
    sma5 double, sma20 double, sma50 double, sma5_pct double, sma20_pct double, sma50_pct double, rsi14 double,
    bb_high double, bb_low double, bb_mid double, bb_high_pct double, bb_low_pct double, bb_mid_pct double,
    macd double, macd_signal double, macd_pct double, macd_signal_pct double,
    day_of_week int, month int, days_since_start bigint,
    close_lag1_pct double, volume_lag1 double, close_lag3_pct double, volume_lag3 double,
    close_lag5_pct double, volume_lag5 double,
    target_close_t1 double, target_close_t3 double, target_close_t5 double
"""
FEATURE_COLUMNS = tuple(field.split()[0] for field in FEATURE_SCHEMA.split(","))

_ROW_FORMULAS = {
    "ceiling_price": f"ref_price * {CEILING_FACTOR}D",
    "floor_price": f"ref_price * {FLOOR_FACTOR}D",
    "volume_change_pct": "(volume / volume_lag1 - 1) * 100",
    "day_of_week": "weekday(bar_time)",
    "month": "month(bar_time)",
    **{
        f"sma{period}_pct": f"(close_price - sma{period}) / close_price * 100"
        for period in PRICE_AVERAGE_BARS
    },
    **{
        f"bb_{band}_pct": f"(bb_{band} - close_price) / close_price * 100"
        for band in ("high", "low", "mid")
    },
    **{
        f"{line}_pct": f"{line} / close_price * 100" for line in ("macd", "macd_signal")
    },
    **{
        f"close_lag{lag}_pct": f"(close_price - close_lag{lag}) / close_price * 100"
        for lag in LAGS
    },
}

# Extreme but finite prices can overflow a formula. Any overflow also shows up in at least one of these columns.
_OVERFLOW_CHECK_COLUMNS = (
    *(
        "historical_volatility_20",
        "sma5_pct",
        "sma50_pct",
        "bb_high_pct",
        "macd_pct",
        "macd_signal_pct",
    ),
    *(f"close_lag{lag}_pct" for lag in LAGS),
)


def compute_features(
    series_df: DataFrame,
    require_targets: bool = True,
    keep: Sequence[str] = (),
    resume: bool = False,
) -> DataFrame:
    """Compute features for a clean series and return only the bars with a complete feature row.

    Dropped bars still contribute to the windows of neighbouring bars. Forecasting passes
    ``require_targets=False`` to keep the latest bars, which have no targets yet. ``keep`` lists
    extra columns of ``series_df`` to pass through. With ``resume``, the input is the tail of a series
    that started at ``first_time``, and results are valid from its 50th row onward.
    """
    start_time = (
        F.col("first_time") if resume else FEATURE_LAYOUT.so_far("first(bar_time)")
    )
    windowed_df = with_chart_indicators(series_df, resume).withColumns(
        {
            "days_since_start": whole_days_between(start_time, "bar_time"),
            "ceiling_floor": price_limit_side("close_price", "ref_price"),
            **{
                f"close_lag{lag}": FEATURE_LAYOUT.earlier("close_price", lag)
                for lag in LAGS
            },
            **{
                f"volume_lag{lag}": FEATURE_LAYOUT.earlier("volume", lag).cast("double")
                for lag in LAGS
            },
            **{
                target: FEATURE_LAYOUT.later("close_price", horizon)
                for target, horizon in zip(TARGETS, HORIZONS)
            },
        }
    )
    features_df = windowed_df.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in _ROW_FORMULAS.items())
    )
    max_abs_value = F.expr(
        f"greatest({', '.join(f'abs({name})' for name in _OVERFLOW_CHECK_COLUMNS)})"
    )
    is_complete = (
        (F.col("time_idx") >= WARM_UP_BARS)
        & has_all_prices()
        & is_finite(max_abs_value)
    )
    if require_targets:
        is_complete &= F.isnotnull(TARGETS[-1])
    return features_df.filter(is_complete).selectExpr(*FEATURE_COLUMNS, *keep)


def feature_vector() -> Column:
    """Assemble the model features into an array of doubles."""
    return F.expr(f"array({', '.join(MODEL_FEATURES)})")


def feature_name(index_column: str) -> Column:
    """Look up a model feature's name by its index in the feature vector."""
    return F.lit(list(MODEL_FEATURES))[F.col(index_column)]


def explode_horizons(df: DataFrame, **columns: Sequence[str]) -> DataFrame:
    """Emit each row once per ``horizon``. Each keyword adds a column, given as one SQL expression per horizon."""
    names = ("horizon", *columns)
    values = ", ".join(
        str(value)
        for entry in zip(HORIZONS, *columns.values(), strict=True)
        for value in entry
    )
    return df.selectExpr(
        "*", f"stack({len(HORIZONS)}, {values}) AS ({', '.join(names)})"
    )
