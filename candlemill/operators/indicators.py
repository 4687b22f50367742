"""Technical indicators on time-indexed series: moving averages, Bollinger bands, RSI and MACD."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import change_pct
from candlemill.operators.rolling import (
    RollingCovariance,
    RollingMean,
    RollingStatistics,
    build_rolling_steps,
    with_rolling_statistics,
)
from candlemill.operators.series import (
    BAR_LAYOUT,
    SeriesLayout,
    with_time_index,
    with_sql,
)
from candlemill.operators.smoothing import Ema, to_block_layout, with_emas

# Standard indicator settings: SMA 5/20/50, Bollinger 20 x 2, volatility 20, RSI 14 and MACD 12/26/9.
PRICE_AVERAGE_BARS = (5, 20, 50)
VOLUME_AVERAGE_BARS = (5, 20)
BAND_BARS, BAND_DEVIATIONS = 20, 2
VOLATILITY_BARS = 20
RSI_BARS = 14
FAST_BARS, SLOW_BARS, SIGNAL_BARS = 12, 26, 9

WARM_UP_BARS = max(PRICE_AVERAGE_BARS) - 1
EMA_COLUMNS = ("ema12", "ema26", "macd_signal", "avg_gain", "avg_loss")
EMA_SCHEMA = ", ".join(f"{name} double" for name in EMA_COLUMNS)
CHART_INDICATORS = (
    *(f"volume_ma{period}" for period in VOLUME_AVERAGE_BARS),
    *(f"sma{period}" for period in PRICE_AVERAGE_BARS),
    *("rsi14", "bb_high", "bb_low", "bb_mid", "macd", "macd_signal"),
)

_MOVING_STATISTICS = {
    **{
        f"sma{period}": RollingMean("close_price", period)
        for period in PRICE_AVERAGE_BARS
    },
    **{
        f"volume_ma{period}": RollingMean("volume", period)
        for period in VOLUME_AVERAGE_BARS
    },
    "bb_mid": RollingMean("close_price", BAND_BARS),
    "close_variance": RollingCovariance("close_price", "close_price", BAND_BARS),
    "change_variance": RollingCovariance(
        "price_change_pct", "price_change_pct", VOLATILITY_BARS
    ),
}
# Bollinger bands use the population standard deviation of closes; volatility uses the sample stddev of returns.
_DEVIATION_FORMULAS = {
    "bb_high": f"bb_mid + {BAND_DEVIATIONS} * sqrt(close_variance)",
    "bb_low": f"bb_mid - {BAND_DEVIATIONS} * sqrt(close_variance)",
    "historical_volatility_20": (
        f"if(time_idx >= {VOLATILITY_BARS}, sqrt(change_variance * {VOLATILITY_BARS} / {VOLATILITY_BARS - 1}), NULL)"
    ),
}


def with_moving_averages(series_df: DataFrame) -> DataFrame:
    """Add the time index, price change, moving averages, Bollinger bands and volatility to a clean bar series.

    Each indicator is null during its warm-up period. Spark prunes any that a query does not use.
    """
    return with_sql(
        with_rolling_statistics(_with_price_change(series_df), _MOVING_STATISTICS),
        _DEVIATION_FORMULAS,
    )


def with_chart_indicators(series_df: DataFrame, resume: bool = False) -> DataFrame:
    """Add the columns of :func:`with_moving_averages`, plus RSI and MACD.

    With ``resume``, the series starts after ``rows_before`` bars, with saved state as in :func:`with_oscillator_emas`.
    """
    changes_df = _with_price_change(series_df, F.col("rows_before") if resume else None)
    return with_sql(
        with_oscillators(changes_df, BAR_LAYOUT, _MOVING_STATISTICS, resume),
        _DEVIATION_FORMULAS,
    )


def with_oscillators(
    series_df: DataFrame,
    layout: SeriesLayout = BAR_LAYOUT,
    statistics: RollingStatistics | None = None,
    resume: bool = False,
) -> DataFrame:
    """Add RSI, MACD and its signal line to an indexed series, with any rolling ``statistics`` in the same passes."""
    *window_passes, formulas = build_rolling_steps(
        statistics or {}, to_block_layout(layout)
    )
    indicator_exprs = (
        f"{expr} AS {name}" for name, expr in (oscillator_formulas() | formulas).items()
    )
    passthrough_columns = (
        name for name in series_df.columns if name not in EMA_COLUMNS
    )
    return with_oscillator_emas(
        series_df, layout, resume, alongside=window_passes
    ).selectExpr(*passthrough_columns, *indicator_exprs)


def with_oscillator_emas(
    series_df: DataFrame,
    layout: SeriesLayout,
    resume: bool = False,
    alongside: Sequence[Mapping[str, str]] = (),
) -> DataFrame:
    """Add the five exponential moving averages (EMAs) used by RSI and MACD to a time-indexed series.

    With ``resume``, the input must already have these columns. If the first row of a series holds
    saved state in them, the EMAs continue from that state.
    """
    is_first_row = "ref_price IS NULL"

    def build_ema(
        name: str, expr: str, alpha: float, start_condition: str = is_first_row
    ) -> dict[str, Ema]:
        return {
            name: Ema(
                f"coalesce({name}, {expr})" if resume else expr, alpha, start_condition
            )
        }

    price_emas = (
        build_ema("ema12", layout.price, 2 / (FAST_BARS + 1))
        | build_ema("ema26", layout.price, 2 / (SLOW_BARS + 1))
        | build_ema(
            "avg_gain", f"greatest({layout.price} - ref_price, 0D)", 1 / RSI_BARS
        )
        | build_ema(
            "avg_loss", f"greatest(ref_price - {layout.price}, 0D)", 1 / RSI_BARS
        )
    )
    is_signal_start = f"{is_first_row} OR time_idx + 1 = {SLOW_BARS}"
    signal_ema = build_ema(
        "macd_signal", _macd_sql("time_idx + 1"), 2 / (SIGNAL_BARS + 1), is_signal_start
    )
    return with_emas(series_df, layout, price_emas, signal_ema, alongside=alongside)


def oscillator_formulas(bar_count: str = "time_idx + 1") -> dict[str, str]:
    """Return SQL for RSI, MACD and its signal from the EMA columns, each null until ``bar_count`` is high enough."""
    rsi_sql = "if(avg_loss = 0, 100D, 100 - 100 / (1 + avg_gain / avg_loss))"
    return {
        "rsi14": f"CASE WHEN {bar_count} >= {RSI_BARS} THEN {rsi_sql} END",
        "macd": _macd_sql(bar_count),
        "macd_signal": f"CASE WHEN {bar_count} >= {SLOW_BARS + SIGNAL_BARS - 1} THEN macd_signal END",
    }


def _with_price_change(
    series_df: DataFrame, row_offset: Column | None = None
) -> DataFrame:
    return with_time_index(series_df, BAR_LAYOUT, row_offset).withColumn(
        "price_change_pct", change_pct("close_price", "ref_price")
    )


def _macd_sql(bar_count: str) -> str:
    return f"CASE WHEN {bar_count} >= {SLOW_BARS} THEN ema12 - ema26 END"
