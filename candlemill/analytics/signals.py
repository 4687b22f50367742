"""Trading signals and backtests on cleaned daily series. Each requires a single shuffle by ticker."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.calendar import YEAR, time_literal
from candlemill.functions.market import price_limit_side
from candlemill.functions.numbers import change_pct, pct_of
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.indicators import (
    WARM_UP_BARS,
    with_chart_indicators,
    with_moving_averages,
    with_oscillators,
)
from candlemill.operators.series import (
    BAR_LAYOUT,
    forward_return_pct,
    assign_label_runs,
    with_time_index,
)

# Differences below these tolerances are floating-point error and must not trigger signals.
PRICE_TOLERANCE = 1e-6
MACD_TOLERANCE = 1e-9

CROSSOVER_PERIODS = ((5, 20), (20, 50))
OVERSOLD, OVERBOUGHT = 30, 70
SPIKE_FACTOR, SPIKE_BARS = 3, 20


def find_ma_crossovers(series: DataFrame) -> DataFrame:
    """Find the bars where a fast moving average crosses a slow one. Touching without crossing does not count."""
    side_cols, crossovers = {}, []
    for fast, slow in CROSSOVER_PERIODS:
        fast_sma = F.col(f"sma{fast}")
        slow_sma = F.col(f"sma{slow}")
        side_name = f"side_{fast}"
        spread = fast_sma - slow_sma
        side_cols[side_name] = F.when(spread > PRICE_TOLERANCE, "up").when(
            spread < -PRICE_TOLERANCE, "down"
        )
        crossover = F.struct(
            F.lit(fast).alias("fast_bars"),
            F.lit(slow).alias("slow_bars"),
            F.col(side_name).alias("direction"),
            "close_price",
            fast_sma.alias("fast_mean"),
            slow_sma.alias("slow_mean"),
        )
        crossovers.append(
            F.when(F.col(side_name) != BAR_LAYOUT.last_known(side_name), crossover)
        )
    return (
        with_moving_averages(series)
        .withColumn("forward_5_pct", forward_return_pct(5))
        .withColumns(side_cols)
        .withColumn("crossings", F.array(*crossovers))
        .select(*BAR_KEY, F.inline_outer("crossings"), "forward_5_pct")
        .filter(F.isnotnull("direction"))
    )


def find_band_breakouts(series: DataFrame) -> DataFrame:
    """Find runs of consecutive closes outside the same Bollinger band, with the maximum distance beyond it."""
    close = F.col("close_price")
    upper_excess = close - F.col("bb_high")
    lower_excess = F.col("bb_low") - close
    labeled_df = (
        with_moving_averages(series)
        .withColumn("forward_5_pct", forward_return_pct(5))
        .withColumn(
            "side",
            F.when(upper_excess > PRICE_TOLERANCE, "above").when(
                lower_excess > PRICE_TOLERANCE, "below"
            ),
        )
    )
    return _summarise_runs(
        labeled_df,
        F.max(pct_of(F.greatest(upper_excess, lower_excess), close)).alias(
            "max_excess_pct"
        ),
        F.min_by("forward_5_pct", "time_idx").alias("forward_5_pct"),
    )


def find_limit_streaks(series: DataFrame) -> DataFrame:
    """Find runs of consecutive closes at the same daily price limit (upper or lower)."""
    labeled_df = with_time_index(series).withColumns(
        {
            "side": F.nullifzero(price_limit_side("close_price", "ref_price")),
            "is_last": F.isnull(BAR_LAYOUT.later("bar_time")),
        }
    )
    return _summarise_runs(
        labeled_df,
        F.sum("volume").alias("total_volume"),
        change_pct(
            F.max_by("close_price", "time_idx"), F.min_by("ref_price", "time_idx")
        ).alias("move_pct"),
        F.bool_or("is_last").alias("ongoing"),
    )


def simulate_swing_trades(series: DataFrame) -> DataFrame:
    """Simulate the trades of an RSI strategy that buys when oversold and sells when overbought.

    The position follows the latest signal, so an order is placed only when a signal differs from the previous one.
    """
    rsi = F.col("rsi14")
    orders = (
        with_oscillators(with_time_index(series))
        .withColumn("buys", F.when(rsi < OVERSOLD, True).when(rsi > OVERBOUGHT, False))
        .filter(F.isnotnull("buys"))
        .withColumn("held", F.coalesce(BAR_LAYOUT.earlier("buys"), F.lit(False)))
        .filter(F.col("buys") != F.col("held"))
    )
    trades = orders.select(
        "ticker",
        "buys",
        (BAR_LAYOUT.position() / 2 + 1).cast("int").alias("trade_no"),
        F.col("bar_time").alias("entry_time"),
        F.col("close_price").alias("entry_price"),
        BAR_LAYOUT.later("bar_time").alias("exit_time"),
        BAR_LAYOUT.later("close_price").alias("exit_price"),
        (BAR_LAYOUT.later("time_idx") - F.col("time_idx")).alias("bars_held"),
    )
    return (
        trades.filter("buys")
        .drop("buys")
        .withColumn("return_pct", change_pct("exit_price", "entry_price"))
    )


def backtest_macd(series: DataFrame) -> DataFrame:
    """Compare buy-and-hold with holding each ticker only while MACD is above its signal line."""
    is_long = F.col("is_in")
    was_long = F.coalesce(BAR_LAYOUT.earlier("is_in"), F.lit(False))
    first_close = F.min_by("close_price", "time_idx")
    last_close = F.max_by("close_price", "time_idx")
    growth_factor = F.when(is_long, F.col("next_close") / F.col("close_price"))
    return (
        with_oscillators(with_time_index(series))
        .filter(F.isnotnull("macd_signal"))
        .withColumn("is_in", F.col("macd") - F.col("macd_signal") > MACD_TOLERANCE)
        .withColumns(
            {"was_in": was_long, "next_close": BAR_LAYOUT.later("close_price")}
        )
        .groupBy("ticker")
        .agg(
            F.count_if(is_long & ~F.col("was_in")).alias("entries"),
            F.count(growth_factor).alias("bars_held"),
            ((F.coalesce(F.product(growth_factor), F.lit(1.0)) - 1) * 100).alias(
                "strategy_return_pct"
            ),
            change_pct(last_close, first_close).alias("hold_return_pct"),
            F.count("next_close").alias("steps"),
        )
        .filter(F.col("steps") > 0)
        .drop("steps")
    )


def find_volume_spikes(series: DataFrame) -> DataFrame:
    """Find bars with at least three times the mean volume of the previous 20 bars, using exact decimal arithmetic."""
    volume = F.col("volume").cast("decimal(19,0)")
    avg_volume = F.col("recent_volume").cast("double") / SPIKE_BARS
    return (
        with_time_index(series)
        .withColumn(
            "earlier_volume",
            BAR_LAYOUT.so_far("sum(cast(volume AS decimal(19,0)))") - volume,
        )
        .withColumn(
            "recent_volume",
            F.col("earlier_volume") - BAR_LAYOUT.earlier("earlier_volume", SPIKE_BARS),
        )
        .filter(volume * SPIKE_BARS >= F.col("recent_volume") * SPIKE_FACTOR)
        .select(
            *BAR_KEY,
            "volume",
            avg_volume.alias("usual_volume"),
            (F.col("volume") / avg_volume).alias("volume_ratio"),
            change_pct("close_price", "ref_price").alias("change_pct"),
            (F.col("time_idx") - BAR_LAYOUT.earlier("time_idx")).alias(
                "bars_since_spike"
            ),
        )
    )


def screen_tickers(series: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return trend, volatility, RSI and one-year range position for tickers past warm-up with a bar at ``as_of``."""
    close = F.col("close_price")
    rsi = F.col("rsi14")
    end_time = time_literal(as_of)
    indicators = {
        "sma50_pct": pct_of(close - F.col("sma50"), close),
        "volatility_20": F.col("historical_volatility_20"),
        "year_high": BAR_LAYOUT.so_far("max(year_close)"),
        "year_low": BAR_LAYOUT.so_far("min(year_close)"),
    }
    rsi_zone = (
        F.when(rsi < OVERSOLD, "oversold")
        .when(rsi > OVERBOUGHT, "overbought")
        .otherwise("neutral")
    )
    return (
        with_chart_indicators(series)
        .withColumn(
            "year_close", F.when(F.col("bar_time") >= end_time - F.lit(YEAR), close)
        )
        .withColumns(indicators)
        .filter((F.col("bar_time") == end_time) & (F.col("time_idx") >= WARM_UP_BARS))
        .select(
            *BAR_KEY,
            close,
            "sma50_pct",
            "volatility_20",
            rsi,
            rsi_zone.alias("rsi_zone"),
            "year_high",
            "year_low",
        )
        .withColumn(
            "range_position",
            F.try_divide(
                close - F.col("year_low"), F.col("year_high") - F.col("year_low")
            ),
        )
    )


def compute_max_drawdowns(series: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery times."""
    ticker_window = Window.partitionBy("ticker")
    bar_time = F.col("bar_time")
    trough_time = F.when(F.col("trough.drawdown") < 0, F.col("trough.bar_time"))
    is_at_peak = F.col("close_price") >= F.col("trough.peak")
    return (
        series.withColumn("peak", BAR_LAYOUT.so_far("max(close_price)"))
        .withColumn("drawdown", change_pct("close_price", "peak"))
        .withColumn(
            "trough",
            F.min(F.struct("drawdown", "bar_time", "peak")).over(ticker_window),
        )
        .groupBy("ticker")
        .agg(
            F.min("drawdown").alias("max_drawdown_pct"),
            F.max(F.when(is_at_peak & (bar_time < trough_time), bar_time)).alias(
                "peak_time"
            ),
            F.min(trough_time).alias("trough_time"),
            F.min(F.when(is_at_peak & (bar_time > trough_time), bar_time)).alias(
                "recovery_time"
            ),
            F.max_by("drawdown", bar_time).alias("current_drawdown_pct"),
        )
    )


def _summarise_runs(labeled_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    time_bounds = F.min("bar_time").alias("start_time"), F.max("bar_time").alias(
        "end_time"
    )
    run_length = F.count("*").alias("bars")
    runs = (
        assign_label_runs(labeled_df, "side")
        .groupBy("ticker", "side", "run")
        .agg(*time_bounds, run_length, *agg_exprs)
    )
    leading_cols = ["ticker", "start_time", "end_time", "side"]
    return runs.select(
        *leading_cols,
        *(name for name in runs.columns if name not in (*leading_cols, "run")),
    )
