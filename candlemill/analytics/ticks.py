"""Tick-level reports. The inputs are raw ticks, which may be heavily skewed by ticker."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.calendar import floor_time, seconds_between
from candlemill.functions.numbers import QUANTILE_ACCURACY, change_pct
from candlemill.operators.asof import with_last_tick
from candlemill.operators.cleaning import clean_ticks
from candlemill.operators.indicators import with_oscillators
from candlemill.operators.long_series import CHUNK_KEYS, in_chunks
from candlemill.operators.messages import get_valid_requests
from candlemill.operators.rolling import RollingMean
from candlemill.operators.series import SeriesLayout, with_time_index
from candlemill.operators.skew import (
    RunningAggregate,
    detect_hot_keys,
    salted_left_join,
    with_running_aggregates,
)
from candlemill.session import checkpoint_to_shared_dir

TICK_LAYOUT = SeriesLayout(CHUNK_KEYS, order=("tick_time", "tick_id"), price="price")
TRAILING_WINDOW = timedelta(minutes=15)
TRAILING_AGGS = {
    "span_ticks": ("sum", "1L"),
    "span_volume": ("sum", "volume"),
    "turnover": ("sum", "price * volume"),
    "high_price": ("max", "price"),
    "low_price": ("min", "price"),
}
PERIODS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}
LATE_THRESHOLD_MS = 600_000

# Gives a relative error of about 0.8% on HyperLogLog distinct counts.
HLL_LG_CONFIG_K = 14


def compute_trend_indicators(raw_ticks: DataFrame) -> DataFrame:
    """Compute the moving average, RSI and MACD for each trade."""
    chunks = in_chunks(
        clean_ticks(raw_ticks, "tick_time", "price"),
        TICK_LAYOUT.order,
        detect_hot_keys(raw_ticks, "ticker"),
    )
    series = with_time_index(chunks, TICK_LAYOUT, F.col("rows_before"))
    tick_no = (F.col("time_idx") + 1).alias("tick_no")
    return (
        with_oscillators(series, TICK_LAYOUT, {"sma20": RollingMean("price", 20)})
        .filter(~F.col("is_copy"))
        .select(
            "tick_id",
            "ticker",
            tick_no,
            "price",
            "sma20",
            "rsi14",
            "macd",
            "macd_signal",
        )
    )


def compute_trailing_vwap(raw_ticks: DataFrame) -> DataFrame:
    """Compute the ticker's trailing 15-minute VWAP at each trade, and the trade's deviation from it.

    Trades with the same timestamp share a window, so hot keys are pre-aggregated by timestamp to handle skew.
    """
    measures = {name: F.expr(sql_expr) for name, (_, sql_expr) in TRAILING_AGGS.items()}
    trades = clean_ticks(raw_ticks, "tick_time", "price", "volume")
    is_hot = detect_hot_keys(
        raw_ticks, "ticker", floor_time("tick_time", TRAILING_WINDOW)
    )
    trailing_df = _aggregate_trailing_windows(
        (trades if is_hot is None else trades.filter(~is_hot)).withColumns(measures),
        None,
    )
    if is_hot is not None:
        hot_trades = checkpoint_to_shared_dir(trades.filter(is_hot))
        join_keys = ["ticker", "tick_time"]
        agg_exprs = (
            F.expr(f"{agg_func}({sql_expr}) AS {name}")
            for name, (agg_func, sql_expr) in TRAILING_AGGS.items()
        )
        hot_trailing_df = _aggregate_trailing_windows(
            hot_trades.groupBy(*join_keys).agg(*agg_exprs), F.lit(True)
        )
        trailing_df = trailing_df.unionByName(
            salted_left_join(hot_trades, hot_trailing_df, join_keys, row_id="tick_id")
        )
    return trailing_df.withColumn(
        "vwap", F.col("turnover") / F.col("span_volume")
    ).select(
        *(
            "tick_id",
            "ticker",
            "tick_time",
            "span_ticks",
            "span_volume",
            "vwap",
            "high_price",
            "low_price",
        ),
        change_pct("price", "vwap").alias("deviation_pct"),
    )


def join_requests_to_quotes(requests: DataFrame, raw_ticks: DataFrame) -> DataFrame:
    """As-of join each dashboard request to the latest trade received by then, and compute that trade's age."""
    valid_requests = checkpoint_to_shared_dir(get_valid_requests(requests))
    ticks = clean_ticks(raw_ticks, "received_at", "price", "tick_time")
    is_hot = detect_hot_keys(
        raw_ticks.select("ticker").union(valid_requests.select("ticker")), "ticker"
    )
    return with_last_tick(valid_requests, ticks, is_hot).select(
        "request_id",
        "ticker",
        "tick.tick_id",
        "tick.price",
        "tick.tick_time",
        seconds_between("tick.tick_time", "received_at")
        .cast("double")
        .alias("age_seconds"),
    )


def compute_latency_quantiles(raw_ticks: DataFrame) -> DataFrame:
    """Summarise trade latency by arrival hour. Counts and the maximum are exact; quantiles are approximate."""
    latency_ms = (seconds_between("tick_time", "received_at") * 1000).cast("double")
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        raw_ticks.filter(F.isnotnull("tick_time"))
        .select(
            "tick_id",
            floor_time("received_at", PERIODS["hour"]).alias("hour_start"),
            latency_ms.alias("delay"),
        )
        .distinct()
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(F.col("delay") > LATE_THRESHOLD_MS).alias("over_10_minutes"),
            F.max("delay").alias("max_ms"),
            F.percentile_approx(
                "delay", list(percentiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def count_active_tickers(raw_ticks: DataFrame) -> DataFrame:
    """Estimate the distinct tickers traded per minute, hour and day by merging per-minute HyperLogLog sketches."""
    minute_sketches = (
        clean_ticks(raw_ticks, "tick_time")
        .groupBy(floor_time("tick_time", PERIODS["minute"]).alias("minute"))
        .agg(
            F.count("*").alias("ticks"),
            F.hll_sketch_agg(F.xxhash64("ticker"), HLL_LG_CONFIG_K).alias("tickers"),
        )
    )
    periods = F.array(
        *(
            F.struct(
                F.lit(period_kind).alias("period_kind"),
                floor_time("minute", duration).alias("period_start"),
            )
            for period_kind, duration in PERIODS.items()
        )
    )
    return (
        minute_sketches.select("*", F.inline(periods))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("active_tickers"),
        )
    )


def find_heavy_hitters(raw_ticks: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find the tickers with at least ``1 / share_denominator`` of an hour's trades, using exact counts."""
    ticker_counts = (
        clean_ticks(raw_ticks, "tick_time")
        .groupBy(floor_time("tick_time", PERIODS["hour"]).alias("hour_start"), "ticker")
        .agg(F.count("*").alias("estimated_ticks"))
    )
    hourly_totals = ticker_counts.groupBy("hour_start").agg(
        F.sum("estimated_ticks").alias("hour_ticks")
    )
    # At most share_denominator tickers can reach the threshold, so only each hour's top-ranked rows need the join.
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("estimated_ticks"))
    )
    return (
        ticker_counts.withColumn("place", rank)
        .filter(F.col("place") <= share_denominator)
        .join(hourly_totals, "hour_start")
        .filter(F.col("estimated_ticks") * share_denominator >= F.col("hour_ticks"))
        .select("hour_start", "ticker", "hour_ticks", "estimated_ticks")
    )


def _aggregate_trailing_windows(df: DataFrame, is_hot: Column | None) -> DataFrame:
    """Replace each row's measures with their aggregates over its trailing window.

    A sliding frame would rescan the whole window for each row. Instead, time is bucketed into blocks of
    one window length, and each row gets a copy (``is_echo``) shifted one window later. A row's window
    then combines two running aggregates within its block: the originals up to it and the copies from it onward.
    """
    is_shifted = F.col("is_echo")
    exploded_df = (
        df.withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            "tick_time",
            F.col("tick_time") + F.lit(TRAILING_WINDOW) * is_shifted.cast("int"),
        )
        .withColumn("block", floor_time("tick_time", TRAILING_WINDOW))
    )
    partial_aggs, combined_aggs = {}, {}
    for name, (agg_func, _) in TRAILING_AGGS.items():
        partial_aggs[f"{name}_here"] = forward_agg = RunningAggregate(
            agg_func, F.when(~is_shifted, F.col(name))
        )
        partial_aggs[f"{name}_before"] = RunningAggregate(
            agg_func, F.when(is_shifted, F.col(name)), backward=True
        )
        combined_aggs[name] = forward_agg.combine(
            F.col(f"{name}_before"), F.col(f"{name}_here")
        )
    aggregated_df = with_running_aggregates(
        exploded_df, ["ticker", "block"], ["tick_time"], partial_aggs, is_hot
    )
    return (
        aggregated_df.filter(~is_shifted).withColumns(combined_aggs).select(*df.columns)
    )
