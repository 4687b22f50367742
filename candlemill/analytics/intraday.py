"""Reports on one-minute bars: chart data, volume profiles and reconciliation with daily bars."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.calendar import (
    date_of,
    floor_time,
    start_of_day,
    time_literal,
)
from candlemill.functions.market import ohlcv_aggs
from candlemill.functions.numbers import change_pct, root_mean_square
from candlemill.operators.cleaning import (
    BAR_COLUMNS,
    BAR_KEY,
    get_latest_time,
    filter_index_members,
    deduplicate_bars,
)
from candlemill.operators.indicators import CHART_INDICATORS, with_chart_indicators
from candlemill.operators.series import BAR_LAYOUT

RECENT_WINDOW = timedelta(minutes=15)
RESAMPLE_MINUTES = (5, 15, 60)
PROFILE_BUCKET_MINUTES = 15
CLOSE_TOLERANCE = 0.005


def is_recent(as_of: datetime | None) -> Column:
    """Return a predicate matching bars in the 15 minutes up to and including ``as_of``."""
    return F.col("bar_time").between(
        time_literal(as_of) - F.lit(RECENT_WINDOW), time_literal(as_of)
    )


def get_recent_bars(
    raw_bars: DataFrame, members: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return index members' uncleaned minute bars for the 15 minutes up to ``as_of`` (default: latest bar time)."""
    recent_bars = raw_bars.filter(is_recent(as_of or get_latest_time(raw_bars)))
    return filter_index_members(deduplicate_bars(recent_bars), members).select(
        *BAR_COLUMNS
    )


def compute_chart_indicators(bars: DataFrame) -> DataFrame:
    """Compute the data mart's eleven chart indicators for every bar, including warm-up rows."""
    return with_chart_indicators(bars).select(
        *BAR_KEY, "close_price", *CHART_INDICATORS
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample minute bars to each interval in ``RESAMPLE_MINUTES``, adding a close-based VWAP."""
    intervals = F.array(
        *(
            F.struct(
                F.lit(minutes).alias("width_minutes"),
                floor_time("bar_time", timedelta(minutes=minutes)).alias(
                    "interval_start"
                ),
            )
            for minutes in RESAMPLE_MINUTES
        )
    )
    return (
        bars.repartition("ticker")
        .select("*", F.inline(intervals))
        .groupBy("ticker", "width_minutes", "interval_start")
        .agg(
            *ohlcv_aggs(),
            (F.sum(F.col("close_price") * F.col("volume")) / F.sum("volume")).alias(
                "vwap"
            )
        )
    )


def compute_volume_profile(bars: DataFrame) -> DataFrame:
    """Aggregate each ticker's volume and RMS return by 15-minute time-of-day bucket across all sessions."""
    minute_of_day = F.hour("bar_time") * 60 + F.minute("bar_time")
    is_same_day = BAR_LAYOUT.earlier("day") == F.col("day")
    bucket_stats = (
        bars.withColumns(
            {
                "day": date_of("bar_time"),
                "slot_minute": minute_of_day - minute_of_day % PROFILE_BUCKET_MINUTES,
            }
        )
        .withColumns(
            {
                "move_pct": F.when(
                    is_same_day,
                    change_pct("close_price", BAR_LAYOUT.earlier("close_price")),
                ),
                "continues_slot": is_same_day
                & (BAR_LAYOUT.earlier("slot_minute") == F.col("slot_minute")),
            }
        )
        .groupBy("ticker", "slot_minute")
        .agg(
            (F.count("*") - F.count_if("continues_slot")).alias("sessions"),
            F.sum("volume").alias("volume"),
            root_mean_square("move_pct").alias("rms_move_pct"),
        )
    )
    ticker_window = Window.partitionBy("ticker")
    total_volume = F.sum("volume").over(ticker_window)
    return bucket_stats.select(
        "ticker",
        "slot_minute",
        "sessions",
        "volume",
        (F.col("volume") / total_volume).alias("volume_share"),
        (
            F.sum("volume").over(ticker_window.orderBy("slot_minute")) / total_volume
        ).alias("cumulative_share"),
        "rms_move_pct",
    )


def build_live_state(daily_bars: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar and indicators, using minute bars for sessions after its last daily bar."""
    daily_layer = daily_bars.select(
        *BAR_KEY, "close_price", "volume", F.lit("daily").alias("layer")
    )
    intraday_layer = _aggregate_sessions(minute_bars).select(
        "ticker",
        start_of_day("bar_date").alias("bar_time"),
        F.col("minute_close").alias("close_price"),
        F.col("minute_volume").alias("volume"),
        F.lit("intraday").alias("layer"),
    )
    is_daily = F.col("layer") == "daily"
    merged_bars = (
        daily_layer.unionByName(intraday_layer)
        .withColumn(
            "settled_until",
            BAR_LAYOUT.overall("max(if(layer = 'daily', bar_time, NULL))"),
        )
        .filter(
            is_daily
            | F.isnull("settled_until")
            | (F.col("bar_time") > F.col("settled_until"))
        )
    )
    latest_bars = with_chart_indicators(
        merged_bars.withColumn("next_time", BAR_LAYOUT.later("bar_time"))
    ).filter(F.isnull("next_time"))
    return latest_bars.select(
        "ticker",
        date_of("bar_time").alias("bar_date"),
        "layer",
        "close_price",
        "volume",
        change_pct("close_price", "ref_price").alias("change_pct"),
        "sma20",
        "rsi14",
    )


def reconcile_minute_bars(daily_bars: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Reconcile each session's minute bars with the vendor's daily bar, reading only the date range they cover."""
    first_day, last_day = (
        start_of_day(time_literal(ts))
        for ts in minute_bars.agg(F.min("bar_time"), F.max("bar_time")).first()
    )
    daily_in_range = daily_bars.filter(
        (F.col("bar_time") >= first_day)
        & (F.col("bar_time") < last_day + F.lit(timedelta(days=1)))
    )
    daily_values = daily_in_range.groupBy(
        "ticker", date_of("bar_time").alias("bar_date")
    ).agg(
        F.max_by("close_price", "bar_time").alias("daily_close"),
        F.max_by("volume", "bar_time").alias("daily_volume"),
    )
    status = (
        F.when(F.isnull("daily_close"), "no_daily_bar")
        .when(
            F.abs(F.col("minute_close") - F.col("daily_close")) > CLOSE_TOLERANCE,
            "close_differs",
        )
        .when(F.col("minute_volume") != F.col("daily_volume"), "volume_differs")
        .otherwise("match")
    )
    return (
        _aggregate_sessions(minute_bars)
        .join(daily_values, ["ticker", "bar_date"], "left")
        .withColumn("status", status)
    )


def _aggregate_sessions(minute_bars: DataFrame) -> DataFrame:
    return minute_bars.groupBy("ticker", date_of("bar_time").alias("bar_date")).agg(
        F.count("*").alias("minutes"),
        F.max_by("close_price", "bar_time").alias("minute_close"),
        F.sum("volume").alias("minute_volume"),
    )
