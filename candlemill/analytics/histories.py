"""Reports on each ticker's daily history: length checks, revisions, gaps and weekly/monthly rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.calendar import date_of, is_weekday, trading_date_after
from candlemill.functions.market import ohlcv_aggs
from candlemill.functions.numbers import change_pct
from candlemill.operators.cleaning import (
    BAR_KEY,
    clean_bars,
    has_all_prices,
    is_traded_bar,
)
from candlemill.operators.features import (
    HORIZONS,
    MIN_TRAINING_ROWS,
    SHORT_HISTORY_BARS,
    WINDOW_ROWS,
)
from candlemill.operators.indicators import WARM_UP_BARS
from candlemill.operators.series import BAR_LAYOUT
from candlemill.operators.skew import (
    RunningAggregate,
    broadcast_if_small,
    detect_hot_keys,
    running_count,
    with_running_aggregates,
)
from candlemill.session import checkpoint_to_shared_dir

# A fetch that revises at least this many closes by more than this percentage is a restatement, not a correction.
RESTATEMENT_BARS, RESTATEMENT_PCT = 20, 3


def check_min_history(raw_bars: DataFrame) -> DataFrame:
    """Count each ticker's rows at every pipeline stage and flag which minimum-history checks it passes."""
    clean_counts = (
        clean_bars(raw_bars)
        .withColumns(
            {
                "is_scorable": (BAR_LAYOUT.position() >= WARM_UP_BARS)
                & has_all_prices(),
                "has_targets": F.isnotnull(BAR_LAYOUT.later("bar_time", max(HORIZONS))),
            }
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
            F.count_if("is_scorable").alias("scorable_rows"),
            F.count_if(F.col("is_scorable") & F.col("has_targets")).alias(
                "feature_rows"
            ),
        )
    )
    return (
        raw_bars.groupBy("ticker")
        .agg(F.count("*").alias("landed_rows"))
        .join(clean_counts, "ticker", "left")
        .fillna(0)
        .withColumns(
            {
                "can_build": F.col("bars") > SHORT_HISTORY_BARS,
                "can_tune": F.col("feature_rows") >= MIN_TRAINING_ROWS,
                "can_forecast": F.col("scorable_rows") >= WINDOW_ROWS,
            }
        )
    )


def compute_horizon_dates(bars: DataFrame) -> DataFrame:
    """Return the planned forecast date (a weekday) and the actual target bar date for each bar and horizon."""
    target_dates = F.array(
        *(
            F.struct(
                F.lit(horizon).alias("horizon"),
                date_of(BAR_LAYOUT.later("bar_time", horizon)).alias("actual_date"),
            )
            for horizon in HORIZONS
        )
    )
    return (
        bars.select(*BAR_KEY, target_dates.alias("later"))
        .select(*BAR_KEY, F.inline("later"))
        .withColumn("planned_date", trading_date_after("bar_time", F.col("horizon")))
        .select(*BAR_KEY, "horizon", "planned_date", "actual_date")
        .withColumn("slip_days", F.datediff("actual_date", "planned_date"))
    )


def build_bar_versions(raw_bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar's close and volume, with validity intervals based on fetch time."""
    is_hot_key = detect_hot_keys(raw_bars, "ticker")
    fetches = (
        raw_bars.filter(is_traded_bar())
        .select(*BAR_KEY, "bar_id", "close_price", "volume", "fetched_at")
        .distinct()
    )
    prev_fetch = RunningAggregate(
        "max", F.struct("bar_id", "close_price", "volume"), exclusive=True
    )
    is_unchanged = (F.col("previous.close_price") == F.col("close_price")) & (
        F.col("previous.volume") == F.col("volume")
    )
    versions = with_running_aggregates(
        fetches, BAR_KEY, ["bar_id"], {"previous": prev_fetch}, is_hot_key
    ).filter(F.isnull("previous") | ~is_unchanged)
    next_version = RunningAggregate(
        "min", F.struct("bar_id", "fetched_at"), backward=True, exclusive=True
    )
    return with_running_aggregates(
        versions,
        BAR_KEY,
        ["bar_id"],
        {"version_no": running_count(), "next": next_version},
        is_hot_key,
    ).select(
        *BAR_KEY,
        F.col("version_no").cast("int"),
        "close_price",
        "volume",
        F.col("fetched_at").alias("known_from"),
        F.col("next.fetched_at").alias("known_until"),
        change_pct("close_price", "previous.close_price").alias("close_revision_pct"),
    )


def detect_restatements(raw_bars: DataFrame) -> DataFrame:
    """Find fetches that rescaled much of a ticker's history (e.g. after a split) and count the bars they missed.

    A stale bar keeps its pre-restatement price, which indicators see as a spurious price spike.
    """
    versions = checkpoint_to_shared_dir(build_bar_versions(raw_bars))
    revision_pct = F.col("close_revision_pct")
    restatements = (
        versions.filter(F.abs(revision_pct) > RESTATEMENT_PCT)
        .groupBy("ticker", F.col("known_from").alias("fetched_at"))
        .agg(
            F.count("*").alias("restated_bars"),
            F.max("bar_time").alias("restated_through"),
            (1 + F.avg(revision_pct) / 100).alias("price_factor"),
        )
        .filter(F.col("restated_bars") >= RESTATEMENT_BARS)
    )
    is_stale = (F.col("bar_time") < F.col("restated_through")) & (
        F.col("known_from") < F.col("fetched_at")
    )
    current_versions = versions.filter(F.isnull("known_until"))
    return (
        restatements.join(current_versions, "ticker")
        .groupBy(*restatements.columns)
        .agg(F.count_if(is_stale).alias("stale_bars"))
    )


def build_market_calendar(raw_bars: DataFrame) -> DataFrame:
    """Return each date with a traded bar, along with cumulative session counts and its previous and next session.

    A session is a weekday on which any ticker traded. The unpartitioned windows process only one row per date.
    """
    session_date = F.when(is_weekday("day"), F.col("day"))
    date_window = Window.orderBy("day")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dates = (
        raw_bars.filter(is_traded_bar())
        .select(date_of("bar_time").alias("day"))
        .distinct()
    )
    return dates.withColumns(
        {
            "sessions_before": F.count(session_date).over(preceding_window),
            "sessions_through": F.count(session_date).over(date_window),
            "previous_session": F.max(session_date).over(preceding_window),
            "next_session": F.min(session_date).over(following_window),
        }
    )


def find_session_gaps(raw_bars: DataFrame) -> DataFrame:
    """Find runs of consecutive missing sessions between each ticker's first and last bar.

    Gaps are derived from the calendar positions of adjacent bars, which avoids generating a row per missing session.
    """
    calendar = broadcast_if_small(build_market_calendar(raw_bars))
    bar_intervals = (
        clean_bars(raw_bars)
        .join(calendar, date_of("bar_time") == F.col("day"))
        .withColumns(
            {
                "missed": BAR_LAYOUT.later("sessions_before")
                - F.col("sessions_through"),
                "last_missed": BAR_LAYOUT.later("previous_session"),
                "next_close": BAR_LAYOUT.later("close_price"),
                "weekday_bars": BAR_LAYOUT.so_far(
                    "sum(sessions_through - sessions_before)"
                ),
            }
        )
    )
    # Merge intervals separated only by weekend bars into a single gap.
    return (
        bar_intervals.filter(F.col("missed") > 0)
        .groupBy("ticker", "weekday_bars")
        .agg(
            F.min("next_session").alias("gap_start"),
            F.max("last_missed").alias("gap_end"),
            F.sum("missed").alias("sessions_missed"),
            F.min_by("close_price", "bar_time").alias("close_before"),
            F.max_by("next_close", "bar_time").alias("close_after"),
        )
        .drop("weekday_bars")
    )


def forward_fill_closes(raw_bars: DataFrame) -> DataFrame:
    """Forward-fill closes to produce one row per ticker and session between the ticker's first and last bar."""
    calendar = broadcast_if_small(build_market_calendar(raw_bars))
    first_covered = F.col("sessions_before") + 1
    filled_bars = (
        clean_bars(raw_bars)
        .join(calendar, date_of("bar_time") == F.col("day"))
        .withColumn(
            "last_covered",
            F.coalesce(BAR_LAYOUT.later("sessions_before"), "sessions_through"),
        )
        .filter(first_covered <= F.col("last_covered"))
        .withColumn("session", F.explode(F.sequence(first_covered, "last_covered")))
    )
    sessions = calendar.filter(is_weekday("day")).selectExpr(
        "sessions_through AS session", "day AS session_date"
    )
    stale_days = F.datediff("session_date", date_of("bar_time"))
    return filled_bars.join(sessions, "session").select(
        "ticker",
        "session_date",
        "close_price",
        F.when(stale_days == 0, F.col("volume")).otherwise(0).alias("volume"),
        stale_days.alias("stale_days"),
    )


def aggregate_period_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to weekly and monthly OHLCV bars, with each ticker's period-over-period percent change."""
    periods = F.array(
        *(
            F.struct(
                F.lit(period_kind).alias("period_kind"),
                F.trunc(date_of("bar_time"), period_kind).alias("period_start"),
            )
            for period_kind in ("week", "month")
        )
    )
    prev_close = F.lag("close_price").over(
        Window.partitionBy("ticker", "period_kind").orderBy("period_start")
    )
    return (
        bars.repartition("ticker")
        .select("*", F.inline(periods))
        .groupBy("ticker", "period_kind", "period_start")
        .agg(*ohlcv_aggs())
        .withColumn("change_pct", change_pct("close_price", prev_close))
    )
