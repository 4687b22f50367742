"""Streaming aggregations of the trade feed: candles, sliding windows, the quote board and session windows.

Every stored row holds a mergeable summary in its ``trading`` column, so each batch is aggregated and merged into
only the few rows it affects. Trades are partially aggregated within each task before the shuffle by ticker,
so a hot ticker does not cause skew.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.calendar import date_hour, date_of, floor_time
from candlemill.operators.cleaning import BAR_KEY, is_valid_tick
from candlemill.operators.series import with_sql
from candlemill.sources.live_tables import LiveTable
from candlemill.sources.stores import TableStore
from candlemill.streaming.runs import StreamRun

CANDLE_WIDTH = timedelta(minutes=1)
CANDLE_MAX_LATENESS = timedelta(minutes=10)
SPAN_WIDTH = timedelta(minutes=15)
SPAN_SLIDE = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=5)

INTERNAL_COLUMNS = ("trading", "batch_id", "hour", "end_date")
_TRADE_STRUCT = (
    "struct(tick_time, tick_id, price)",
    "struct<tick_time: timestamp_ntz, tick_id: bigint, price: double>",
)
# Summary field -> (merge function, expression for a single trade, data type).
_SUMMARY_AGGREGATES = {
    "first": ("min", *_TRADE_STRUCT),
    "last": ("max", *_TRADE_STRUCT),
    "high": ("max", "price", "double"),
    "low": ("min", "price", "double"),
    "ticks": ("sum", "1L", "bigint"),
    "volume": ("sum", "volume", "double"),
    "price_sum": ("sum", "price", "double"),
    "turnover": ("sum", "price * volume", "double"),
}
_SUMMARY_FIELDS = ", ".join(
    f"{name}: {data_type}" for name, (_, _, data_type) in _SUMMARY_AGGREGATES.items()
)
_INTERNAL_FIELDS = f"trading struct<{_SUMMARY_FIELDS}>, batch_id bigint"
_TOTAL_EXPRS = {
    "ticks": "trading.ticks",
    "total_volume": "trading.volume",
    "avg_price": "trading.price_sum / trading.ticks",
}
_HIGH_LOW_EXPRS = {"high_price": "trading.high", "low_price": "trading.low"}


def candle_store(spark: SparkSession, path: str) -> TableStore:
    """Return the store for one-minute candles built from trades."""
    schema = (
        "ticker string, bar_time timestamp_ntz, open_price double, high_price double, low_price double, "
        f"close_price double, volume double, ticks bigint, vwap double, {_INTERNAL_FIELDS}, hour bigint"
    )
    return TableStore(spark, path, schema, key=BAR_KEY, folder_by="hour")


def start_candles(
    ticks_df: DataFrame, store: TableStore, rejected_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Upsert candles, and append invalid trades and those over ten minutes late to ``rejected_path``.

    Lateness compares a trade's arrival time with its event time, so it does not depend on batch boundaries.
    """
    is_late = F.col("received_at") > F.col("tick_time") + F.lit(CANDLE_MAX_LATENESS)
    output_exprs = {
        "open_price": "trading.first.price",
        "close_price": "trading.last.price",
        "volume": "trading.volume",
        "ticks": "trading.ticks",
        "vwap": "trading.turnover / trading.volume",
    }
    rejection_reason = F.when(~is_valid_tick().eqNullSafe(True), "invalid").when(
        is_late, "too_late"
    )
    rejected_df = ticks_df.withColumn("reason", rejection_reason).filter(
        F.isnotnull("reason")
    )
    rejected_writer = rejected_df.writeStream.format("parquet").option(
        "path", rejected_path
    )
    return [
        _start_window_aggregation(
            "candles",
            ticks_df.filter(~is_late),
            store,
            CANDLE_WIDTH,
            CANDLE_WIDTH,
            output_exprs | _HIGH_LOW_EXPRS,
            run,
        ),
        run.start(store.spark, "rejected_ticks", rejected_writer),
    ]


def sliding_window_store(spark: SparkSession, path: str) -> TableStore:
    """Return the store for per-ticker aggregates over 15-minute windows that slide every five minutes."""
    schema = (
        "ticker string, span_start timestamp_ntz, ticks bigint, avg_price double, total_volume double, "
        f"high_price double, low_price double, {_INTERNAL_FIELDS}, hour bigint"
    )
    return TableStore(
        spark, path, schema, key=["ticker", "span_start"], folder_by="hour"
    )


def start_sliding_windows(
    ticks_df: DataFrame, store: TableStore, run: StreamRun
) -> StreamingQuery:
    """Upsert sliding window aggregates. A late trade updates all three windows that contain it."""
    return _start_window_aggregation(
        "sliding_spans",
        ticks_df,
        store,
        SPAN_WIDTH,
        SPAN_SLIDE,
        _TOTAL_EXPRS | _HIGH_LOW_EXPRS,
        run,
    )


def quote_store(spark: SparkSession, path: str) -> TableStore:
    """Return the store for the quote board: each ticker's latest trade and that day's aggregates."""
    schema = (
        "ticker string, tick_id bigint, tick_time timestamp_ntz, last_price double, "
        f"day_open double, day_high double, day_low double, day_volume double, day_ticks bigint, {_INTERNAL_FIELDS}"
    )
    return LiveTable(spark, path, schema, key=["ticker"])


def start_quote_board(
    ticks_df: DataFrame, store: TableStore, run: StreamRun
) -> StreamingQuery:
    """Upsert each ticker's latest quote. A late trade counts towards its own day and never overwrites a newer one."""
    output_exprs = {
        "tick_id": "trading.last.tick_id",
        "tick_time": "trading.last.tick_time",
        "last_price": "trading.last.price",
        "day_open": "trading.first.price",
        **{
            f"day_{name}": f"trading.{name}"
            for name in ("high", "low", "volume", "ticks")
        },
    }

    def update_state(state_df: DataFrame, trades_df: DataFrame) -> DataFrame:
        summaries_df = state_df.select("ticker", "trading").union(
            trades_df.select("ticker", _build_trade_summary())
        )
        daily_df = summaries_df.groupBy(
            "ticker", date_of("trading.last.tick_time").alias("day")
        ).agg(_merge_summaries())
        return with_sql(
            daily_df.groupBy("ticker").agg(F.max_by("trading", "day").alias("trading")),
            output_exprs,
        )

    return run.fold_trades_into(
        "quote_board", ticks_df, store, update_state, store.read_folders_of
    )


def session_store(spark: SparkSession, path: str) -> TableStore:
    """Return the store for session windows, keyed by ticker and end time.

    A row with null ``ticks`` is a tombstone for the former end time of a session that has since been extended.
    """
    schema = (
        "ticker string, start_time timestamp_ntz, end_time timestamp_ntz, ticks bigint, total_volume double, "
        f"avg_price double, {_INTERNAL_FIELDS}, end_date date"
    )
    return TableStore(
        spark, path, schema, key=["ticker", "end_time"], folder_by="end_date"
    )


def get_current_sessions(store: TableStore) -> DataFrame:
    """Return the stored sessions, including open ones and excluding tombstones."""
    return store.read_or_empty().filter(F.isnotnull("ticks"))


def start_session_windows(
    ticks_df: DataFrame, store: TableStore, run: StreamRun
) -> StreamingQuery:
    """Upsert session windows, split at gaps of over five minutes. A late trade may merge two sessions."""

    def read_state(trades_df: DataFrame) -> DataFrame:
        min_end_date = trades_df.agg(
            date_of(F.min("tick_time") - F.lit(SESSION_GAP))
        ).first()[0]
        recent_df = get_current_sessions(store).filter(
            F.col("end_date") >= min_end_date
        )
        return recent_df.join(
            trades_df.select("ticker").distinct(), "ticker", "left_semi"
        )

    def update_state(state_df: DataFrame, trades_df: DataFrame) -> DataFrame:
        # A time bucket is too short to contain a session gap, so all its trades belong to one session.
        bucket = floor_time("tick_time", SESSION_GAP).alias("block")
        buckets_df = (
            trades_df.select("ticker", bucket, _build_trade_summary())
            .groupBy("ticker", "block")
            .agg(_merge_summaries())
        )
        start_time = F.col("trading.first.tick_time")
        end_time = F.col("trading.last.tick_time")
        ticker_window = Window.partitionBy("ticker").orderBy(
            start_time, "trading.first.tick_id"
        )
        max_previous_end = F.max(end_time).over(
            ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = (
            buckets_df.unionByName(
                state_df.select("ticker", "trading", "end_time"),
                allowMissingColumns=True,
            )
            .withColumn(
                "follows_gap", start_time > max_previous_end + F.lit(SESSION_GAP)
            )
            .withColumn("spell", F.count_if("follows_gap").over(ticker_window))
            .groupBy("ticker", "spell")
            .agg(
                _merge_summaries(),
                F.collect_list("end_time").alias("old_ends"),
                F.count("block").alias("new_blocks"),
            )
            .filter(F.col("new_blocks") > 0)
            .withColumn(
                "end_time", F.explode(F.array_union("old_ends", F.array(end_time)))
            )
            .withColumn(
                "trading", F.when(F.col("end_time") == end_time, F.col("trading"))
            )
        )
        return with_sql(
            sessions_df.withColumns(
                {"start_time": start_time, "end_date": date_of("end_time")}
            ),
            _TOTAL_EXPRS,
        )

    return run.fold_trades_into("spells", ticks_df, store, update_state, read_state)


def _start_window_aggregation(
    name: str,
    ticks_df: DataFrame,
    store: TableStore,
    window_duration: timedelta,
    slide_duration: timedelta,
    output_exprs: Mapping[str, str],
    run: StreamRun,
) -> StreamingQuery:
    """Upsert one row per ticker and window. ``output_exprs`` maps output columns to SQL over the row's summary."""
    start_column = store.key[1]

    def assign_windows(df: DataFrame, event_time: Column) -> DataFrame:
        window_starts = (
            floor_time(event_time, slide_duration) - F.lit(offset * slide_duration)
            for offset in range(window_duration // slide_duration)
        )
        return df.withColumn(
            start_column, F.explode(F.array(*window_starts))
        ).withColumn("hour", date_hour(start_column))

    def read_state(trades_df: DataFrame) -> DataFrame:
        buckets_df = trades_df.select(
            floor_time("tick_time", slide_duration).alias("step")
        ).distinct()
        return store.read_folders_of(assign_windows(buckets_df, F.col("step")))

    def update_state(state_df: DataFrame, trades_df: DataFrame) -> DataFrame:
        buckets_df = trades_df.select(
            "ticker",
            floor_time("tick_time", slide_duration).alias("step"),
            _build_trade_summary(),
        )
        updates_df = assign_windows(
            buckets_df.groupBy("ticker", "step").agg(_merge_summaries()), F.col("step")
        ).drop("step")
        return with_sql(
            state_df.select(*updates_df.columns)
            .union(updates_df)
            .groupBy(*store.key, "hour")
            .agg(_merge_summaries()),
            output_exprs,
        )

    return run.fold_trades_into(name, ticks_df, store, update_state, read_state)


def _build_trade_summary() -> Column:
    return F.struct(
        *(
            F.expr(expr).alias(name)
            for name, (_, expr, _) in _SUMMARY_AGGREGATES.items()
        )
    ).alias("trading")


def _merge_summaries() -> Column:
    aggregates = (
        F.expr(f"{merge_fn}(trading.{name})").alias(name)
        for name, (merge_fn, _, _) in _SUMMARY_AGGREGATES.items()
    )
    return F.struct(*aggregates).alias("trading")
