"""Streaming jobs that read landed input tables, write an output table and return it on termination.

By default a job processes all available input, using a new directory under ``spark.checkpoint.dir``.
Given a :class:`StreamRun`, it uses that run's directory, resumes from its checkpoint, and may run continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.session import new_work_dir
from candlemill.sources.tables import read_table, stream_table
from candlemill.sources.topics import FolderTopic, Topic
from candlemill.streaming import alerts, feed, indicators, matching, refresh, trades
from candlemill.streaming.runs import Sink, StreamRun, await_all


def speed_layer_running_totals(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    topic: Topic | None = None,
    sink: Sink | str | None = None,
) -> DataFrame:
    """Compute each ticker's all-time average price and total volume.

    ``topic`` overrides the input table and ``sink`` overrides the output table.
    """
    run = run or _create_default_run(spark)
    totals_store = feed.totals_store(spark, run.path("running_totals"))
    await_all(
        feed.start_running_totals(
            _read_feed_messages(spark, data_dir, run, topic),
            sink or totals_store.upsert,
            run,
        )
    )
    return totals_store.read_or_empty()


def refresh_to_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline end to end: publish refresh responses to a topic, then run the speed layer on it."""
    run = _create_default_run(spark)
    topic = FolderTopic(run.path("topic"))
    requests_df = stream_table(spark, data_dir, "refresh_requests", run.files_per_batch)
    await_all(
        refresh.start_refresh_service(
            requests_df, lambda: read_table(spark, data_dir, "minute_bars"), topic, run
        )
    )
    return speed_layer_running_totals(spark, data_dir, run, topic)


def stream_running_updates(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Build the speed layer's change log: the updated totals of the tickers that changed in each ten-second interval."""
    run = run or _create_default_run(spark)
    change_log_store = feed.change_log_store(spark, run.path("change_log"))
    await_all(
        feed.start_change_log(
            _read_feed_messages(spark, data_dir, run, topic), change_log_store, run
        )
    )
    return change_log_store.read_or_empty().drop("hour")


def stream_feed_archive(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Archive all messages by day, quarantine the malformed ones, and return counts of what was stored."""
    run = run or _create_default_run(spark)
    await_all(
        feed.start_archive(
            _read_feed_messages(spark, data_dir, run, topic), run.path("messages"), run
        )
    )
    return feed.summarise_archive(feed.read_archive(spark, run.path("messages")))


def stream_minute_bars_upsert(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Upsert one-minute bars into the live table, keeping only the latest version of each bar."""
    run = run or _create_default_run(spark)
    bar_store = feed.live_bar_store(spark, run.path("live_bars"))
    await_all(
        feed.start_live_bars(
            _read_feed_messages(spark, data_dir, run, topic), bar_store, run
        )
    )
    return bar_store.read_or_empty().drop("sent_at", "position", "batch_id", "hour")


def stream_minute_candles(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Aggregate the trade feed into one-minute candles, quarantining invalid and very late trades."""
    run = run or _create_default_run(spark)
    candle_store = trades.candle_store(spark, run.path("candles"))
    await_all(
        *trades.start_candles(
            _read_price_ticks(spark, data_dir, run),
            candle_store,
            run.path("rejected_ticks"),
            run,
        )
    )
    return candle_store.read_or_empty().drop(*trades.INTERNAL_COLUMNS)


def stream_sliding_15_minutes(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Aggregate each ticker's price and volume over 15-minute windows that slide every five minutes."""
    run = run or _create_default_run(spark)
    window_store = trades.sliding_window_store(spark, run.path("sliding_spans"))
    await_all(
        trades.start_sliding_windows(
            _read_price_ticks(spark, data_dir, run), window_store, run
        )
    )
    return window_store.read_or_empty().drop(*trades.INTERNAL_COLUMNS)


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain the quote board: each ticker's latest trade, with that day's open, high, low and volume."""
    run = run or _create_default_run(spark)
    quote_store = trades.quote_store(spark, run.path("quotes"))
    await_all(
        trades.start_quote_board(
            _read_price_ticks(spark, data_dir, run), quote_store, run
        )
    )
    return quote_store.read_or_empty().drop(*trades.INTERNAL_COLUMNS)


def stream_trading_spells(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Group each ticker's trades into session windows, whose gaps reveal trading halts and feed outages."""
    run = run or _create_default_run(spark)
    session_store = trades.session_store(spark, run.path("spells"))
    await_all(
        trades.start_session_windows(
            _read_price_ticks(spark, data_dir, run), session_store, run
        )
    )
    return trades.get_current_sessions(session_store).drop(*trades.INTERNAL_COLUMNS)


def stream_price_limit_alerts(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit one alert per ticker, day and side on which trades reached the 7% upper or lower price limit."""
    run = run or _create_default_run(spark)
    alert_store = alerts.alert_store(spark, run.path("limit_alerts"))
    ticks_df = _read_price_ticks(spark, data_dir, run)
    await_all(
        alerts.start_limit_alerts(
            ticks_df,
            lambda: read_table(spark, data_dir, "daily_bars"),
            alert_store,
            run,
        )
    )
    return alert_store.read_or_empty().drop("first_id", "batch_id")


def stream_live_indicators(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute each ticker's RSI and MACD as of its latest trade."""
    run = run or _create_default_run(spark)
    indicator_store = indicators.indicator_store(spark, run.path("live_indicators"))
    await_all(
        indicators.start_live_indicators(
            _read_price_ticks(spark, data_dir, run), indicator_store.upsert, run
        )
    )
    return indicator_store.read_or_empty()


def stream_request_next_tick(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    feed_has_ended: bool = False,
) -> DataFrame:
    """Match each dashboard request to its ticker's next trade, with a five-minute timeout.

    A resumable run leaves its most recent requests pending, unless ``feed_has_ended`` is set.
    """
    feed_has_ended = feed_has_ended or run is None
    run = run or _create_default_run(spark)
    outcome_store = matching.outcome_store(spark, run.path("request_outcomes"))
    requests_df = stream_table(spark, data_dir, "refresh_requests", run.files_per_batch)
    await_all(
        matching.start_request_matching(
            requests_df, _read_price_ticks(spark, data_dir, run), outcome_store, run
        )
    )
    if feed_has_ended:
        matching.flush_pending_outcomes(outcome_store, run)
    return outcome_store.read_or_empty().drop("hour")


def _create_default_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_work_dir(spark, "stream"), interval=None)


def _read_feed_messages(
    spark: SparkSession, data_dir: str, run: StreamRun, topic: Topic | None
) -> DataFrame:
    return (
        topic.stream(spark)
        if topic
        else stream_table(spark, data_dir, "feed_messages", run.files_per_batch)
    )


def _read_price_ticks(spark: SparkSession, data_dir: str, run: StreamRun) -> DataFrame:
    return stream_table(spark, data_dir, "price_ticks", run.files_per_batch)
