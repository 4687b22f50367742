"""Match each live dashboard request to the next trade for its ticker.

A stream-stream join would pair each request with every trade in a five-minute window, which means millions for a
hot ticker. Instead, the two streams are unioned and each request is matched with a forward as-of join.

Trades, and requests with their best match so far, are partitioned by arrival hour. A micro-batch reads only the
partitions near its own rows, so the two streams can arrive in any order without unbounded streaming state.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.calendar import date_hour, seconds_between, time_literal
from candlemill.operators.asof import with_next_tick
from candlemill.operators.cleaning import is_valid_tick, get_latest_time
from candlemill.operators.messages import get_valid_requests
from candlemill.operators.skew import detect_hot_keys
from candlemill.sources.stores import TableStore, work_tables
from candlemill.streaming.runs import StreamRun

REQUEST_TIMEOUT = timedelta(minutes=5)
_TRADE_COLUMNS = ("ticker", "received_at", "tick_id", "price")


def outcome_store(spark: SparkSession, path: str) -> TableStore:
    """Return the outcomes table, with one row per request: 'answered' with the matched trade, or 'timed_out'."""
    schema = (
        "request_id bigint, ticker string, status string, tick_id bigint, price double, wait_seconds double, "
        "hour bigint"
    )
    return TableStore(spark, path, schema, key=["request_id"], folder_by="hour")


def start_request_matching(
    requests: DataFrame, ticks: DataFrame, outcomes: TableStore, run: StreamRun
) -> StreamingQuery:
    """Publish each request's outcome once the latest trade is more than ``run.lateness`` past the request's timeout.

    If a better match arrives after that, the published outcome is updated.
    """
    spark = outcomes.spark
    received_at = F.col("received_at")
    schema = "ticker string, received_at timestamp_ntz, tick_id bigint, price double, hour bigint"
    trade_store = TableStore(
        spark,
        run.path("state/arrived_trades"),
        schema,
        key=["received_at"],
        folder_by="hour",
    )
    match_store = _match_store(spark, run)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with work_tables(spark) as materialize:
            match_batch(batch_df, materialize)

    def match_batch(
        batch_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> None:
        # Repeating any step yields the same matches, so a batch can safely be retried after a failure.
        match_store.recover()
        batch_df = materialize(
            batch_df.distinct().withColumn("hour", date_hour(received_at))
        )
        trades = batch_df.filter(F.isnotnull("tick_id"))
        new_requests = batch_df.filter(F.isnull("tick_id"))
        trade_store.append(trades)
        affected = (
            _within_reach(match_store, trades, -REQUEST_TIMEOUT)
            .drop("tick")
            .unionByName(new_requests.drop("tick_id", "price"))
        )
        affected = materialize(affected.distinct())
        candidates = _within_reach(trade_store, affected, REQUEST_TIMEOUT).select(
            *_TRADE_COLUMNS
        )
        is_hot = detect_hot_keys(
            affected.select("ticker").union(candidates.select("ticker")), "ticker"
        )
        updated_matches = materialize(with_next_tick(affected, candidates, is_hot))
        match_store.upsert(updated_matches)

        latest_time = time_literal(
            get_latest_time(trade_store.read_last_folder(), "received_at")
        )
        pending = (
            _get_unpublished_matches(match_store, outcomes)
            .unionByName(updated_matches)
            .distinct()
        )
        _publish_outcomes(
            pending.filter(
                received_at < latest_time - F.lit(REQUEST_TIMEOUT + run.lateness)
            ),
            outcomes,
        )

    trades = ticks.filter(is_valid_tick()).select(*_TRADE_COLUMNS)
    return run.each_batch(
        "request_matching",
        get_valid_requests(requests).unionByName(trades, True),
        process_batch,
    )


def flush_pending_outcomes(outcomes: TableStore, run: StreamRun) -> None:
    """Publish all pending outcomes. Call this once the feed has ended and the stream has stopped."""
    match_store = _match_store(outcomes.spark, run)
    match_store.recover()
    _publish_outcomes(_get_unpublished_matches(match_store, outcomes), outcomes)


def _match_store(spark: SparkSession, run: StreamRun) -> TableStore:
    schema = (
        "request_id bigint, ticker string, received_at timestamp_ntz, "
        "tick struct<received_at: timestamp_ntz, tick_id: bigint, price: double>, hour bigint"
    )
    return TableStore(
        spark,
        run.path("state/request_matches"),
        schema,
        key=["request_id"],
        folder_by="hour",
    )


def _within_reach(store: TableStore, events: DataFrame, offset: timedelta) -> DataFrame:
    """Read the rows that may have arrived within ``offset`` after any event, or before it if ``offset`` is negative."""
    endpoints = events.select(
        F.explode(F.array("received_at", F.col("received_at") + F.lit(offset))).alias(
            "moment"
        )
    )
    time_range = map(
        time_literal, endpoints.agg(F.min("moment"), F.max("moment")).first()
    )
    hours = endpoints.select(date_hour("moment").alias("hour"))
    return store.read_folders_of(hours).filter(
        F.col("received_at").between(*time_range)
    )


def _get_unpublished_matches(
    match_store: TableStore, outcomes: TableStore
) -> DataFrame:
    """Return matches from the last published hour onward. Outcomes are published in order, so none earlier is pending."""
    outcomes.recover()
    last_hour = outcomes.read_last_folder().agg(F.max("hour")).first()[0]
    return match_store.read_or_empty().filter(F.col("hour") >= (last_hour or 0))


def _publish_outcomes(matches: DataFrame, outcomes: TableStore) -> None:
    wait_seconds = seconds_between("received_at", "tick.received_at")
    match_columns = {
        "tick_id": F.col("tick.tick_id"),
        "price": F.col("tick.price"),
        "wait_seconds": wait_seconds.cast("double"),
    }
    is_answered = wait_seconds <= REQUEST_TIMEOUT.total_seconds()
    outcomes_df = matches.select(
        "request_id",
        "ticker",
        F.when(is_answered, "answered").otherwise("timed_out").alias("status"),
        *(
            F.when(is_answered, value).alias(name)
            for name, value in match_columns.items()
        ),
        "hour",
    )
    outcomes.upsert(outcomes_df.subtract(outcomes.read_folders_of(outcomes_df)))
