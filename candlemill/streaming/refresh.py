"""Streaming service that responds to dashboard refresh requests as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.calendar import start_of_day, time_literal
from candlemill.operators.messages import get_valid_requests
from candlemill.plans.refresh import serve_refresh_requests
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.topics import Topic
from candlemill.streaming.runs import StreamRun


def start_refresh_service(
    requests_df: DataFrame,
    read_minute_bars: Callable[[], DataFrame],
    topic: Topic,
    run: StreamRun,
) -> StreamingQuery:
    """Publish the trading day's bars to date for each new request, reading only the requested days and tickers.

    Delivery is exactly-once for a folder topic and at-least-once for Kafka, which may receive an interrupted
    batch twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_to_shared_dir(batch_df)
        min_time, max_time = map(
            time_literal,
            batch_df.agg(F.min("received_at"), F.max("received_at")).first(),
        )
        bars_df = read_minute_bars().filter(
            F.col("bar_time").between(start_of_day(min_time), max_time)
        )
        bars_df = bars_df.join(
            get_valid_requests(batch_df).select("ticker").distinct(), "ticker"
        )
        # The query id is unique to this stream and stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        serve_refresh_requests(batch_df, bars_df, topic, f"{query_id}-{batch_id}")

    return run.each_batch("refresh_service", requests_df, process_batch)
