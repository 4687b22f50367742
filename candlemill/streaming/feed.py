"""Streaming queries on the message topic: running totals, their change log, live minute bars and the archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.calendar import date_hour, date_of, floor_time
from candlemill.functions.json_values import parse_iso_timestamp
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.messages import (
    parse_feed_records,
    parse_message_fields,
    with_message_kind,
)
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.live_tables import LiveTable
from candlemill.sources.stores import TableStore
from candlemill.sources.tables import BAR_SCHEMA, SCHEMAS
from candlemill.streaming.runs import Sink, StreamRun

LOG_INTERVAL = timedelta(seconds=10)
ARCHIVE_SCHEMA = (
    f"{SCHEMAS['feed_messages']}, kind string, area string, publish_date date"
)

_SUM_COLUMNS = ("prices", "price_sum", "total_volume")


def totals_store(spark: SparkSession, path: str) -> TableStore:
    """Return the table of all-time totals per ticker."""
    schema = "ticker string, record_count bigint, avg_price double, total_volume double"
    return LiveTable(spark, path, schema, key=["ticker"])


def start_running_totals(
    messages: DataFrame, sink: Sink | str, run: StreamRun
) -> StreamingQuery:
    """Start the speed layer, which emits the all-time average price and total volume of each updated ticker."""
    aggregates = F.count("*").alias("record_count"), F.avg("price").alias("avg_price")
    totals = (
        _parse_ticker_records(messages)
        .groupBy("ticker")
        .agg(*aggregates, F.sum("volume").alias("total_volume"))
    )
    return run.emit_changes("running_totals", totals, sink)


def change_log_store(spark: SparkSession, path: str) -> TableStore:
    """Return the change log table, which holds the updated ticker totals per ten-second interval of publish time."""
    schema = (
        "ticker string, interval_start timestamp_ntz, new_records bigint, avg_price double, total_volume double, "
        "hour bigint"
    )
    return TableStore(
        spark, path, schema, key=["ticker", "interval_start"], folder_by="hour"
    )


def start_change_log(
    messages: DataFrame, change_log: TableStore, run: StreamRun
) -> StreamingQuery:
    """Log running totals by publish time interval, so that the log is independent of micro-batch boundaries.

    Batches must arrive in publish order. A late record is counted in its ticker's latest logged interval to
    keep the totals correct, and is also written to ``late_records``.
    """
    state_schema = (
        "ticker string, interval_start timestamp_ntz, new_records bigint, "
        "prices bigint, price_sum double, total_volume double, batch_id bigint"
    )
    state_store = LiveTable(
        change_log.spark, run.path("state/change_log"), state_schema, key=["ticker"]
    )

    def update_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        last_intervals = state_df.select(
            "ticker", F.col("interval_start").alias("logged_in")
        )
        late_records = batch_df.join(last_intervals, "ticker").filter(
            F.col("published_at") < F.col("logged_in")
        )
        run.set_aside(
            "late_records", late_records, ["published_at", "msg_offset", "position"]
        )
        entries = checkpoint_to_shared_dir(_build_log_entries(state_df, batch_df))
        derived_columns = {
            "avg_price": F.try_divide("price_sum", "prices"),
            "hour": date_hour("interval_start"),
        }
        change_log.upsert(entries.withColumns(derived_columns))
        return entries.filter("is_last")

    records = _parse_ticker_records(messages).select(
        "ticker", "published_at", "msg_offset", "position", "price", "volume"
    )
    return run.fold_into("change_log", records, state_store, update_state)


def live_bar_store(spark: SparkSession, path: str) -> TableStore:
    """Return the table that holds the latest version of each one-minute bar."""
    schema = (
        f"{BAR_SCHEMA}, msg_offset bigint, times_sent bigint, "
        "sent_at timestamp_ntz, position int, batch_id bigint, hour bigint"
    )
    return TableStore(spark, path, schema, key=BAR_KEY, folder_by="hour")


def start_live_bars(
    messages: DataFrame, bar_store: TableStore, run: StreamRun
) -> StreamingQuery:
    """Deduplicate minute bars, keeping the version with the highest offset regardless of arrival order.

    Duplicates occur because messages resend the whole day. Offsets are not comparable across partitions, so on a
    partitioned topic the publish time takes precedence.
    """
    prices = {f"{name}_price": F.col(name) for name in ("open", "high", "low", "close")}
    sent_at = F.when(F.lit("msg_partition" in messages.columns), F.col("published_at"))
    incoming_bars = (
        parse_message_fields(messages)
        .withColumns(
            {
                "bar_time": parse_iso_timestamp("time"),
                "volume": F.col("whole_volume"),
                "sent_at": sent_at,
                **prices,
            }
        )
        .filter(
            F.isnotnull("ticker")
            & F.isnotnull("bar_time")
            & (F.col("close") > 0)
            & (F.col("volume") > 0)
        )
        .withColumns({"times_sent": F.lit(1), "hour": date_hour("bar_time")})
        .select(*(name for name in bar_store.columns if name != "batch_id"))
    )

    def update_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("sent_at", "msg_offset", "position", *prices, "volume")
        ).alias("newest")
        merged = (
            state_df.union(batch_df)
            .groupBy(*BAR_KEY, "hour")
            .agg(latest, F.sum("times_sent").alias("times_sent"))
        )
        return merged.select("*", "newest.*")

    return run.fold_into("live_bars", incoming_bars, bar_store, update_state)


def start_archive(messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append each raw message exactly once, by date, to ``area=archive`` or, if unparseable, ``area=quarantine``."""
    area = F.when(F.col("kind").isin("bars", "quote"), "archive").otherwise(
        "quarantine"
    )
    classified_df = with_message_kind(messages).withColumns(
        {"area": area, "publish_date": date_of("published_at")}
    )
    writer = (
        classified_df.writeStream.format("parquet")
        .partitionBy("area", "publish_date")
        .option("path", path)
    )
    return run.start(messages.sparkSession, "archive", writer)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived and quarantined messages.

    Reading the root path uses the file sink's metadata log, which excludes files left by failed attempts.
    """
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def replay_archive(spark: SparkSession, path: str) -> DataFrame:
    """Replay the archived messages as a stream that any consumer of the topic can read."""
    archived_df = (
        spark.readStream.schema(ARCHIVE_SCHEMA)
        .parquet(path)
        .filter(F.col("area") == "archive")
    )
    return archived_df.drop("kind", "area", "publish_date")


def summarise_archive(archive_df: DataFrame) -> DataFrame:
    """Return the message count, payload bytes and offset range per publish date and message kind."""
    return archive_df.groupBy("publish_date", "kind").agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.length("payload"))).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def _parse_ticker_records(messages: DataFrame) -> DataFrame:
    return parse_feed_records(messages).filter(F.isnotnull("ticker"))


def _build_log_entries(last_entries: DataFrame, records: DataFrame) -> DataFrame:
    """Build the log entries that a batch inserts or updates. Each ticker's last entry seeds its cumulative sums."""
    interval_totals = records.groupBy(
        "ticker", floor_time("published_at", LOG_INTERVAL).alias("interval_start")
    ).agg(
        F.count("*").alias("new_records"),
        F.count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
        F.sum("volume").alias("total_volume"),
        F.lit(True).alias("is_new"),
    )
    ticker_window = Window.partitionBy("ticker")
    running_window = ticker_window.orderBy("interval_start")
    last_logged_interval = F.max(
        F.when(F.isnull("is_new"), F.col("interval_start"))
    ).over(ticker_window)
    return (
        interval_totals.unionByName(last_entries, allowMissingColumns=True)
        .withColumn(
            "interval_start", F.greatest("interval_start", last_logged_interval)
        )
        .groupBy("ticker", "interval_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("new_records", *_SUM_COLUMNS)),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in _SUM_COLUMNS})
        .withColumn("is_last", F.isnull(F.lead("interval_start").over(running_window)))
        .filter("is_new")
    )
