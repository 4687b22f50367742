"""Parsing and serialization for the two JSON wire formats: feed messages and dashboard requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.json_values import (
    allow_duplicate_json_keys,
    parse_iso_timestamp,
    json_number,
    json_string,
    json_integer,
    parse_json_strict,
)
from candlemill.session import get_task_count

# JSON field names used by bar records and single quotes.
STRING_FIELDS = ("ticker", "time", "timestamp")
NUMBER_FIELDS = ("open", "high", "low", "close", "price", "volume")
BAR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

_RECORD_TYPE = f"struct<{', '.join(f'`{name}`: variant' for name in STRING_FIELDS + NUMBER_FIELDS)}>"


def with_message_kind(messages_df: DataFrame) -> DataFrame:
    """Add ``kind``: 'empty' for no payload, 'bars' for a JSON array, 'quote' for a JSON object, else 'broken'."""
    document = F.col("document")
    kind = (
        F.when(F.zeroifnull(F.length("payload")) == 0, "empty")
        .when(F.isnotnull(document.try_cast("array<variant>")), "bars")
        .when(F.isnotnull(document.try_cast(_RECORD_TYPE)), "quote")
        .otherwise("broken")
    )
    return _with_parsed_json(messages_df).withColumn("kind", kind).drop("document")


def parse_message_fields(messages_df: DataFrame) -> DataFrame:
    """Explode each message into one row per JSON object, with one column per field.

    Fields that are missing or have the wrong JSON type are null; malformed messages are dropped.
    """
    document = F.col("document")
    records = F.coalesce(
        document.try_cast(f"array<{_RECORD_TYPE}>"),
        F.array(document.try_cast(_RECORD_TYPE)),
    )
    return (
        _with_parsed_json(_repartition_for_parsing(messages_df))
        .select(
            "msg_offset",
            "published_at",
            F.posexplode_outer(records).alias("position", "record"),
        )
        .filter(F.isnotnull("record"))
        .select(
            "msg_offset",
            "position",
            "published_at",
            *(json_string(f"record.{name}").alias(name) for name in STRING_FIELDS),
            *(json_number(f"record.{name}").alias(name) for name in NUMBER_FIELDS),
            json_integer("record.volume").alias("whole_volume"),
        )
    )


def parse_feed_records(messages_df: DataFrame) -> DataFrame:
    """Parse bars and single quotes into one flat, typed schema. ``price`` falls back to a bar's close."""
    return parse_message_fields(messages_df).select(
        "msg_offset",
        "position",
        "published_at",
        "ticker",
        parse_iso_timestamp(F.coalesce("time", "timestamp")).alias("event_time"),
        *(F.col(name).alias(f"{name}_price") for name in ("open", "high", "low")),
        F.coalesce("price", "close").alias("price"),
        "volume",
    )


def bar_to_json() -> Column:
    """Serialize a bar as a JSON object in the feed message format."""
    record = F.struct(
        F.col("bar_time").alias("time"),
        *(
            F.col(f"{name}_price").alias(name)
            for name in ("open", "high", "low", "close")
        ),
        "volume",
        "ticker",
    )
    return F.to_json(
        record, {"ignoreNullFields": "false", "timestampNTZFormat": BAR_TIME_FORMAT}
    )


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Extract ``ticker`` from each dashboard request body, or null if the body does not specify one."""
    allow_duplicate_json_keys(requests_df.sparkSession)
    ticker_field = F.try_variant_get(parse_json_strict("body"), "$.ticker", "variant")
    # Exploding a single-element array blocks predicate pushdown, which would re-parse the body for later filters.
    return requests_df.select(
        "request_id",
        "received_at",
        F.explode_outer(F.array(ticker_field)).alias("field"),
    ).select(
        "request_id",
        "received_at",
        F.nullif(json_string("field"), F.lit("")).alias("ticker"),
    )


def get_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the parsed dashboard requests that specify a ticker."""
    return parse_requests(requests_df).filter(F.isnotnull("ticker"))


def _repartition_for_parsing(messages_df: DataFrame) -> DataFrame:
    """Repartition streaming or under-partitioned input.

    Parsing costs far more than shuffling, and a batch may arrive as a single file or partition.
    """
    spark = messages_df.sparkSession
    if (
        messages_df.isStreaming
        or messages_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    ):
        return messages_df.repartition(get_task_count(spark), "msg_offset")
    return messages_df


def _with_parsed_json(messages_df: DataFrame) -> DataFrame:
    allow_duplicate_json_keys(messages_df.sparkSession)
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    return messages_df.withColumn("document", payload_text).withColumn(
        "document", parse_json_strict("document")
    )
