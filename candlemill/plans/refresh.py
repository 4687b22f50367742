"""Serve dashboard refresh requests by publishing the ticker's intraday bars up to the request time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.calendar import date_of
from candlemill.operators.cleaning import deduplicate_bars
from candlemill.operators.messages import bar_to_json, parse_requests
from candlemill.operators.skew import salted_left_join
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.topics import Topic


def build_refresh_responses(
    requests_df: DataFrame, minute_bars_df: DataFrame
) -> DataFrame:
    """Build one response per request: 'rejected' without a ticker, else the day's bars up to the request as JSON.

    Only requested trading sessions are serialized, each once. A session is shuffled as a single row of at most
    one day's minute bars, regardless of how many requests reference it.
    """
    parsed_df = checkpoint_to_shared_dir(
        parse_requests(requests_df).withColumn("day", date_of("received_at"))
    )
    sessions_df = (
        deduplicate_bars(minute_bars_df.filter(F.isnotnull("bar_time")))
        .withColumn("day", date_of("bar_time"))
        .join(parsed_df.select("ticker", "day").distinct(), ["ticker", "day"])
        .groupBy("ticker", "day")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("bar_time", "volume", bar_to_json().alias("json"))
                )
            ).alias("bars")
        )
    )
    joined_df = salted_left_join(
        parsed_df, sessions_df, ["ticker", "day"], row_id="request_id"
    ).withColumn(
        "sent",
        F.filter(
            F.coalesce("bars", F.array()),
            lambda bar: bar["bar_time"] <= F.col("received_at"),
        ),
    )
    null_volume = F.lit(None).cast("bigint")
    response_cols = {
        "bar_count": F.size("sent").cast("bigint"),
        "last_bar_time": F.array_max("sent.bar_time"),
        "total_volume": F.aggregate(
            "sent.volume", null_volume, lambda acc, x: F.coalesce(acc + x, acc, x)
        ),
        "payload": F.concat(F.lit("["), F.array_join("sent.json", ","), F.lit("]")),
    }
    is_accepted = F.isnotnull("ticker")
    return joined_df.select(
        "request_id",
        "received_at",
        F.when(is_accepted, "published").otherwise("rejected").alias("status"),
        "ticker",
        *(
            F.when(is_accepted, value).alias(name)
            for name, value in response_cols.items()
        ),
    )


def serve_refresh_requests(
    requests_df: DataFrame,
    minute_bars_df: DataFrame,
    topic: Topic,
    batch_id: str | None = None,
) -> DataFrame:
    """Publish one message per accepted request, and return the responses to all requests."""
    responses_df = checkpoint_to_shared_dir(
        build_refresh_responses(requests_df, minute_bars_df)
    )
    topic.publish(
        responses_df.filter(F.col("status") == "published").select(
            F.col("request_id").alias("msg_offset"),
            F.col("received_at").alias("published_at"),
            F.col("payload").cast("binary"),
        ),
        batch_id,
    )
    return responses_df.drop("received_at")
