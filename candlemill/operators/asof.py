"""As-of joins of requests to trades. Both sides are unioned and ordered by time, which avoids a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.skew import RunningAggregate, with_running_aggregates


def with_last_tick(
    requests_df: DataFrame, ticks_df: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Add the struct ``tick``: the ticker's last trade received at or before the request, or null."""
    return _asof_join(
        requests_df, ticks_df, RunningAggregate("max", F.col("own_tick")), is_hot
    )


def with_next_tick(
    requests_df: DataFrame, ticks_df: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Add the struct ``tick``: the ticker's first trade received strictly after the request, or null."""
    return _asof_join(
        requests_df,
        ticks_df,
        RunningAggregate("min", F.col("own_tick"), backward=True),
        is_hot,
    )


def _asof_join(
    requests_df: DataFrame,
    ticks_df: DataFrame,
    nearest_tick: RunningAggregate,
    is_hot: Column | None,
) -> DataFrame:
    value_columns = [
        name
        for name in ticks_df.columns
        if name not in ("ticker", "received_at", "tick_id")
    ]
    tick_struct = F.struct("received_at", "tick_id", *value_columns).alias("own_tick")
    trades_df = ticks_df.select("ticker", "received_at", "tick_id", tick_struct)
    events_df = requests_df.unionByName(trades_df, allowMissingColumns=True)
    # Nulls sort first, so trades precede requests with the same timestamp. The sort key is unique,
    # so even a single timestamp can be split across partitions.
    matched_df = with_running_aggregates(
        events_df,
        ["ticker"],
        ["received_at", "request_id", "tick_id"],
        {"tick": nearest_tick},
        is_hot,
    )
    return matched_df.filter(F.isnotnull("request_id")).select(
        *requests_df.columns, "tick"
    )
