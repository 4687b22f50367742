"""Emit one alert per ticker, day and side when live trades reach the daily price limit."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.calendar import day_number
from candlemill.functions.market import price_limit_side
from candlemill.operators.cleaning import is_traded_bar
from candlemill.operators.skew import broadcast_or_salted_join
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.stores import TableStore
from candlemill.streaming.runs import StreamRun


def alert_store(spark: SparkSession, path: str) -> TableStore:
    """Return the alerts table, which holds each alert's first trade, trade count and total volume."""
    schema = (
        "ticker string, trade_date date, side int, ref_price double, first_time timestamp_ntz, first_price double, "
        "ticks bigint, volume double, first_id bigint, batch_id bigint"
    )
    return TableStore(
        spark,
        path,
        schema,
        key=["ticker", "trade_date", "side"],
        folder_by="trade_date",
    )


def start_limit_alerts(
    ticks: DataFrame,
    read_daily_bars: Callable[[], DataFrame],
    alerts: TableStore,
    run: StreamRun,
) -> StreamingQuery:
    """Start the price limit alert stream. Daily bars are reloaded when their files or the trade dates change.

    Each trade is evaluated against the closing prices available when it arrives.
    """

    @lru_cache(maxsize=8)
    def load_previous_closes(days: tuple[int, ...], input_files_hash: int) -> DataFrame:
        return checkpoint_to_shared_dir(get_previous_closes(read_daily_bars(), days))

    def read_affected_partitions(batch_df: DataFrame) -> DataFrame:
        return alerts.read_folders_of(
            batch_df.withColumn("trade_date", F.date_from_unix_date("day"))
        )

    def update_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        days = tuple(
            sorted(day for (day,) in batch_df.select("day").distinct().collect())
        )
        previous_closes = load_previous_closes(
            days, hash(frozenset(read_daily_bars().inputFiles()))
        )
        limit_trades = (
            broadcast_or_salted_join(
                batch_df, previous_closes, ["ticker", "day"], row_id="tick_id"
            )
            .withColumns(
                {
                    "trade_date": F.date_from_unix_date("day"),
                    "side": price_limit_side("price", "ref_price"),
                }
            )
            .filter(F.col("side") != 0)
            .withColumnsRenamed(
                {
                    "tick_time": "first_time",
                    "tick_id": "first_id",
                    "price": "first_price",
                }
            )
            .withColumn("ticks", F.lit(1))
        )
        first_trade = F.min(
            F.struct("first_time", "first_id", "first_price", "ref_price")
        )
        return (
            state_df.union(limit_trades.select(*state_df.columns))
            .groupBy(*alerts.key)
            .agg(
                first_trade.alias("first"),
                F.sum("ticks").alias("ticks"),
                F.sum("volume").alias("volume"),
            )
            .select(*alerts.key, "first.*", "ticks", "volume")
        )

    trades = ticks.withColumn("day", day_number("tick_time"))
    return run.fold_trades_into(
        "limit_alerts", trades, alerts, update_state, read_affected_partitions
    )


def get_previous_closes(daily_bars: DataFrame, days: Sequence[int]) -> DataFrame:
    """Return the latest daily close before each epoch ``day`` for each ticker, as ``ref_price``.

    Before any shuffle, the history is pre-aggregated to one bar per interval between consecutive ``days``.
    """
    day_array = F.lit(list(days))
    next_first_day = F.lead("first_day").over(
        Window.partitionBy("ticker").orderBy("first_day")
    )
    return (
        daily_bars.filter(is_traded_bar())
        .withColumn("bar_day", day_number("bar_time"))
        .filter(F.col("bar_day") < max(days))
        .groupBy(
            "ticker",
            F.array_min(F.filter(day_array, lambda day: day > F.col("bar_day"))).alias(
                "first_day"
            ),
        )
        .agg(F.max_by("close_price", F.struct("bar_time", "bar_id")).alias("ref_price"))
        .withColumn("last_day", F.coalesce(next_first_day - 1, F.lit(max(days))))
        .withColumn(
            "day",
            F.explode(
                F.filter(
                    day_array,
                    lambda day: day.between(F.col("first_day"), F.col("last_day")),
                )
            ),
        )
        .select("ticker", "day", "ref_price")
    )
