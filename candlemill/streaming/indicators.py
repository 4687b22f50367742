"""Compute RSI and MACD incrementally from the trade feed, using one state row per ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.cleaning import is_valid_tick
from candlemill.operators.indicators import EMA_SCHEMA, oscillator_formulas
from candlemill.operators.long_series import advance_state
from candlemill.operators.skew import (
    RunningAggregate,
    broadcast_or_salted_join,
    detect_hot_keys,
    with_running_aggregates,
)
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.live_tables import LiveTable
from candlemill.sources.stores import TableStore
from candlemill.streaming.runs import Sink, StreamRun

TRADE_COLUMNS = ("ticker", "tick_id", "tick_time", "price")

# Per ticker: the last applied trade, the EMAs after it, and the count and highest ID of the trades received.
_STATE_SCHEMA = (
    f"ticker string, tick_id bigint, tick_time timestamp_ntz, price double, bars bigint, {EMA_SCHEMA}, "
    "arrived bigint, last_id bigint, batch_id bigint"
)


def indicator_store(spark: SparkSession, path: str) -> TableStore:
    """Return the table of each ticker's indicators as of its last applied trade."""
    schema = (
        "ticker string, tick_time timestamp_ntz, price double, rsi14 double, macd double, macd_signal double, "
        "used_ticks bigint, skipped_ticks bigint"
    )
    return LiveTable(spark, path, schema, key=["ticker"])


def start_live_indicators(
    ticks: DataFrame, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Update the state with each micro-batch and emit the changed tickers. Batches must arrive in ``tick_id`` order.

    Duplicate or late trades with an ID below their ticker's last seen ID are skipped and written to ``passed_ticks``.
    """
    state_store = LiveTable(
        ticks.sparkSession,
        run.path("state/live_indicators"),
        _STATE_SCHEMA,
        key=["ticker"],
    )

    def update_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        stale = batch_df.join(state_df.select("ticker", "last_id"), "ticker").filter(
            F.col("tick_id") < F.col("last_id")
        )
        run.set_aside("passed_ticks", stale.distinct(), ["tick_id"])
        updated_state = checkpoint_to_shared_dir(_advance_state(state_df, batch_df))
        sink(_indicators_from_state(updated_state))
        return updated_state

    return run.fold_into(
        "live_indicators",
        ticks.filter(is_valid_tick()).select(*TRADE_COLUMNS),
        state_store,
        update_state,
    )


def _indicators_from_state(state_df: DataFrame) -> DataFrame:
    return state_df.select(
        "ticker",
        "tick_time",
        "price",
        *(
            F.expr(formula).alias(name)
            for name, formula in oscillator_formulas("bars").items()
        ),
        F.col("bars").alias("used_ticks"),
        (F.col("arrived") - F.col("bars")).alias("skipped_ticks"),
    )


def _advance_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the updated state of tickers with new trades, skipping trades that are out of order by event time."""
    is_hot = detect_hot_keys(batch_df, "ticker")
    progress = state_df.select(
        "ticker", "arrived", "last_id", F.col("tick_time").alias("last_time")
    )
    new_ticks = broadcast_or_salted_join(
        batch_df.distinct(), progress, ["ticker"], row_id="tick_id"
    ).filter(F.isnull("last_id") | (F.col("tick_id") > F.col("last_id")))
    max_time = RunningAggregate("max", F.greatest("tick_time", "last_time"))
    trades = checkpoint_to_shared_dir(
        with_running_aggregates(
            new_ticks, ["ticker"], ["tick_id"], {"clock": max_time}, is_hot
        )
    )

    arrivals = trades.groupBy("ticker").agg(
        (F.zeroifnull(F.max("arrived")) + F.count("*")).alias("arrived"),
        F.max("tick_id").alias("last_id"),
    )
    in_order = trades.filter(F.col("tick_time") == F.col("clock")).select(
        *TRADE_COLUMNS
    )
    return advance_state(
        state_df.drop("arrived", "last_id"), in_order, "tick_id", "price", is_hot
    ).join(arrivals, "ticker")
