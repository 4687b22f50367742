"""Market-wide daily reports: top movers, breadth, indices, beta, momentum and seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.signals import PRICE_TOLERANCE
from candlemill.functions.market import price_limit_side
from candlemill.functions.numbers import VARIANCE_EPSILON, pct_of
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.features import HORIZONS
from candlemill.operators.indicators import with_moving_averages
from candlemill.operators.rolling import RollingCovariance, with_rolling_statistics
from candlemill.operators.series import (
    BAR_LAYOUT,
    compute_bar_returns,
    forward_return_pct,
)
from candlemill.operators.skew import (
    NUM_JOIN_SALTS,
    broadcast_if_small,
    running_count,
    salted_left_join,
    with_running_aggregates,
)
from candlemill.session import checkpoint_to_shared_dir

BETA_WINDOW_SIZE = 60
MOMENTUM_BARS = 5
QUINTILES = 5
SUBTOTAL_KEY = -1


def rank_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers and losers at each bar time. Each task keeps only its top N rows before the shuffle."""
    movers = (
        compute_bar_returns(bars)
        .withColumnRenamed("return_pct", "change_pct")
        .filter(F.col("change_pct") != 0)
    )
    rank_window = Window.partitionBy("bar_time", "side").orderBy(
        F.abs("change_pct").desc(), F.desc("volume"), "ticker"
    )
    return (
        movers.withColumn(
            "side", F.when(F.col("change_pct") > 0, "gainer").otherwise("loser")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "bar_time", "side", "place", "ticker", "close_price", "change_pct", "volume"
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancers, decliners and tickers closing at a price limit or above their 50-day SMA, per bar time."""
    close = F.col("close_price")
    prev_close = F.col("ref_price")
    daily_breadth = (
        with_moving_averages(bars)
        .groupBy("bar_time")
        .agg(
            F.count("*").alias("tickers"),
            F.sum("volume").alias("total_volume"),
            F.count_if(close > prev_close).alias("advancers"),
            F.count_if(close < prev_close).alias("decliners"),
            F.count_if(close == prev_close).alias("unchanged"),
            F.count_if(price_limit_side(close, prev_close) == 1).alias("at_ceiling"),
            F.count_if(price_limit_side(close, prev_close) == -1).alias("at_floor"),
            F.count_if(close - F.col("sma50") > PRICE_TOLERANCE).alias("above_sma50"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per trading day.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("bar_time")
    )
    return daily_breadth.withColumn("advance_decline_line", advance_decline_line)


def compute_index_levels(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Compute an equal-weight index (base 100) for each group by compounding its members' mean daily return."""
    cumulative_growth = F.product(1 + F.col("return_pct") / 100).over(
        Window.partitionBy("group_name").orderBy("bar_time")
    )
    returns = compute_bar_returns(bars).select(*BAR_KEY, "return_pct")
    memberships = members.distinct()
    if (
        memberships.groupBy("ticker")
        .count()
        .filter(F.col("count") > NUM_JOIN_SALTS)
        .isEmpty()
    ):
        member_returns = returns.join(memberships, "ticker")
    else:
        # A ticker in many groups skews the join. Salt it so no single task replicates that history for every group.
        member_returns = salted_left_join(
            memberships, returns, ["ticker"], row_id="group_name"
        ).filter(F.isnotnull("bar_time"))
    return (
        member_returns.groupBy("group_name", "bar_time")
        .agg(F.count("*").alias("members"), F.avg("return_pct").alias("return_pct"))
        .withColumn("index_level", 100 * cumulative_growth)
    )


def compute_market_beta(bars: DataFrame) -> DataFrame:
    """Compute each ticker's rolling 60-bar beta and correlation against the equal-weight market return."""
    returns = checkpoint_to_shared_dir(
        compute_bar_returns(bars).select(*BAR_KEY, "return_pct")
    )
    market_returns = broadcast_if_small(
        returns.groupBy("bar_time").agg(F.avg("return_pct").alias("market_pct"))
    )
    rolling_stats = with_rolling_statistics(
        returns.join(market_returns, "bar_time").withColumn(
            "time_idx", BAR_LAYOUT.position()
        ),
        {
            "covariance": RollingCovariance(
                "return_pct", "market_pct", BETA_WINDOW_SIZE
            ),
            "own_variance": RollingCovariance(
                "return_pct", "return_pct", BETA_WINDOW_SIZE
            ),
            "market_variance": RollingCovariance(
                "market_pct", "market_pct", BETA_WINDOW_SIZE
            ),
        },
    )
    ticker_variance, market_variance = (
        F.when(F.col(name) >= VARIANCE_EPSILON, F.col(name))
        for name in ("own_variance", "market_variance")
    )
    return rolling_stats.filter(F.col("time_idx") >= BETA_WINDOW_SIZE - 1).select(
        *BAR_KEY,
        (F.col("covariance") / market_variance).alias("beta"),
        (F.col("covariance") / F.sqrt(ticker_variance * market_variance)).alias(
            "correlation"
        ),
    )


def compute_momentum_quintiles(bars: DataFrame, is_hot_key: Column | None) -> DataFrame:
    """Bucket each day's tickers into quintiles by five-day momentum and average their forward returns.

    ``is_hot_key`` flags bar times with too many tickers to rank in a single task.
    """
    close = F.col("close_price")
    forward_returns = {
        f"forward_{horizon}_pct": forward_return_pct(horizon) for horizon in HORIZONS
    }
    momentum = (
        bars.withColumns(
            {
                "past_pct": pct_of(
                    close - BAR_LAYOUT.earlier("close_price", MOMENTUM_BARS), close
                ),
                **forward_returns,
            }
        )
        .filter(F.isnotnull("past_pct") & F.isnotnull(f"forward_{max(HORIZONS)}_pct"))
        .select(*BAR_KEY, "past_pct", *forward_returns)
    )
    rank_aggs = {
        "from_bottom": running_count(),
        "from_top": running_count()._replace(backward=True),
    }
    rank = F.col("from_bottom") - 1
    num_tickers = rank + F.col("from_top")
    return (
        with_running_aggregates(
            momentum, ["bar_time"], ["past_pct", "ticker"], rank_aggs, is_hot_key
        )
        .filter(num_tickers >= QUINTILES)
        .groupBy(
            "bar_time",
            (F.floor(QUINTILES * rank / num_tickers) + 1).cast("int").alias("quintile"),
        )
        .agg(
            F.count("*").alias("tickers"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("past_pct", *forward_returns)
            ),
        )
    )


def compute_seasonality(bars: DataFrame) -> DataFrame:
    """Aggregate all tickers' daily returns by day of week and month. Subtotal rows use -1 as the key."""
    return (
        compute_bar_returns(bars)
        .select(
            F.weekday("bar_time").alias("day_of_week"),
            F.month("bar_time").alias("month"),
            "return_pct",
        )
        .cube("day_of_week", "month")
        .agg(F.count("*").alias("observations"), *return_stats_aggs())
        .filter(F.col("observations") > 0)
        .fillna(SUBTOTAL_KEY, ["day_of_week", "month"])
    )


def return_stats_aggs() -> list[Column]:
    """Build aggregate expressions for ``return_pct``: mean, sample standard deviation and share of positive returns."""
    return [
        F.avg("return_pct").alias("mean_pct"),
        F.stddev_samp("return_pct").alias("stddev_pct"),
        F.avg((F.col("return_pct") > 0).cast("double")).alias("up_share"),
    ]
