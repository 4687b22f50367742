"""Report entry points. Each reads its raw input tables from a data directory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import (
    histories,
    intraday,
    market,
    patterns,
    peers,
    signals,
    ticks,
)
from candlemill.operators.cleaning import (
    clean_bars,
    get_latest_bar_time,
    get_latest_time,
    filter_index_members,
)
from candlemill.operators.messages import parse_feed_records
from candlemill.operators.skew import detect_hot_keys
from candlemill.sources.tables import read_table

log = logging.getLogger(__name__)


def ticker_history_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ticker and check that there are enough for features, tuning and forecasting."""
    return histories.check_min_history(read_table(spark, data_dir, "daily_bars"))


def trading_day_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far holidays and trading halts shift each target bar from its planned forecast date."""
    return histories.compute_horizon_dates(_load_daily_series(spark, data_dir))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each daily bar for point-in-time backtesting."""
    return histories.build_bar_versions(read_table(spark, data_dir, "daily_bars"))


def split_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price histories the vendor restated after a split and count the bars left unadjusted."""
    return histories.detect_restatements(read_table(spark, data_dir, "daily_bars"))


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps from trading halts and missing bars, which distort a ticker's row-based indicators."""
    return histories.find_session_gaps(read_table(spark, data_dir, "daily_bars"))


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes over the trading calendar so that tickers can be compared."""
    return histories.forward_fill_closes(read_table(spark, data_dir, "daily_bars"))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly bars for long-range charts."""
    return histories.aggregate_period_bars(_load_daily_series(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a fast moving average crosses a slow one, with the forward return."""
    return signals.find_ma_crossovers(_load_daily_series(spark, data_dir))


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive closes outside the Bollinger bands."""
    return signals.find_band_breakouts(_load_daily_series(spark, data_dir))


def rsi_swing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the trades of an RSI strategy that buys when oversold and sells when overbought."""
    return signals.simulate_swing_trades(_load_daily_series(spark, data_dir))


def macd_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the MACD strategy against buy-and-hold for each ticker."""
    return signals.backtest_macd(_load_daily_series(spark, data_dir))


def price_limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive closes at the upper or lower 7% price limit."""
    return signals.find_limit_streaks(_load_daily_series(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with at least three times the trailing average volume, with their price change."""
    return signals.find_volume_spikes(_load_daily_series(spark, data_dir))


def latest_indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, volatility, RSI and one-year range position of each active ticker."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    return signals.screen_tickers(clean_bars(raw_bars), get_latest_bar_time(raw_bars))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and when it recovered."""
    return signals.compute_max_drawdowns(_load_daily_series(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return market.rank_top_movers(_load_daily_series(spark, data_dir))


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers, decliners, limit closes and uptrends among index members."""
    return market.compute_market_breadth(
        filter_index_members(
            _load_daily_series(spark, data_dir),
            read_table(spark, data_dir, "index_members"),
        )
    )


def group_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight price index for each index group."""
    return market.compute_index_levels(
        _load_daily_series(spark, data_dir),
        read_table(spark, data_dir, "index_members"),
    )


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's market beta over a rolling window of 60 returns."""
    return market.compute_market_beta(_load_daily_series(spark, data_dir))


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into daily quintiles by five-day momentum and compute their forward returns."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    return market.compute_momentum_quintiles(
        clean_bars(raw_bars), detect_hot_keys(raw_bars, "bar_time")
    )


def return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily returns by weekday and month, with subtotals."""
    return market.compute_seasonality(_load_daily_series(spark, data_dir))


def peer_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations between sector peers over the last year."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    members = read_table(spark, data_dir, "index_members")
    return peers.compute_peer_correlations(
        raw_bars, members, get_latest_bar_time(raw_bars)
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into connected components of correlated sector peers."""
    return peers.cluster_by_comovement(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "index_members"),
    )


def ticker_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers by risk, drift and liquidity into six groups that could each share a model."""
    return peers.cluster_by_behaviour(_load_daily_series(spark, data_dir))


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five patterns similar to each active ticker's latest 30 closes, with their forward returns."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    return patterns.find_similar_patterns(
        clean_bars(raw_bars), get_latest_bar_time(raw_bars)
    )


def recent_minute_bars(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return index members' minute bars for the 15 minutes up to ``as_of`` (default: the latest bar time)."""
    raw_bars = read_table(spark, data_dir, "minute_bars")
    members = read_table(spark, data_dir, "index_members")
    as_of = as_of or get_latest_time(raw_bars)
    if filter_index_members(
        raw_bars.filter(intraday.is_recent(as_of)), members
    ).isEmpty():
        log.warning("no index member has a minute bar in the last 15 minutes")
    return intraday.get_recent_bars(raw_bars, members, as_of)


def minute_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data mart's eleven indicators on minute bars for intraday charts."""
    return intraday.compute_chart_indicators(_load_minute_series(spark, data_dir))


def minute_bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5, 15 and 60 minutes for the chart zoom levels."""
    return intraday.resample_bars(_load_minute_series(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volume and volatility by time of day."""
    return intraday.compute_volume_profile(_load_minute_series(spark, data_dir))


def history_with_live_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's current state from daily bars and the sessions not yet loaded by a nightly run."""
    return intraday.build_live_state(
        _load_daily_series(spark, data_dir), _load_minute_series(spark, data_dir)
    )


def minute_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile minute bars with the vendor's daily bars to find missing minutes and mismatched closes."""
    return intraday.reconcile_minute_bars(
        _load_daily_series(spark, data_dir), _load_minute_series(spark, data_dir)
    )


def feed_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw topic messages, both bar arrays and single quotes, into a flat table of typed records."""
    return parse_feed_records(read_table(spark, data_dir, "feed_messages"))


def tick_trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, RSI and MACD for each trade."""
    return ticks.compute_trend_indicators(read_table(spark, data_dir, "price_ticks"))


def tick_trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade with its ticker's trailing 15-minute VWAP to assess executions and spot bad prints."""
    return ticks.compute_trailing_vwap(read_table(spark, data_dir, "price_ticks"))


def request_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price and its staleness as of each dashboard request."""
    requests = read_table(spark, data_dir, "refresh_requests")
    raw_ticks = read_table(spark, data_dir, "price_ticks")
    return ticks.join_requests_to_quotes(requests, raw_ticks)


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of trade arrival latency, for tuning streaming watermarks."""
    return ticks.compute_latency_quantiles(read_table(spark, data_dir, "price_ticks"))


def active_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers traded per minute, hour and day, as a feed health metric."""
    return ticks.count_active_tickers(read_table(spark, data_dir, "price_ticks"))


def heavily_traded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that account for at least 1% of an hour's trades."""
    return ticks.find_heavy_hitters(read_table(spark, data_dir, "price_ticks"))


def _load_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_table(spark, data_dir, "daily_bars"))


def _load_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_table(spark, data_dir, "minute_bars"))
