"""Ticker similarity: sector peer correlations, co-movement clusters and behaviour clusters."""

from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.market import return_stats_aggs
from candlemill.functions.calendar import YEAR, time_literal
from candlemill.functions.numbers import VARIANCE_EPSILON
from candlemill.operators.cleaning import (
    INDEX_GROUP,
    clean_bars,
    is_traded_bar,
    get_latest_bar_time,
)
from candlemill.operators.components import connected_components
from candlemill.operators.scaling import MinMaxScaler
from candlemill.operators.series import compute_bar_returns
from candlemill.operators.tiles import JoinSide, compare_in_tiles
from candlemill.session import checkpoint_to_shared_dir

MIN_COMMON_DAYS = 60
MIN_EDGE_CORRELATION = 0.5
TICKERS_PER_TILE = 512
PAIR_SCHEMA = "ticker_a string, ticker_b string, common_days bigint, correlation double"

MIN_RETURNS = 100
NUM_BEHAVIOUR_CLUSTERS = 6
CLUSTERING_FEATURES = ("mean_pct", "stddev_pct", "up_share", "log_volume")


def compute_peer_correlations(
    raw_bars: DataFrame,
    members: DataFrame,
    as_of: datetime | None,
    at_least: float = -1.0,
    tile_size: int = TICKERS_PER_TILE,
) -> DataFrame:
    """Return same-sector ticker pairs whose trailing-year return correlation is ``at_least`` or higher.

    Each ticker's returns are shuffled as one row, and each sector is correlated by matrix multiplication, in tiles
    if it is large. This avoids materializing a row per pair and day, or any row for a pair that does not qualify.
    """
    ticker_returns = (
        compute_last_year_returns(raw_bars, as_of)
        .groupBy("ticker")
        .agg(F.collect_list(F.struct("bar_time", "return_pct")).alias("returns"))
        .filter(F.size("returns") >= MIN_COMMON_DAYS)
    )
    sector_members = members.filter(F.col("group_name") != INDEX_GROUP).distinct()
    peers = JoinSide(
        checkpoint_to_shared_dir(ticker_returns.join(sector_members, "ticker")),
        ["ticker"],
        tile_size,
    )
    correlate = partial(_correlate_tile, at_least=at_least)
    pairs = compare_in_tiles(
        peers, peers, "group_name", correlate, PAIR_SCHEMA, unordered=True
    )
    return pairs.groupBy("ticker_a", "ticker_b").agg(
        F.max("common_days").alias("common_days"),
        F.max("correlation").alias("correlation"),
    )


def compute_last_year_returns(raw_bars: DataFrame, as_of: datetime | None) -> DataFrame:
    """Compute returns for the year up to ``as_of``. From earlier bars, only each ticker's last close is shuffled."""
    start_time = time_literal(as_of) - F.lit(YEAR)
    close_columns = ["ticker", "bar_time", "close_price"]
    year_bars = clean_bars(
        raw_bars.filter(F.col("bar_time").between(start_time, time_literal(as_of)))
    )
    prior_bars_by_ticker = raw_bars.filter(
        is_traded_bar() & (F.col("bar_time") < start_time)
    ).groupBy("ticker")
    prior_closes = prior_bars_by_ticker.agg(
        F.max(F.struct("bar_time", "bar_id", "close_price")).alias("last")
    ).select("ticker", "last.*")
    return compute_bar_returns(
        year_bars.select(*close_columns).union(prior_closes.select(*close_columns))
    )


def cluster_by_comovement(raw_bars: DataFrame, members: DataFrame) -> DataFrame:
    """Cluster all tickers into connected components of highly correlated sector peers, labelled by smallest ticker."""
    pairs = compute_peer_correlations(
        raw_bars, members, get_latest_bar_time(raw_bars), MIN_EDGE_CORRELATION
    )
    edges = checkpoint_to_shared_dir(pairs.select("ticker_a", "ticker_b"))
    clusters = connected_components(edges).toDF("ticker", "cluster")
    cluster_sizes = clusters.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    endpoints = edges.select(F.explode(F.array("ticker_a", "ticker_b")).alias("ticker"))
    tickers = raw_bars.filter(is_traded_bar()).select("ticker").distinct()
    return (
        tickers.join(clusters.join(cluster_sizes, "cluster"), "ticker", "left")
        .join(
            endpoints.groupBy("ticker").agg(F.count("*").alias("links")),
            "ticker",
            "left",
        )
        .select(
            "ticker",
            F.coalesce("cluster", "ticker").alias("cluster"),
            "cluster_size",
            "links",
        )
        .fillna({"cluster_size": 1, "links": 0})
    )


def cluster_by_behaviour(
    bars: DataFrame, num_clusters: int = NUM_BEHAVIOUR_CLUSTERS
) -> DataFrame:
    """Cluster tickers with enough history by k-means on mean return, volatility, share of up days and log volume."""
    features = checkpoint_to_shared_dir(
        compute_bar_returns(bars)
        .groupBy("ticker")
        .agg(
            *return_stats_aggs(),
            F.avg(F.ln("volume")).alias("log_volume"),
            F.count("*").alias("returns")
        )
        .filter(F.col("returns") >= MIN_RETURNS)
        .select("ticker", *CLUSTERING_FEATURES)
    )
    scaler = MinMaxScaler.of(features, CLUSTERING_FEATURES)
    if scaler is None:
        return features.withColumn("cluster", F.lit(0))
    feature_vectors = features.withColumn(
        "features", array_to_vector(F.array(*scaler.scaled().values()))
    )
    model = KMeans(
        k=num_clusters, predictionCol="cluster", tol=5e-4, maxIter=300, seed=0
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")


def _correlate_tile(left: pa.Table, right: pa.Table, at_least: float) -> dict:
    """Compute the Pearson correlation of each left/right ticker pair over their common timestamps."""
    return_matrix = _build_return_matrix(pa.concat_tables([left, right]))
    mask_a, mask_b = np.split(
        np.isfinite(return_matrix).astype(np.float64), [left.num_rows]
    )
    a, b = np.split(
        np.where(np.isfinite(return_matrix), return_matrix, 0), [left.num_rows]
    )
    common_days = mask_a @ mask_b.T

    def mean_product(left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
        return left_values @ right_values.T / np.maximum(common_days, 1)

    mean_a = mean_product(a, mask_b)
    mean_b = mean_product(mask_a, b)
    variance_a = mean_product(a * a, mask_b) - mean_a**2
    variance_b = mean_product(mask_a, b * b) - mean_b**2
    stddev_product = np.sqrt(np.maximum(variance_a * variance_b, VARIANCE_EPSILON**2))
    correlation = np.clip(
        (mean_product(a, b) - mean_a * mean_b) / stddev_product, -1, 1
    )
    left_tickers = left["ticker"].to_numpy()
    right_tickers = right["ticker"].to_numpy()
    pair_indices = np.nonzero(
        (np.less if left_tickers[0] in right_tickers else np.not_equal).outer(
            left_tickers, right_tickers
        )
        & (common_days >= MIN_COMMON_DAYS)
        & (np.minimum(variance_a, variance_b) >= VARIANCE_EPSILON)
        & (correlation >= at_least)
    )
    return {
        "ticker_a": np.minimum(
            left_tickers[pair_indices[0]], right_tickers[pair_indices[1]]
        ),
        "ticker_b": np.maximum(
            left_tickers[pair_indices[0]], right_tickers[pair_indices[1]]
        ),
        "common_days": common_days[pair_indices].astype(np.int64),
        "correlation": correlation[pair_indices],
    }


def _build_return_matrix(ticker_returns: pa.Table) -> np.ndarray:
    """Pivot returns to a ticker-by-time matrix, NaN if missing. Median-centring keeps a flat series' variance at 0."""
    return_lists = ticker_returns["returns"].combine_chunks()
    returns = return_lists.flatten()
    timestamps, column_indices = np.unique(
        returns.field("bar_time").to_numpy(), return_inverse=True
    )
    matrix = np.full((ticker_returns.num_rows, timestamps.size), np.nan)
    matrix[return_lists.value_parent_indices().to_numpy(), column_indices] = (
        returns.field("return_pct").to_numpy()
    )
    return matrix - np.nanmedian(matrix, axis=1, keepdims=True)
