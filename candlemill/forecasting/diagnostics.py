"""Feature diagnostics: distribution profiles, principal components and correlations with forward returns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.forecasting.moments import mean_and_covariance, moments_by
from candlemill.functions.numbers import VARIANCE_EPSILON, change_pct
from candlemill.operators.features import (
    HORIZONS,
    MIN_TRAINING_ROWS,
    MODEL_FEATURES,
    TARGETS,
    feature_name,
    feature_vector,
    explode_horizons,
)
from candlemill.sources.stores import create_local_df

NUM_COMPONENTS = 5
COMPONENT_SCHEMA = "component int, feature string, loading double, eigenvalue double, explained_share double"
PROFILE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Each task holds one KLL sketch (at most 200 KB) per feature and year. The rank error is about 0.04%.
SKETCH_SIZE = 8192


def profile_distributions(features_df: DataFrame) -> DataFrame:
    """Compute each feature's min, max, mean and approximate quantiles by year, unpivoting only after aggregation."""
    ranks_sql = f"array({', '.join(f'{rank}D' for rank in PROFILE_QUANTILES.values())})"
    summaries_sql = ", ".join(
        f"struct('{name}' AS feature, count(*) AS observations, min(double({name})) AS min_value, "
        f"max(double({name})) AS max_value, avg({name}) AS mean_value, "
        f"kll_sketch_get_quantile_double(kll_sketch_agg_double(double({name}), {SKETCH_SIZE}), {ranks_sql}) AS quantiles)"
        for name in MODEL_FEATURES
    )
    return (
        features_df.groupBy(F.year("bar_time").alias("bar_year"))
        .agg(F.expr(f"array({summaries_sql})").alias("summaries"))
        .select("bar_year", F.inline_outer("summaries"))
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(PROFILE_QUANTILES)}
        )
        .drop("quantiles")
    )


def compute_principal_components(features_df: DataFrame) -> DataFrame:
    """Return the top eigenvectors of the feature correlation matrix, signed so their loadings have a positive sum."""
    spark = features_df.sparkSession
    moments = moments_by(features_df, F.lit(0), MODEL_FEATURES).get(0)
    if moments is None or moments.rows < MIN_TRAINING_ROWS:
        return create_local_df(spark, COMPONENT_SCHEMA)
    covariance = mean_and_covariance(moments.gram)[1]
    stddevs = np.sqrt(np.where(moments.is_flat(), np.inf, np.diag(covariance)))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    eigenvectors *= np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
    total = eigenvalues.sum()
    rows = [
        (
            component,
            name,
            loading,
            eigenvalues[-component],
            eigenvalues[-component] / total if total else None,
        )
        for component in range(1, NUM_COMPONENTS + 1)
        for name, loading in zip(MODEL_FEATURES, eigenvectors[:, -component])
    ]
    return create_local_df(spark, COMPONENT_SCHEMA, rows)


def compute_return_correlations(features_df: DataFrame) -> DataFrame:
    """Correlate each feature with the forward return at each horizon, both pooled and averaged across tickers."""
    returns = {
        f"outcome_{horizon}": change_pct(target, "close_price")
        for horizon, target in zip(HORIZONS, TARGETS)
    }
    correlation_aggs = [
        F.when(
            F.least(F.var_pop("value"), F.var_pop(name)) >= VARIANCE_EPSILON,
            F.covar_pop("value", name) / F.sqrt(F.var_pop("value") * F.var_pop(name)),
        ).alias(name)
        for name in returns
    ]
    correlations_df = (
        features_df.withColumns({**returns, "values": feature_vector()})
        .select(
            "ticker", *returns, F.posexplode_outer("values").alias("place", "value")
        )
        .groupingSets([["place"], ["place", "ticker"]], "place", "ticker")
        .agg(
            *correlation_aggs,
            F.count("*").alias("rows"),
            (F.grouping("ticker") == 1).alias("is_pooled"),
        )
    )
    is_pooled = F.col("is_pooled")
    correlation = F.col("correlation")
    ticker_correlation = F.when(
        ~is_pooled & (F.col("rows") >= MIN_TRAINING_ROWS), correlation
    )
    return (
        explode_horizons(correlations_df, correlation=list(returns))
        .groupBy(feature_name("place").alias("feature"), "horizon")
        .agg(
            F.max(F.when(is_pooled, correlation)).alias("pooled_correlation"),
            F.count(ticker_correlation).alias("tickers"),
            F.avg(ticker_correlation).alias("mean_ticker_correlation"),
        )
    )
