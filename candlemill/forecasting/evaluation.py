"""Backtests without look-ahead bias: models train only on targets observed before the rows they forecast."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.forecasting.folds import holdout_cut
from candlemill.forecasting.moments import mean_and_covariance, moments_before
from candlemill.forecasting.move_model import (
    LASTING_PENALTY,
    SIGNALS,
    fitted,
    move_moments,
    with_forecast,
    with_pooled_forecast,
    with_signals,
)
from candlemill.forecasting.training import tuned_models
from candlemill.functions.numbers import (
    VARIANCE_EPSILON,
    QUANTILE_ACCURACY,
    root_mean_square,
)
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.features import (
    FEATURE_LAYOUT,
    HORIZONS,
    MIN_TRAINING_ROWS,
    TARGETS,
    WINDOW_ROWS,
    compute_features,
    explode_horizons,
)
from candlemill.operators.series import BAR_LAYOUT
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.stores import write_report

TEST_MONTHS = 12
TARGET_TIME_COLUMNS = tuple(f"target_time_t{horizon}" for horizon in HORIZONS)

INTERVAL_QUANTILES = (0.05, 0.95)
# Weights for the next-day variance estimate: 20-bar variance, last squared return and market-wide variance.
RECENT_SHARE = 0.7
LAST_MOVE_SHARE = 0.1
MARKET_SHARE = 0.2


def compare_on_holdout(series_df: DataFrame, report_path: str) -> DataFrame:
    """Forecast the last quarter with pooled and fine-tuned models for each horizon, and report the RMSE of both."""
    df = _prepare_backtest_rows(series_df)
    cutoff = holdout_cut(df)
    masked_targets = {
        target: F.when(F.col(time_col) <= cutoff, F.col(target))
        for target, time_col in zip(TARGETS, TARGET_TIME_COLUMNS)
    }
    train_df = df.filter(F.col("bar_time") < cutoff).withColumns(masked_targets)
    horizon_moments = move_moments(
        explode_horizons(train_df, actual=TARGETS).filter(F.isnotnull("actual")),
        F.col("horizon"),
    )
    pooled_models = {
        horizon: fitted(horizon_moments.get(horizon)) for horizon in HORIZONS
    }
    ticker_models = tuned_models(train_df, pooled_models, MIN_TRAINING_ROWS)

    test_df = explode_horizons(
        df.filter((F.col("bar_time") > cutoff) & (F.col("row_no") >= WINDOW_ROWS - 1)),
        actual=TARGETS,
    )
    test_df = with_pooled_forecast(test_df, pooled_models, "horizon", "pooled_forecast")
    forecasts_df = checkpoint_to_shared_dir(
        with_forecast(test_df, ticker_models, ["ticker", "horizon"])
        .withColumn("tuned_forecast", F.coalesce("forecast", "pooled_forecast"))
        .select(
            *BAR_KEY,
            "horizon",
            "close_price",
            "actual",
            "pooled_forecast",
            "tuned_forecast",
        )
    )
    metrics = _error_aggs(
        baseline_rmse="close_price",
        pooled_rmse="pooled_forecast",
        tuned_rmse="tuned_forecast",
    )
    write_report(
        forecasts_df.groupBy("ticker", "horizon").agg(*metrics),
        report_path,
        "tested tickers and horizons",
    )
    return forecasts_df


def run_walk_forward(series_df: DataFrame, report_path: str) -> DataFrame:
    """Backtest the last twelve months, retraining monthly on an expanding window, and report each month's RMSE."""
    df = _prepare_backtest_rows(series_df).withColumns(
        {"actual": F.col(TARGETS[0]), "month_no": _month_index("bar_time")}
    )
    last_month = df.agg(F.zeroifnull(F.max("month_no"))).first()[0]
    months = range(last_month - TEST_MONTHS + 1, last_month + 1)
    monthly_moments = move_moments(
        df, F.greatest(_month_index(TARGET_TIME_COLUMNS[0]), F.lit(months[0] - 1))
    )
    train_moments = {month: moments_before(monthly_moments, month) for month in months}
    train_moments = {
        month: moments
        for month, moments in train_moments.items()
        if moments and moments.rows >= MIN_TRAINING_ROWS
    }

    train_row_counts = F.lit(
        [train_moments[month].rows if month in train_moments else 0 for month in months]
    )
    forecasts_df = checkpoint_to_shared_dir(
        with_pooled_forecast(
            df,
            {month: fitted(moments) for month, moments in train_moments.items()},
            "month_no",
        )
        .withColumn(
            "train_rows",
            F.get(train_row_counts, F.col("month_no") - months[0]).cast("bigint"),
        )
        .select(*BAR_KEY, "train_rows", "close_price", "actual", "forecast")
    )
    by_month = forecasts_df.groupBy(
        F.trunc(F.col("bar_time").cast("date"), "month").alias("month"), "train_rows"
    )
    write_report(
        by_month.agg(*_error_aggs(baseline_rmse="close_price", rmse="forecast")),
        report_path,
        "tested months",
    )
    return forecasts_df


def predict_direction_probabilities(series_df: DataFrame) -> DataFrame:
    """Predict the probability of a higher next close for each row of the last quarter by pooled logistic regression."""
    df = _prepare_backtest_rows(series_df).withColumns(
        {
            "went_up": F.col(TARGETS[0]) > F.col("close_price"),
            "features": array_to_vector(F.array(*SIGNALS)),
        }
    )
    cutoff = holdout_cut(df)
    train_df = df.filter(F.col(TARGET_TIME_COLUMNS[0]) <= cutoff).select(
        "features", F.col("went_up").cast("int").alias("label")
    )
    if train_df.count() < MIN_TRAINING_ROWS:
        return df.select(*BAR_KEY, "went_up", F.lit(0.0).alias("probability")).filter(
            F.lit(False)
        )
    # Logistic loss has a quarter of the curvature of squared loss, so a quarter of the penalty gives equal shrinkage.
    model = LogisticRegression(
        family="binomial", regParam=LASTING_PENALTY / 4, tol=1e-4
    ).fit(train_df)
    terms = (
        weight * F.col(name)
        for name, weight in zip(SIGNALS, model.coefficients.toArray().tolist())
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return df.filter(F.col("bar_time") > cutoff).select(
        *BAR_KEY, "went_up", probability.alias("probability")
    )


def compute_prediction_intervals(series_df: DataFrame) -> DataFrame:
    """Compute a 90% prediction interval for the next close for each row of the last quarter.

    The bounds offset the pooled forecast by empirical quantiles of the standardized training residuals, scaled by
    the expected standard deviation. The interval widens in volatile periods and makes no distributional assumption.
    """
    df = _prepare_backtest_rows(series_df).withColumns(
        {"actual": F.col(TARGETS[0]), "horizon": F.lit(1)}
    )
    cutoff = holdout_cut(df)
    is_training = F.col(TARGET_TIME_COLUMNS[0]) <= cutoff
    output_columns = (*BAR_KEY, "close_price", "actual")
    moments = move_moments(df.filter(is_training), F.col("horizon")).get(1)
    if moments is None or moments.rows < MIN_TRAINING_ROWS:
        return df.selectExpr(
            *output_columns, "0D AS lower_price", "0D AS upper_price"
        ).filter(F.lit(False))

    market_variance = max(
        float(mean_and_covariance(moments.gram)[1][-1, -1]), VARIANCE_EPSILON
    )
    variance = (
        RECENT_SHARE * F.col("historical_volatility_20") ** 2
        + LAST_MOVE_SHARE * F.col("price_change_pct") ** 2
        + MARKET_SHARE * market_variance
    )
    forecast = F.col("forecast")
    stddev = F.col("close_price") * F.sqrt(variance) / 100
    forecasts_df = with_pooled_forecast(df, {1: fitted(moments)}, "horizon")
    residual_quantiles = F.percentile_approx(
        (F.col("actual") - forecast) / stddev, INTERVAL_QUANTILES, QUANTILE_ACCURACY
    )
    lower_q, upper_q = (
        forecasts_df.filter(is_training).agg(residual_quantiles).first()[0]
    )
    return forecasts_df.filter(F.col("bar_time") > cutoff).select(
        *output_columns,
        (forecast + lower_q * stddev).alias("lower_price"),
        (forecast + upper_q * stddev).alias("upper_price"),
    )


def _prepare_backtest_rows(series_df: DataFrame) -> DataFrame:
    """Checkpoint the feature rows with their signals and the time at which each target was observed."""
    target_times_df = series_df.withColumns(
        {
            name: BAR_LAYOUT.later("bar_time", horizon)
            for name, horizon in zip(TARGET_TIME_COLUMNS, HORIZONS)
        }
    )
    df = with_signals(
        compute_features(target_times_df, keep=TARGET_TIME_COLUMNS)
    ).withColumn("row_no", FEATURE_LAYOUT.position())
    output_columns = (
        *BAR_KEY,
        "row_no",
        "close_price",
        "historical_volatility_20",
        *SIGNALS,
        *TARGETS,
        *TARGET_TIME_COLUMNS,
    )
    return checkpoint_to_shared_dir(df.selectExpr(*output_columns))


def _month_index(time_col: str) -> Column:
    return F.year(time_col) * 12 + F.month(time_col)


def _error_aggs(**forecast_columns: str) -> list[Column]:
    rmse_aggs = (
        root_mean_square(F.col(column) - F.col("actual")).alias(name)
        for name, column in forecast_columns.items()
    )
    return [F.count("*").alias("forecasts"), *rmse_aggs]
