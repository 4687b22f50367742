"""DuckDB SQL equivalents, over the landed tables, of the forecasting queries that require no model fitting."""

from candlemill.operators.features import HORIZONS, MODEL_FEATURES
from candlemill.operators.sql import (
    DAILY_SERIES_CTE,
    FEATURE_NAMES,
    FEATURE_VECTOR,
    FEATURES_CTE,
    TICKER_TIME_WINDOW,
    weekday_after_sql,
)


def _minmax_scale(name: str) -> str:
    """Return SQL that min-max scales a column over the named window ``whole``."""
    range_sql = f"max({name}) OVER whole - min({name}) OVER whole"
    return f"({name} - min({name}) OVER whole) / if({range_sql} < 1e-9, 1, {range_sql})"


def _is_finite_list(list_sql: str, length: int) -> str:
    return f"(len({list_sql}) = {length} AND len(list_filter({list_sql}, lambda value: isfinite(value))) = {length})"


_SCALED_VECTOR = f"[{', '.join(map(_minmax_scale, MODEL_FEATURES))}]"
_TARGET = "[target_close_t1, NULL, target_close_t3, NULL, target_close_t5][horizon]"
_MODELS_CTE = f"""models AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, horizon) AS versions,
        {_is_finite_list("x_min", 25)} AND {_is_finite_list("x_max", 25)} AS has_scaler,
        {_is_finite_list("weights", 750)} AND {_is_finite_list("[bias, y_min, y_max]", 3)} AS has_weights
    FROM ticker_models QUALIFY model_id = max(model_id) OVER (PARTITION BY ticker, horizon)
),
weights AS (
    SELECT ticker, horizon, model_id, bias, y_min, y_max, k // 25 AS step, k % 25 + 1 AS j,
        weights[k + 1]::DOUBLE AS weight, x_min[j] AS low, if(x_max[j] = x_min[j], 1, x_max[j] - x_min[j]) AS width
    FROM (SELECT *, unnest(range(750)) AS k FROM models WHERE has_scaler AND has_weights AND horizon IN (1, 3, 5))
)"""
_FORECAST = "min(y_min) + (min(bias) + sum(weight * (features[j] - low) / width)) * (min(y_max) - min(y_min))"
_LATEST_CTE = f"""latest AS (
    SELECT ticker, (30 - row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC))::INT AS step,
        bar_time, close_price, {FEATURE_VECTOR} AS features
    FROM scorable QUALIFY step >= 0 AND count(*) OVER (PARTITION BY ticker) >= 30
)"""
_HORIZON_PIVOT = ", ".join(
    f"max({weekday_after_sql('bar_time', 'horizon')}) FILTER (horizon = {horizon}) AS pred_time_t{horizon}, "
    f"max(forecast) FILTER (horizon = {horizon}) AS pred_close_t{horizon}"
    for horizon in HORIZONS
)
_CORRELATION = (
    "if(least(var_pop(value), var_pop(outcome)) >= 1e-12, corr(value, outcome), NULL)"
)

LATEST_ROWS = f"WITH RECURSIVE {FEATURES_CTE}, {_LATEST_CTE} SELECT * FROM latest"

REGISTRY_PREDICTIONS = f"""
WITH RECURSIVE {FEATURES_CTE}, {_LATEST_CTE}, {_MODELS_CTE},
forecasts AS (
    SELECT ticker, horizon, {_FORECAST} AS forecast FROM latest JOIN weights USING (ticker, step) GROUP BY ALL
)
SELECT ticker, bar_time, close_price, {_HORIZON_PIVOT}
FROM latest LEFT JOIN forecasts USING (ticker) WHERE step = 29 GROUP BY ticker, bar_time, close_price
"""

REGISTRY_AUDIT = f"""
WITH {DAILY_SERIES_CTE}, {_MODELS_CTE},
pairs AS (
    SELECT ticker, unnest([1, 3, 5]) AS horizon
    FROM (SELECT ticker FROM daily_bars UNION SELECT ticker FROM ticker_models)
)
SELECT ticker, horizon,
    CASE WHEN model_id IS NULL THEN 'missing' WHEN (has_scaler AND has_weights) IS NOT TRUE THEN 'unusable'
        WHEN count(i) = 0 THEN 'orphan' ELSE 'usable' END AS status,
    coalesce(max(versions), 0) AS versions, model_id,
    if(model_id IS NULL, NULL, count(*) FILTER (bar_time > saved_at)) AS bars_since_saved
FROM pairs LEFT JOIN models USING (ticker, horizon) LEFT JOIN series USING (ticker)
GROUP BY ticker, horizon, model_id, has_scaler, has_weights
"""

REGISTRY_ERRORS = f"""
WITH RECURSIVE {FEATURES_CTE}, {_MODELS_CTE},
numbered AS (SELECT *, {FEATURE_VECTOR} AS features, row_number() OVER w AS n FROM features WINDOW {TICKER_TIME_WINDOW}),
forecasts AS (
    SELECT ticker, horizon, model_id, n + 29 - step AS n, {_FORECAST} AS forecast
    FROM numbered JOIN weights USING (ticker) GROUP BY 1, 2, 3, 4 HAVING count(*) = 750
)
SELECT ticker, horizon, model_id, count(*) AS forecasts, sqrt(avg((forecast - actual) ^ 2)) AS rmse,
    avg(abs(forecast - actual)) AS mae, avg(forecast - actual) AS mean_error,
    sqrt(avg((close_price - actual) ^ 2)) AS baseline_rmse
FROM (SELECT *, {_TARGET} AS actual FROM forecasts JOIN numbered USING (ticker, n)) GROUP BY ALL
"""

RANGE_DRIFT = f"""
WITH RECURSIVE {FEATURES_CTE}, {_LATEST_CTE}, {_MODELS_CTE},
excesses AS (
    SELECT ticker, horizon, unnest({FEATURE_NAMES}) AS feature, model_id,
        greatest(unnest(x_min) - unnest(features), unnest(features) - unnest(x_max)) AS excess
    FROM latest JOIN models USING (ticker) WHERE has_scaler
)
SELECT ticker, horizon, feature, model_id, count(*)::INT AS rows_outside, max(excess) AS max_excess
FROM excesses WHERE excess > 1e-6 GROUP BY ALL
"""

SCALED_FEATURES = f"""
WITH RECURSIVE {FEATURES_CTE}
SELECT ticker, bar_time, {_SCALED_VECTOR} AS features, {_minmax_scale("target_close_t1")} AS scaled_t1,
    {_minmax_scale("target_close_t3")} AS scaled_t3, {_minmax_scale("target_close_t5")} AS scaled_t5, target_close_t1 AS restored_t1
FROM features WINDOW whole AS (PARTITION BY ticker)
"""

SEQUENCES = f"""
WITH RECURSIVE {FEATURES_CTE},
scaled AS (
    SELECT ticker, bar_time, {_SCALED_VECTOR} AS features, {_minmax_scale("target_close_t1")} AS label
    FROM features WINDOW whole AS ()
)
SELECT ticker, bar_time, min(bar_time) OVER w AS first_input_time, max(bar_time) OVER w AS last_input_time,
    flatten(list(features) OVER w) AS inputs, label
FROM scaled WINDOW w AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 30
"""

NAIVE_BASELINE_ERRORS = f"""
WITH RECURSIVE {FEATURES_CTE},
samples AS (
    SELECT ticker, bar_time, target_close_t1 - lag(close_price) OVER w AS error
    FROM features WINDOW {TICKER_TIME_WINDOW} QUALIFY row_number() OVER w > 30
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY bar_time, ticker) - 1 AS place, count(*) OVER () AS n, n // 6 AS s
    FROM samples
),
folds AS (
    SELECT ((place - (n - 5 * s)) // s)::INT AS fold, min(place) AS train_rows, count(*) AS valid_rows,
        min(bar_time) AS valid_from, max(bar_time) AS valid_to, sqrt(avg(error * error)) AS rmse
    FROM placed WHERE place >= n - 5 * s GROUP BY fold
)
SELECT *, avg(rmse) OVER () AS mean_rmse FROM folds
"""

RETURN_CORRELATIONS = f"""
WITH RECURSIVE {FEATURES_CTE},
pairs AS (
    SELECT ticker, horizon, unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VECTOR}) AS value,
        ({_TARGET} / close_price - 1) * 100 AS outcome
    FROM (SELECT *, unnest([1, 3, 5]) AS horizon FROM features)
),
pooled AS (SELECT feature, horizon, {_CORRELATION} AS pooled_correlation FROM pairs GROUP BY ALL),
own AS (SELECT feature, horizon, ticker, {_CORRELATION} AS correlation FROM pairs GROUP BY ALL HAVING count(*) >= 100)
SELECT feature, horizon, pooled_correlation, count(correlation) AS tickers, avg(correlation) AS mean_ticker_correlation
FROM pooled LEFT JOIN own USING (feature, horizon) GROUP BY ALL
"""
