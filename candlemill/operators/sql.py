"""Shared parts of the DuckDB statements that restate each query's result, so that tests can compare the two.

Each constant is one or more common table expressions. They follow the plain definitions, with
recursion and self-joins where those are the clearest, and are meant for small data only.
"""

from candlemill.operators.features import MODEL_FEATURES

IS_TRADED = (
    "bar_time IS NOT NULL AND isfinite(close_price) AND close_price > 0 AND volume > 0"
)
IS_IN_HISTORY = "bar_time BETWEEN TIMESTAMP '2005-01-01' AND fetched_at"
IS_MEMBER = "ticker IN (SELECT ticker FROM index_members WHERE group_name = 'BROAD')"
IS_LAST_FETCH = "fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM daily_bars)"
FINITE_PRICES = ", ".join(
    f"if(isfinite({name}_price), {name}_price, NULL) AS {name}_price"
    for name in ("open", "high", "low", "close")
)
BAR_SELECT_LIST = (
    "ticker, bar_time, open_price, high_price, low_price, close_price, volume"
)
TICKER_TIME_WINDOW = "w AS (PARTITION BY ticker ORDER BY bar_time)"
FEATURE_VECTOR = f"[{', '.join(MODEL_FEATURES)}]::DOUBLE[]"
FEATURE_NAMES = repr(list(MODEL_FEATURES))


def clean_series_sql(rows: str) -> str:
    """The clean series of landed bars, with ``i`` as each bar's position and ``previous`` as the close before it."""
    return f"""(
    SELECT *, row_number() OVER w - 1 AS i, lag(close_price) OVER w AS previous
    FROM (
        SELECT bar_id, ticker, bar_time, {FINITE_PRICES}, volume, fetched_at FROM {rows} WHERE {IS_TRADED}
        QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY bar_id DESC) = 1
    )
    WINDOW {TICKER_TIME_WINDOW}
)"""


def weekday_after_sql(time: str, count: str) -> str:
    """The ``count``-th Monday-to-Friday day after ``time``, found by listing the days."""
    return f"list_filter([{time} + to_days(n::INT) FOR n IN range(1, 10)], lambda later: isodow(later) <= 5)[{count}]"


def limit_side_sql(price: str, previous: str) -> str:
    """-1 at the floor, 1 at the ceiling, else 0."""
    at_floor = f"{price} <= {previous} * 0.93 + 0.01"
    at_ceiling = f"{price} >= {previous} * 1.07 - 0.01"
    return f"CASE WHEN {at_floor} THEN -1 WHEN {at_ceiling} THEN 1 ELSE 0 END"


DAILY_SERIES_CTE = f"series AS {clean_series_sql('daily_bars')}"
MINUTE_SERIES_CTE = f"series AS {clean_series_sql('minute_bars')}"

RETURNS_CTE = f"""{DAILY_SERIES_CTE},
changes AS (SELECT *, (close_price / previous - 1) * 100 AS change FROM series WHERE i > 0)"""

# Reads a table named series.
INDICATORS_CTE = """
smoothed(ticker, i, ema12, ema26, signal, gain, loss) AS (
    SELECT ticker, i, close_price, close_price, NULL::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM series WHERE i = 0
    UNION ALL
    SELECT s.ticker, s.i,
        (1 - 2 / 13) * ema12 + 2 / 13 * close_price AS fast,
        (1 - 2 / 27) * ema26 + 2 / 27 * close_price AS slow,
        if(s.i = 25, fast - slow, 0.8 * signal + 0.2 * (fast - slow)),
        (1 - 1 / 14) * gain + greatest(close_price - previous, 0) / 14,
        (1 - 1 / 14) * loss + greatest(previous - close_price, 0) / 14
    FROM smoothed e JOIN series s ON s.ticker = e.ticker AND s.i = e.i + 1
),
indicators AS (
    SELECT *,
        if(i >= 4, avg(volume) OVER (w ROWS 4 PRECEDING), NULL) AS volume_ma5,
        if(i >= 19, avg(volume) OVER (w ROWS 19 PRECEDING), NULL) AS volume_ma20,
        if(i >= 4, avg(close_price) OVER (w ROWS 4 PRECEDING), NULL) AS sma5,
        if(i >= 19, avg(close_price) OVER (w ROWS 19 PRECEDING), NULL) AS sma20,
        if(i >= 49, avg(close_price) OVER (w ROWS 49 PRECEDING), NULL) AS sma50,
        if(i >= 13, if(loss = 0, 100, 100 - 100 / (1 + gain / loss)), NULL) AS rsi14,
        sma20 + 2 * stddev_pop(close_price) OVER (w ROWS 19 PRECEDING) AS bb_high,
        sma20 - 2 * stddev_pop(close_price) OVER (w ROWS 19 PRECEDING) AS bb_low,
        sma20 AS bb_mid,
        if(i >= 25, ema12 - ema26, NULL) AS macd,
        if(i >= 33, signal, NULL) AS macd_signal
    FROM series JOIN smoothed USING (ticker, i)
    WINDOW w AS (PARTITION BY ticker ORDER BY i)
)"""
CHART_SELECT_LIST = "volume_ma5, volume_ma20, sma5, sma20, sma50, rsi14, bb_high, bb_low, bb_mid, macd, macd_signal"

# The table scorable holds the rows with all features, and the table features those with all targets too.
FEATURES_CTE = f"""{DAILY_SERIES_CTE}, {INDICATORS_CTE},
scorable AS (
    SELECT {BAR_SELECT_LIST}, i AS time_idx, previous AS ref_price,
        previous * 1.07 AS ceiling_price, previous * 0.93 AS floor_price,
        {limit_side_sql("close_price", "previous")} AS ceiling_floor,
        (close_price / previous - 1) * 100 AS price_change_pct,
        stddev_samp((close_price / previous - 1) * 100) OVER (w ROWS 19 PRECEDING) AS historical_volatility_20,
        volume_ma5, volume_ma20, (volume / lag(volume) OVER w - 1) * 100 AS volume_change_pct,
        sma5, sma20, sma50,
        (close_price - sma5) / close_price * 100 AS sma5_pct,
        (close_price - sma20) / close_price * 100 AS sma20_pct,
        (close_price - sma50) / close_price * 100 AS sma50_pct,
        rsi14, bb_high, bb_low, bb_mid,
        (bb_high - close_price) / close_price * 100 AS bb_high_pct,
        (bb_low - close_price) / close_price * 100 AS bb_low_pct,
        (bb_mid - close_price) / close_price * 100 AS bb_mid_pct,
        macd, macd_signal, macd / close_price * 100 AS macd_pct, macd_signal / close_price * 100 AS macd_signal_pct,
        (isodow(bar_time) - 1)::INT AS day_of_week, month(bar_time)::INT AS month,
        date_sub('day', first(bar_time) OVER w, bar_time) AS days_since_start,
        (close_price - lag(close_price, 1) OVER w) / close_price * 100 AS close_lag1_pct,
        lag(volume::DOUBLE, 1) OVER w AS volume_lag1,
        (close_price - lag(close_price, 3) OVER w) / close_price * 100 AS close_lag3_pct,
        lag(volume::DOUBLE, 3) OVER w AS volume_lag3,
        (close_price - lag(close_price, 5) OVER w) / close_price * 100 AS close_lag5_pct,
        lag(volume::DOUBLE, 5) OVER w AS volume_lag5,
        lead(close_price, 1) OVER w AS target_close_t1,
        lead(close_price, 3) OVER w AS target_close_t3,
        lead(close_price, 5) OVER w AS target_close_t5
    FROM indicators
    WINDOW {TICKER_TIME_WINDOW}
    QUALIFY i >= 49 AND open_price + high_price + low_price IS NOT NULL
),
features AS (SELECT * FROM scorable WHERE target_close_t5 IS NOT NULL)"""

TICKS_CTE = """ticks AS (
    SELECT DISTINCT * FROM price_ticks
    WHERE ticker IS NOT NULL AND tick_time IS NOT NULL
        AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)"""

REQUESTS_CTE = """requests AS (
    SELECT request_id, received_at,
        if(json_type(document, '$.ticker') = 'VARCHAR', nullif(document ->> '$.ticker', ''), NULL) AS ticker
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM refresh_requests)
)"""

MESSAGES_CTE = """messages AS (
    SELECT *, if(json_valid(try(decode(payload))), try(decode(payload)), NULL) AS document FROM feed_messages
)"""

_TYPED_FIELDS = ", ".join(
    f"if(json_type(record, '$.{name}') IN ({kinds}), try_cast(record ->> '$.{name}' AS {sql_type}), NULL)"
    f' AS "{name}"'
    for names, kinds, sql_type in (
        (("ticker", "time", "timestamp"), "'VARCHAR'", "VARCHAR"),
        (
            ("open", "high", "low", "close", "price", "volume"),
            "'BIGINT', 'UBIGINT', 'DOUBLE'",
            "DOUBLE",
        ),
    )
    for name in names
)
RECORDS_CTE = rf"""{MESSAGES_CTE},
elements AS (
    SELECT msg_offset, published_at, unnest(items) AS record, (generate_subscripts(items, 1) - 1)::INT AS position
    FROM (
        SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document::JSON]) AS items
        FROM messages
    )
),
records AS (
    SELECT *, coalesce(price, "close") AS any_price,
        try_cast(
            regexp_extract(coalesce("time", "timestamp"), '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?$')
            AS TIMESTAMP
        ) AS event_time
    FROM (SELECT msg_offset, position, published_at, {_TYPED_FIELDS} FROM elements WHERE json_type(record) = 'OBJECT')
)"""
