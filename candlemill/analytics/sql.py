"""Equivalent DuckDB SQL for the reports, run against the raw tables."""

from candlemill.operators.sql import (
    CHART_SELECT_LIST,
    DAILY_SERIES_CTE,
    FINITE_PRICES,
    TICKER_TIME_WINDOW,
    INDICATORS_CTE,
    IS_MEMBER,
    IS_TRADED,
    MINUTE_SERIES_CTE,
    RECORDS_CTE,
    REQUESTS_CTE,
    RETURNS_CTE,
    TICKS_CTE,
    limit_side_sql,
    clean_series_sql,
    weekday_after_sql,
)

_FORWARD_5_RETURN = "(lead(close_price, 5) OVER w / close_price - 1) * 100"
_OHLCV_AGGS = """
    arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, bar_time) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bars"""
_SESSIONS_CTE = f"""{DAILY_SERIES_CTE},
sessions AS (
    SELECT session_date, row_number() OVER (ORDER BY session_date) AS session_no
    FROM (SELECT DISTINCT bar_time::DATE AS session_date FROM series WHERE isodow(bar_time) <= 5)
),
listed AS (
    SELECT ticker, session_date, session_no, session_date + INTERVAL 1 DAY AS session_end
    FROM (SELECT ticker, min(bar_time)::DATE AS first_day, max(bar_time)::DATE AS last_day FROM series GROUP BY ticker)
    JOIN sessions ON session_date BETWEEN first_day AND last_day
)"""
_MINUTE_DAYS_CTE = f"""minute_days AS (
    SELECT ticker, bar_time::DATE AS bar_date, count(*) AS minutes,
        arg_max(close_price, bar_time) AS minute_close, sum(volume)::BIGINT AS minute_volume
    FROM {clean_series_sql("minute_bars")} GROUP BY ALL
)"""
_PEER_PAIRS_CTE = f"""{RETURNS_CTE},
recent AS (FROM changes WHERE bar_time >= (SELECT max(bar_time) FROM series) - INTERVAL 365 DAY),
peers AS (
    SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM index_members a JOIN index_members b USING (group_name) WHERE group_name <> 'BROAD' AND a.ticker < b.ticker
),
pairs AS (
    SELECT ticker_a, ticker_b, count(*) AS common_days, corr(a.change, b.change) AS correlation
    FROM peers JOIN recent a ON a.ticker = ticker_a JOIN recent b ON b.ticker = ticker_b AND b.bar_time = a.bar_time
    GROUP BY ALL HAVING count(*) >= 60 AND least(var_pop(a.change), var_pop(b.change)) >= 1e-12
)"""

MIN_HISTORY_CHECKS = f"""
WITH {DAILY_SERIES_CTE},
marked AS (
    SELECT *, i >= 49 AND open_price + high_price + low_price IS NOT NULL AS is_scorable,
        max(i) OVER (PARTITION BY ticker) - i AS later_bars
    FROM series
)
SELECT ticker, landed_rows, count(i) AS bars, min(bar_time) AS first_time, max(bar_time) AS last_time,
    count(*) FILTER (is_scorable) AS scorable_rows, count(*) FILTER (is_scorable AND later_bars >= 5) AS feature_rows,
    bars > 50 AS can_build, feature_rows >= 100 AS can_tune, scorable_rows >= 30 AS can_forecast
FROM (SELECT ticker, count(*) AS landed_rows FROM daily_bars GROUP BY ticker) LEFT JOIN marked USING (ticker)
GROUP BY ticker, landed_rows
"""

HORIZON_DATES = f"""
WITH {DAILY_SERIES_CTE}
SELECT s.ticker, s.bar_time, horizon, {weekday_after_sql("s.bar_time", "horizon")}::DATE AS planned_date,
    target.bar_time::DATE AS actual_date, (actual_date - planned_date)::INT AS slip_days
FROM (SELECT *, unnest([1, 3, 5]) AS horizon FROM series) s
LEFT JOIN series target ON target.ticker = s.ticker AND target.i = s.i + horizon
"""

BAR_VERSIONS = f"""
WITH versions AS (
    SELECT * FROM (SELECT DISTINCT * FROM daily_bars WHERE {IS_TRADED})
    QUALIFY (close_price, volume)
        IS DISTINCT FROM lag((close_price, volume)) OVER (PARTITION BY ticker, bar_time ORDER BY bar_id)
)
SELECT ticker, bar_time, (row_number() OVER v)::INT AS version_no, close_price, volume, fetched_at AS known_from,
    lead(fetched_at) OVER v AS known_until, (close_price / lag(close_price) OVER v - 1) * 100 AS close_revision_pct
FROM versions WINDOW v AS (PARTITION BY ticker, bar_time ORDER BY bar_id)
"""

RESTATEMENTS = f"""
WITH known AS ({BAR_VERSIONS}),
fetches AS (
    SELECT ticker, known_from AS fetched_at, count(*) AS restated_bars, max(bar_time) AS restated_through,
        avg(1 + close_revision_pct / 100) AS price_factor
    FROM known WHERE abs(close_revision_pct) > 3 GROUP BY ALL HAVING count(*) >= 20
)
SELECT *, (
    SELECT count(*) FROM known
    WHERE known.ticker = fetches.ticker AND known_until IS NULL
        AND bar_time < restated_through AND known_from < fetched_at
) AS stale_bars
FROM fetches
"""

SESSION_GAPS = f"""
WITH {_SESSIONS_CTE},
missed AS (
    SELECT *, session_no - row_number() OVER (PARTITION BY ticker ORDER BY session_no) AS run
    FROM listed ANTI JOIN (SELECT ticker, bar_time::DATE AS session_date FROM series) USING (ticker, session_date)
),
gaps AS (
    SELECT ticker, min(session_date) AS gap_start, max(session_date) AS gap_end, count(*) AS sessions_missed
    FROM missed GROUP BY ticker, run
)
SELECT gaps.*, arg_max(close_price, bar_time) FILTER (bar_time::DATE < gap_start) AS close_before,
    arg_min(close_price, bar_time) FILTER (bar_time::DATE > gap_end) AS close_after
FROM gaps JOIN series USING (ticker) GROUP BY ALL
"""

FILLED_CLOSES = f"""
WITH {_SESSIONS_CTE}
SELECT l.ticker, session_date, close_price, if(session_date = bar_time::DATE, volume, 0) AS volume,
    (session_date - bar_time::DATE)::INT AS stale_days
FROM listed l ASOF JOIN series s ON l.ticker = s.ticker AND l.session_end > s.bar_time
"""

PERIOD_BARS = f"""
WITH {DAILY_SERIES_CTE},
periods AS (
    SELECT ticker, period_kind, date_trunc(period_kind, bar_time)::DATE AS period_start, {_OHLCV_AGGS}
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM series) GROUP BY ALL
)
SELECT *, (close_price / lag(close_price) OVER (PARTITION BY ticker, period_kind ORDER BY period_start) - 1) * 100
    AS change_pct
FROM periods
"""

MA_CROSSOVERS = f"""
WITH RECURSIVE {DAILY_SERIES_CTE}, {INDICATORS_CTE},
pairs AS (
    SELECT ticker, bar_time, close_price, forward_5_pct, unnest([5, 20]) AS fast_bars, unnest([20, 50]) AS slow_bars,
        unnest([sma5, sma20]) AS fast_mean, unnest([sma20, sma50]) AS slow_mean
    FROM (SELECT *, {_FORWARD_5_RETURN} AS forward_5_pct FROM indicators WINDOW {TICKER_TIME_WINDOW})
)
SELECT ticker, bar_time, fast_bars, slow_bars, if(fast_mean > slow_mean, 'up', 'down') AS direction,
    close_price, fast_mean, slow_mean, forward_5_pct
FROM pairs WHERE abs(fast_mean - slow_mean) > 1e-6
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker, fast_bars ORDER BY bar_time)
"""

BAND_BREAKOUTS = f"""
WITH RECURSIVE {DAILY_SERIES_CTE}, {INDICATORS_CTE},
sided AS (
    SELECT *, {_FORWARD_5_RETURN} AS forward_pct,
        CASE WHEN close_price - bb_high > 1e-6 THEN 'above' WHEN bb_low - close_price > 1e-6 THEN 'below' END AS side
    FROM indicators WINDOW {TICKER_TIME_WINDOW}
)
SELECT ticker, min(bar_time) AS start_time, max(bar_time) AS end_time, side, count(*) AS bars,
    max(abs(close_price - if(side = 'above', bb_high, bb_low)) / close_price * 100) AS max_excess_pct,
    first(forward_pct ORDER BY i) AS forward_5_pct
FROM (SELECT *, i - row_number() OVER (PARTITION BY ticker, side ORDER BY i) AS run FROM sided WHERE side IS NOT NULL)
GROUP BY ticker, side, run
"""

SWING_TRADES = f"""
WITH RECURSIVE {DAILY_SERIES_CTE}, {INDICATORS_CTE},
oversold AS (
    SELECT buy.*, sale.i AS exit_i, sale.bar_time AS exit_time, sale.close_price AS exit_price
    FROM (FROM indicators WHERE rsi14 < 30) buy
    ASOF LEFT JOIN (FROM indicators WHERE rsi14 > 70) sale ON buy.ticker = sale.ticker AND buy.i < sale.i
)
SELECT ticker, (row_number() OVER w)::INT AS trade_no, bar_time AS entry_time, close_price AS entry_price,
    exit_time, exit_price, exit_i - i AS bars_held, (exit_price / close_price - 1) * 100 AS return_pct
FROM (FROM oversold QUALIFY i = min(i) OVER (PARTITION BY ticker, exit_i)) WINDOW {TICKER_TIME_WINDOW}
"""

MACD_BACKTEST = f"""
WITH RECURSIVE {DAILY_SERIES_CTE}, {INDICATORS_CTE},
positions AS (
    SELECT *, macd - macd_signal > 1e-9 AS is_in, lag(macd - macd_signal > 1e-9, 1, false) OVER w AS was_in,
        lead(close_price) OVER w / close_price AS growth
    FROM indicators WHERE i >= 33 WINDOW {TICKER_TIME_WINDOW}
)
SELECT ticker, count(*) FILTER (is_in AND NOT was_in) AS entries, count(growth) FILTER (is_in) AS bars_held,
    (coalesce(product(growth) FILTER (is_in), 1) - 1) * 100 AS strategy_return_pct,
    (arg_max(close_price, i) / arg_min(close_price, i) - 1) * 100 AS hold_return_pct
FROM positions GROUP BY ticker HAVING max(i) >= 34
"""

LIMIT_STREAKS = f"""
WITH {DAILY_SERIES_CTE},
sided AS (
    SELECT *, {limit_side_sql("close_price", "previous")} AS side, max(i) OVER (PARTITION BY ticker) AS last_i FROM series
)
SELECT ticker, min(bar_time) AS start_time, max(bar_time) AS end_time, side, count(*) AS bars,
    sum(volume)::BIGINT AS total_volume, (arg_max(close_price, i) / arg_min(previous, i) - 1) * 100 AS move_pct,
    max(i) = max(last_i) AS ongoing
FROM (SELECT *, i - row_number() OVER (PARTITION BY ticker, side ORDER BY i) AS run FROM sided WHERE side <> 0)
GROUP BY ticker, side, run
"""

VOLUME_SPIKES = f"""
WITH {DAILY_SERIES_CTE},
summed AS (
    SELECT *, sum(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS recent FROM series WINDOW {TICKER_TIME_WINDOW}
)
SELECT ticker, bar_time, volume, recent / 20 AS usual_volume, volume / usual_volume AS volume_ratio,
    (close_price / previous - 1) * 100 AS change_pct, i - lag(i) OVER w AS bars_since_spike
FROM summed WHERE i >= 20 AND 20 * volume::HUGEINT >= 3 * recent WINDOW {TICKER_TIME_WINDOW}
"""

SCREENER = f"""
WITH RECURSIVE {DAILY_SERIES_CTE}, {INDICATORS_CTE}
SELECT ticker, bar_time, close_price, (close_price - sma50) / close_price * 100 AS sma50_pct,
    stddev_samp((close_price / previous - 1) * 100) OVER (w ROWS 19 PRECEDING) AS volatility_20, rsi14,
    CASE WHEN rsi14 < 30 THEN 'oversold' WHEN rsi14 > 70 THEN 'overbought' ELSE 'neutral' END AS rsi_zone,
    max(close_price) OVER (w RANGE INTERVAL 365 DAY PRECEDING) AS year_high,
    min(close_price) OVER (w RANGE INTERVAL 365 DAY PRECEDING) AS year_low,
    (close_price - year_low) / nullif(year_high - year_low, 0) AS range_position
FROM indicators WINDOW {TICKER_TIME_WINDOW}
QUALIFY i >= 49 AND bar_time = max(bar_time) OVER ()
"""

DRAWDOWNS = f"""
WITH {DAILY_SERIES_CTE},
falls AS (
    SELECT *, max(close_price) OVER w AS peak, (close_price / peak - 1) * 100 AS fall FROM series WINDOW {TICKER_TIME_WINDOW}
),
troughs AS (FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall, i) = 1)
SELECT ticker, t.fall AS max_drawdown_pct,
    max(f.bar_time) FILTER (t.fall < 0 AND f.i < t.i AND f.close_price = t.peak) AS peak_time,
    if(t.fall < 0, t.bar_time, NULL) AS trough_time,
    min(f.bar_time) FILTER (t.fall < 0 AND f.i > t.i AND f.close_price >= t.peak) AS recovery_time,
    arg_max(f.fall, f.i) AS current_drawdown_pct
FROM troughs t JOIN falls f USING (ticker) GROUP BY ALL
"""

TOP_MOVERS = f"""
WITH {RETURNS_CTE}
SELECT bar_time, if(change > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY bar_time, change > 0 ORDER BY abs(change) DESC, volume DESC, ticker))::INT
        AS place,
    ticker, close_price, change AS change_pct, volume
FROM changes WHERE change <> 0 QUALIFY place <= 10
"""

MARKET_BREADTH = f"""
WITH RECURSIVE {DAILY_SERIES_CTE}, {INDICATORS_CTE},
daily AS (
    SELECT bar_time, count(*) AS tickers, sum(volume)::BIGINT AS total_volume,
        count(*) FILTER (close_price > previous) AS advancers, count(*) FILTER (close_price < previous) AS decliners,
        count(*) FILTER (close_price = previous) AS unchanged,
        count(*) FILTER ({limit_side_sql("close_price", "previous")} = 1) AS at_ceiling,
        count(*) FILTER ({limit_side_sql("close_price", "previous")} = -1) AS at_floor,
        count(*) FILTER (close_price - sma50 > 1e-6) AS above_sma50
    FROM indicators WHERE {IS_MEMBER} GROUP BY bar_time
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY bar_time))::BIGINT AS advance_decline_line FROM daily
"""

INDEX_LEVELS = f"""
WITH {RETURNS_CTE},
daily AS (
    SELECT group_name, bar_time, count(*) AS members, avg(change) AS return_pct
    FROM changes JOIN (SELECT DISTINCT * FROM index_members) USING (ticker) GROUP BY ALL
)
SELECT *, 100 * product(1 + return_pct / 100) OVER (PARTITION BY group_name ORDER BY bar_time) AS index_level FROM daily
"""

MARKET_BETA = f"""
WITH {RETURNS_CTE}
SELECT ticker, bar_time,
    if(var_pop(market) OVER w >= 1e-12, regr_slope(change, market) OVER w, NULL) AS beta,
    if(least(var_pop(market) OVER w, var_pop(change) OVER w) >= 1e-12, corr(change, market) OVER w, NULL) AS correlation
FROM (SELECT *, avg(change) OVER (PARTITION BY bar_time) AS market FROM changes)
WINDOW w AS (PARTITION BY ticker ORDER BY i ROWS 59 PRECEDING)
QUALIFY i >= 60
"""

MOMENTUM_QUINTILES = f"""
WITH {DAILY_SERIES_CTE},
moves AS (
    SELECT ticker, bar_time, (close_price - lag(close_price, 5) OVER w) / close_price * 100 AS past,
        (lead(close_price, 1) OVER w / close_price - 1) * 100 AS forward_1,
        (lead(close_price, 3) OVER w / close_price - 1) * 100 AS forward_3, {_FORWARD_5_RETURN} AS forward_5
    FROM series WINDOW {TICKER_TIME_WINDOW} QUALIFY past + forward_5 IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bar_time ORDER BY past, ticker) - 1 AS place,
        count(*) OVER (PARTITION BY bar_time) AS n
    FROM moves
)
SELECT bar_time, (5 * place // n + 1)::INT AS quintile, count(*) AS tickers, avg(past) AS mean_past_pct,
    avg(forward_1) AS mean_forward_1_pct, avg(forward_3) AS mean_forward_3_pct, avg(forward_5) AS mean_forward_5_pct
FROM ranked WHERE n >= 5 GROUP BY ALL
"""

SEASONALITY = f"""
WITH {RETURNS_CTE}
SELECT day_of_week, month, count(*) AS observations, avg(change) AS mean_pct, stddev_samp(change) AS stddev_pct,
    avg((change > 0)::INT) AS up_share
FROM (
    SELECT *, unnest([month(bar_time), -1])::INT AS month
    FROM (SELECT *, unnest([isodow(bar_time) - 1, -1])::INT AS day_of_week FROM changes)
)
GROUP BY ALL
"""

PEER_CORRELATIONS = f"WITH {_PEER_PAIRS_CTE} SELECT * FROM pairs"

COMOVEMENT = f"""
WITH RECURSIVE {_PEER_PAIRS_CTE},
linked AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other
    FROM pairs WHERE correlation >= 0.5
),
reach(ticker, other) AS (
    SELECT ticker, ticker FROM series WHERE i = 0
    UNION
    SELECT reach.ticker, linked.other FROM reach JOIN linked ON linked.ticker = reach.other
)
SELECT ticker, min(other) AS cluster, count(*) AS cluster_size,
    (SELECT count(*) FROM linked WHERE linked.ticker = reach.ticker) AS links
FROM reach GROUP BY ticker
"""

RECENT_BARS = f"""
SELECT ticker, bar_time, {FINITE_PRICES}, volume FROM minute_bars
WHERE {IS_MEMBER} AND bar_time >= (SELECT max(bar_time) FROM minute_bars) - INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY bar_id DESC) = 1
"""

MINUTE_INDICATORS = f"""
WITH RECURSIVE {MINUTE_SERIES_CTE}, {INDICATORS_CTE} SELECT ticker, bar_time, close_price, {CHART_SELECT_LIST} FROM indicators
"""

RESAMPLED_BARS = f"""
WITH {MINUTE_SERIES_CTE}
SELECT ticker, width_minutes, time_bucket(to_minutes(width_minutes), bar_time) AS interval_start, {_OHLCV_AGGS},
    sum(close_price * volume) / sum(volume) AS vwap
FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM series) GROUP BY ALL
"""

VOLUME_PROFILE = f"""
WITH {MINUTE_SERIES_CTE},
moves AS (
    SELECT *, if(lag(bar_time::DATE) OVER w = bar_time::DATE, (close_price / previous - 1) * 100, NULL) AS move
    FROM series WINDOW {TICKER_TIME_WINDOW}
),
slots AS (
    SELECT ticker, ((hour(bar_time) * 60 + minute(bar_time)) // 15 * 15)::INT AS slot_minute,
        count(DISTINCT bar_time::DATE) AS sessions, sum(volume)::BIGINT AS volume,
        sqrt(avg(move * move)) AS rms_move_pct
    FROM moves GROUP BY ALL
),
shares AS (SELECT *, volume / sum(volume) OVER (PARTITION BY ticker) AS volume_share FROM slots)
SELECT ticker, slot_minute, sessions, volume, volume_share,
    sum(volume_share) OVER (PARTITION BY ticker ORDER BY slot_minute) AS cumulative_share, rms_move_pct
FROM shares
"""

LIVE_STATE = f"""
WITH RECURSIVE daily AS {clean_series_sql("daily_bars")}, {_MINUTE_DAYS_CTE},
series AS (
    SELECT *, row_number() OVER w - 1 AS i, lag(close_price) OVER w AS previous
    FROM (
        SELECT ticker, bar_time, close_price, volume, 'daily' AS layer FROM daily
        UNION ALL
        SELECT ticker, bar_date, minute_close, minute_volume, 'intraday' FROM minute_days m
        WHERE NOT EXISTS (FROM daily WHERE daily.ticker = m.ticker AND bar_time::DATE >= bar_date)
    )
    WINDOW {TICKER_TIME_WINDOW}
), {INDICATORS_CTE}
SELECT ticker, bar_time::DATE AS bar_date, layer, close_price, volume, (close_price / previous - 1) * 100 AS change_pct,
    sma20, rsi14
FROM indicators QUALIFY i = max(i) OVER (PARTITION BY ticker)
"""

RECONCILIATION = f"""
WITH {DAILY_SERIES_CTE}, {_MINUTE_DAYS_CTE},
daily AS (
    SELECT ticker, bar_time::DATE AS bar_date, close_price AS daily_close, volume AS daily_volume FROM series
    QUALIFY i = max(i) OVER (PARTITION BY ticker, bar_time::DATE)
)
SELECT *, CASE WHEN daily_close IS NULL THEN 'no_daily_bar'
    WHEN abs(minute_close - daily_close) > 0.005 THEN 'close_differs'
    WHEN minute_volume <> daily_volume THEN 'volume_differs' ELSE 'match' END AS status
FROM minute_days LEFT JOIN daily USING (ticker, bar_date)
"""

FEED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT msg_offset, position, published_at, ticker, event_time, "open" AS open_price, high AS high_price,
    low AS low_price, any_price AS price, volume
FROM records
"""

TICK_INDICATORS = f"""
WITH RECURSIVE {TICKS_CTE},
series AS (
    SELECT *, price AS close_price, row_number() OVER w - 1 AS i, lag(price) OVER w AS previous
    FROM ticks WINDOW w AS (PARTITION BY ticker ORDER BY tick_time, tick_id)
), {INDICATORS_CTE}
SELECT tick_id, ticker, i + 1 AS tick_no, price, sma20, rsi14, macd, macd_signal FROM indicators
"""

TRAILING_VWAP = f"""
WITH {TICKS_CTE}
SELECT tick_id, ticker, tick_time, count(*) OVER w AS span_ticks, sum(volume) OVER w AS span_volume,
    sum(price * volume) OVER w / span_volume AS vwap, max(price) OVER w AS high_price, min(price) OVER w AS low_price,
    (price / vwap - 1) * 100 AS deviation_pct
FROM ticks WINDOW w AS (PARTITION BY ticker ORDER BY tick_time RANGE INTERVAL 15 MINUTE PRECEDING)
"""

REQUEST_QUOTES = f"""
WITH {TICKS_CTE}, {REQUESTS_CTE},
quotes AS (FROM ticks QUALIFY tick_id = max(tick_id) OVER (PARTITION BY ticker, received_at))
SELECT request_id, r.ticker, tick_id, price, tick_time,
    (epoch_us(r.received_at) - epoch_us(tick_time)) / 1e6 AS age_seconds
FROM requests r ASOF LEFT JOIN quotes q ON r.ticker = q.ticker AND r.received_at >= q.received_at
WHERE r.ticker IS NOT NULL
"""

HEAVY_HITTERS = f"""
WITH {TICKS_CTE}
SELECT date_trunc('hour', tick_time) AS hour_start, ticker,
    (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_ticks, count(*) AS estimated_ticks
FROM ticks GROUP BY hour_start, ticker QUALIFY estimated_ticks * 100 >= hour_ticks
"""
