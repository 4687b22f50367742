"""DuckDB reference queries that compute the expected batch job results from the landed tables."""

from candlemill.operators.sql import (
    BAR_SELECT_LIST,
    CHART_SELECT_LIST,
    DAILY_SERIES_CTE,
    FEATURES_CTE,
    FINITE_PRICES,
    INDICATORS_CTE,
    IS_IN_HISTORY,
    IS_LAST_FETCH,
    IS_MEMBER,
    REQUESTS_CTE,
    clean_series_sql,
)

_HISTORY = f"(FROM daily_bars WHERE {IS_IN_HISTORY})"
_HAS_PRICES = "open_price + high_price + low_price IS NOT NULL"
_VENDOR_PRICES = ", ".join(
    rf"try_cast(regexp_extract(cells[list_position(header, '{name}')], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)"
    f" AS {name}_price"
    for name in ("open", "high", "low", "close")
)

VENDOR_BARS = rf"""
WITH files AS (
    SELECT *, regexp_replace(split_part(file_path, '/', -1), '\.csv$', '') AS ticker,
        string_split_regex(body, '\r?\n') AS lines
    FROM vendor_files
),
split AS (
    SELECT ticker, file_id, fetched_at, string_split(lines[1], ',') AS header,
        string_split(unnest(lines), ',') AS cells, generate_subscripts(lines, 1) AS line_no
    FROM files WHERE {IS_MEMBER}
),
typed AS (
    SELECT ticker, file_id, fetched_at, line_no, {_VENDOR_PRICES},
        try_cast(regexp_extract(
            cells[coalesce(list_position(header, 'time'), list_position(header, 'date'))],
            '^\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$'
        ) AS TIMESTAMP) AS bar_time,
        try_cast(regexp_extract(cells[list_position(header, 'volume')], '^[+-]?\d+$') AS BIGINT) AS volume
    FROM split WHERE line_no > 1 AND len(cells) = len(header)
)
SELECT {BAR_SELECT_LIST}, file_id FROM typed WHERE {IS_IN_HISTORY} AND close_price > 0 AND volume > 0
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY file_id DESC, line_no DESC) = 1
"""

RAW_BARS = f"SELECT {BAR_SELECT_LIST} FROM {clean_series_sql(_HISTORY)}"

MERGED_BARS = f"""
WITH merged AS {clean_series_sql(_HISTORY)}, stored AS {clean_series_sql(f"(FROM {_HISTORY} WHERE NOT {IS_LAST_FETCH})")}
SELECT ticker, bar_time, m.open_price, m.high_price, m.low_price, m.close_price, m.volume, m.bar_id,
    CASE WHEN s.bar_id IS NULL THEN 'inserted'
        WHEN (m.open_price, m.high_price, m.low_price, m.close_price, m.volume)
            IS DISTINCT FROM (s.open_price, s.high_price, s.low_price, s.close_price, s.volume) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM merged m LEFT JOIN stored s USING (ticker, bar_time)
"""

BAR_FINDINGS = f"""
WITH checked AS (
    SELECT *, CASE WHEN bar_time IS NULL THEN 'no_time'
        WHEN NOT {IS_IN_HISTORY} THEN 'out_of_range'
        WHEN (isfinite(close_price) AND close_price > 0) IS NOT TRUE THEN 'bad_close'
        WHEN (volume > 0) IS NOT TRUE THEN 'bad_volume' END AS invalid
    FROM (SELECT DISTINCT *, count(*) OVER (PARTITION BY bar_id) AS copies FROM daily_bars)
),
judged AS (
    SELECT *, CASE WHEN invalid IS NOT NULL THEN invalid
        WHEN bar_id < max(bar_id) FILTER (invalid IS NULL) OVER (PARTITION BY ticker, bar_time) THEN 'superseded'
        WHEN (isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)) IS NOT TRUE THEN 'incomplete'
        WHEN least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price
            THEN 'inconsistent'
        WHEN isodow(bar_time) > 5 THEN 'weekend' END AS reason
    FROM checked
)
SELECT bar_id, ticker, bar_time, reason, invalid IS NOT NULL OR reason = 'superseded' AS dropped, copies
FROM judged WHERE reason IS NOT NULL
"""

FEATURE_TABLE = f"WITH RECURSIVE {FEATURES_CTE} SELECT * FROM features"

REFRESHED_FEATURES = f"""
WITH RECURSIVE {FEATURES_CTE},
stored AS (
    SELECT ticker, bar_time, i FROM {clean_series_sql(f"(FROM daily_bars WHERE NOT {IS_LAST_FETCH})")}
    QUALIFY i BETWEEN 49 AND max(i) OVER (PARTITION BY ticker) - 5 AND {_HAS_PRICES}
),
touched AS (SELECT ticker, min(i) AS earliest FROM series WHERE {IS_LAST_FETCH} GROUP BY ticker)
SELECT ticker, bar_time, time_idx, close_price, sma50, historical_volatility_20, rsi14, macd_signal, target_close_t5,
    stored.i IS NULL AS is_new
FROM features JOIN touched USING (ticker) LEFT JOIN stored USING (ticker, bar_time)
WHERE time_idx >= earliest - 5
"""

MART = f"""
WITH RECURSIVE whole AS {clean_series_sql("daily_bars")},
seen AS (
    FROM whole QUALIFY count(*) OVER (PARTITION BY ticker) > 50 AND bar_time >= max(bar_time) OVER () - INTERVAL 730 DAY
),
series AS {clean_series_sql("seen")}, {INDICATORS_CTE}
SELECT {BAR_SELECT_LIST}, {CHART_SELECT_LIST}, strftime(bar_time, '%Y%m')::INT AS yyyymm
FROM indicators
WHERE i >= 49 AND {_HAS_PRICES} AND bar_time >= (SELECT max(bar_time) FROM whole) - INTERVAL 365 DAY
"""

NIGHTLY_REPORT = f"""
WITH series AS {clean_series_sql(f"(FROM {_HISTORY} WHERE {IS_MEMBER})")},
aged AS (SELECT *, max(bar_time) OVER () AS latest, count(*) OVER (PARTITION BY ticker) AS bars FROM series),
seen AS (
    SELECT *, count(*) FILTER (bar_time >= latest - INTERVAL 730 DAY) OVER (PARTITION BY ticker ORDER BY i) AS seen_bars
    FROM aged
)
SELECT ticker,
    CASE WHEN count(i) = 0 THEN 'no_data' WHEN count(i) <= 50 THEN 'short_history' ELSE 'built' END AS status,
    count(i) AS raw_rows,
    count(*) FILTER (i >= 49 AND i + 5 < bars AND {_HAS_PRICES}) AS feature_rows,
    count(*) FILTER (bars > 50 AND seen_bars >= 50 AND bar_time >= latest - INTERVAL 365 DAY AND {_HAS_PRICES})
        AS mart_rows,
    min(bar_time) AS first_time, max(bar_time) AS last_time
FROM (SELECT DISTINCT ticker FROM index_members WHERE group_name = 'BROAD') LEFT JOIN seen USING (ticker)
GROUP BY ticker
"""

INDICATOR_STATE = f"""
WITH RECURSIVE {DAILY_SERIES_CTE}, {INDICATORS_CTE}
SELECT ticker, i + 1 AS bars, bar_time, close_price, ema12, ema26, signal AS macd_signal,
    gain AS avg_gain, loss AS avg_loss
FROM indicators QUALIFY i = max(i) OVER (PARTITION BY ticker)
"""

# One row per request and published bar; a request with no bars yields one row with a null bar_time.
SENT_BARS_CTE = f"""{REQUESTS_CTE},
newest AS (
    SELECT ticker, bar_time, {FINITE_PRICES}, volume FROM minute_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY bar_id DESC) = 1
),
sent AS (
    SELECT request_id, r.ticker, n.* EXCLUDE (ticker)
    FROM requests r LEFT JOIN newest n
        ON n.ticker = r.ticker AND bar_time::DATE = received_at::DATE AND bar_time <= received_at
)"""

REFRESH_RESPONSES = f"""
WITH {SENT_BARS_CTE}
SELECT request_id, if(ticker IS NULL, 'rejected', 'published') AS status, ticker,
    if(ticker IS NULL, NULL, count(bar_time)) AS bar_count,
    max(bar_time) AS last_bar_time, sum(volume)::BIGINT AS total_volume,
    if(ticker IS NULL, NULL, concat('[', string_agg(json_object(
        'time', strftime(bar_time, '%Y-%m-%dT%H:%M:%S.%g'), 'open', open_price, 'high', high_price,
        'low', low_price, 'close', close_price, 'volume', volume, 'ticker', ticker
    ), ',' ORDER BY bar_time) FILTER (bar_time IS NOT NULL), ']')) AS payload
FROM sent GROUP BY request_id, ticker
"""
