"""DuckDB reference queries that compute each stream's final output in batch from the landed input tables."""

from candlemill.operators.sql import (
    DAILY_SERIES_CTE,
    INDICATORS_CTE,
    MESSAGES_CTE,
    RECORDS_CTE,
    REQUESTS_CTE,
    TICKS_CTE,
    limit_side_sql,
)
from candlemill.plans.sql import SENT_BARS_CTE

RUNNING_TOTALS = f"""
WITH {RECORDS_CTE}
SELECT ticker, count(*) AS record_count, avg(any_price) AS avg_price, sum(volume) AS total_volume
FROM records WHERE ticker IS NOT NULL GROUP BY ticker
"""

REFRESHED_TOTALS = f"""
WITH {SENT_BARS_CTE}
SELECT ticker, count(*) AS record_count, avg(close_price) AS avg_price, sum(volume::DOUBLE) AS total_volume
FROM sent WHERE bar_time IS NOT NULL GROUP BY ticker
"""

CHANGE_LOG = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT ticker, interval_start, count(*) OVER (PARTITION BY ticker, interval_start) AS new_records,
    avg(any_price) OVER w AS avg_price, sum(volume) OVER w AS total_volume
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, published_at) AS interval_start FROM records WHERE ticker IS NOT NULL)
WINDOW w AS (PARTITION BY ticker ORDER BY interval_start)
"""

ARCHIVE_SUMMARY = f"""
WITH {MESSAGES_CTE}
SELECT published_at::DATE AS publish_date,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN json_type(document) = 'ARRAY' THEN 'bars'
        WHEN json_type(document) = 'OBJECT' THEN 'quote' ELSE 'broken' END AS kind,
    count(*) AS messages, sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM messages GROUP BY ALL
"""

LIVE_BARS = f"""
WITH {RECORDS_CTE}
SELECT ticker, event_time AS bar_time, "open" AS open_price, high AS high_price, low AS low_price,
    "close" AS close_price, volume::BIGINT AS volume, msg_offset, count(*) OVER bar AS times_sent
FROM records
WHERE ticker IS NOT NULL AND "time" IS NOT NULL AND event_time IS NOT NULL
    AND "close" > 0 AND volume > 0 AND volume = floor(volume)
WINDOW bar AS (PARTITION BY ticker, event_time)
QUALIFY row_number() OVER (bar ORDER BY msg_offset DESC, position DESC) = 1
"""

CANDLES = f"""
WITH {TICKS_CTE}
SELECT ticker, date_trunc('minute', tick_time) AS bar_time, first(price ORDER BY tick_time, tick_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price, last(price ORDER BY tick_time, tick_id) AS close_price,
    sum(volume) AS volume, count(*) AS ticks, sum(price * volume) / sum(volume) AS vwap
FROM ticks WHERE received_at <= tick_time + INTERVAL 10 MINUTE GROUP BY ALL
"""

SLIDING_WINDOWS = f"""
WITH {TICKS_CTE}
SELECT ticker, time_bucket(INTERVAL 5 MINUTE, tick_time) - to_minutes(earlier) AS span_start, count(*) AS ticks,
    avg(price) AS avg_price, sum(volume) AS total_volume, max(price) AS high_price, min(price) AS low_price
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM ticks) GROUP BY ALL
"""

QUOTE_BOARD = f"""
WITH {TICKS_CTE}
SELECT ticker, tick_id, tick_time, price AS last_price, first(price) OVER w AS day_open, max(price) OVER w AS day_high,
    min(price) OVER w AS day_low, sum(volume) OVER w AS day_volume, count(*) OVER w AS day_ticks
FROM ticks WINDOW w AS (PARTITION BY ticker, tick_time::DATE ORDER BY tick_time, tick_id)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY tick_time DESC, tick_id DESC) = 1
"""

TRADING_SESSIONS = f"""
WITH {TICKS_CTE},
gaps AS (
    SELECT *,
        tick_time > lag(tick_time) OVER (PARTITION BY ticker ORDER BY tick_time) + INTERVAL 5 MINUTE AS follows_gap
    FROM ticks
)
SELECT ticker, min(tick_time) AS start_time, max(tick_time) AS end_time, count(*) AS ticks,
    sum(volume) AS total_volume, avg(price) AS avg_price
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY ticker ORDER BY tick_time) AS spell FROM gaps)
GROUP BY ticker, spell
"""

LIMIT_ALERTS = f"""
WITH {TICKS_CTE}, {DAILY_SERIES_CTE}
SELECT t.ticker, tick_time::DATE AS trade_date, {limit_side_sql("price", "close_price")} AS side, close_price AS ref_price,
    min(tick_time) AS first_time, first(price ORDER BY tick_time, tick_id) AS first_price,
    count(*) AS ticks, sum(t.volume) AS volume
FROM ticks t ASOF JOIN series s ON t.ticker = s.ticker AND t.tick_time::DATE::TIMESTAMP > s.bar_time
WHERE side <> 0 GROUP BY ALL
"""

LIVE_INDICATORS = f"""
WITH RECURSIVE {TICKS_CTE},
series AS (
    SELECT *, price AS close_price, row_number() OVER w - 1 AS i, lag(price) OVER w AS previous
    FROM (
        SELECT *, count(*) OVER (PARTITION BY ticker) AS arrived FROM ticks
        QUALIFY tick_time = max(tick_time) OVER (PARTITION BY ticker ORDER BY tick_id)
    )
    WINDOW w AS (PARTITION BY ticker ORDER BY tick_id)
), {INDICATORS_CTE}
SELECT ticker, tick_time, price, rsi14, macd, macd_signal, i + 1 AS used_ticks, arrived - i - 1 AS skipped_ticks
FROM indicators QUALIFY i = max(i) OVER (PARTITION BY ticker)
"""

REQUEST_OUTCOMES = f"""
WITH {TICKS_CTE}, {REQUESTS_CTE}
SELECT request_id, r.ticker, if(tick_id IS NULL, 'timed_out', 'answered') AS status, tick_id, price,
    (epoch_us(t.received_at) - epoch_us(r.received_at)) / 1e6 AS wait_seconds
FROM requests r LEFT JOIN ticks t
    ON t.ticker = r.ticker AND t.received_at > r.received_at AND t.received_at <= r.received_at + INTERVAL 5 MINUTE
WHERE r.ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY t.received_at, tick_id) = 1
"""
