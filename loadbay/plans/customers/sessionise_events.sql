WITH marked AS (
    SELECT *, coalesce(event_ts > INTERVAL 30 MINUTE + lag(event_ts) OVER (
        PARTITION BY customer_id ORDER BY event_ts, event_id), true) AS opens
    FROM (SELECT DISTINCT event_id, customer_id, event_ts FROM event_feed)
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT event_id, customer_id, event_ts, count(*) FILTER (opens) OVER (
        PARTITION BY customer_id ORDER BY event_ts, event_id) AS session_no
    FROM marked
)
SELECT *, min(event_ts) OVER visit AS session_start, row_number() OVER visit AS event_no
FROM numbered
WINDOW visit AS (PARTITION BY customer_id, session_no ORDER BY event_ts, event_id)
