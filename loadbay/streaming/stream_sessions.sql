WITH on_time_events AS (
    SELECT DISTINCT * FROM event_feed
    WHERE event_ts BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
), marked AS (
    SELECT *, event_ts > INTERVAL 30 MINUTE + lag(event_ts) OVER (
        PARTITION BY customer_id ORDER BY event_ts, event_id) AS opens
    FROM on_time_events
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY customer_id ORDER BY event_ts, event_id) AS session_no
    FROM marked
)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count, coalesce(sum(amount), 0) AS amount
FROM numbered
GROUP BY customer_id, session_no
