WITH on_time_events AS (
    SELECT DISTINCT * FROM event_feed
    WHERE event_ts BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
)
SELECT date_trunc('hour', event_ts) AS window_start,
    date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
    event_type, count(*) AS event_count, coalesce(sum(amount), 0) AS amount
FROM on_time_events
GROUP BY 1, 2, 3
