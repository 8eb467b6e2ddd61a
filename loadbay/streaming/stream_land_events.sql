SELECT *, CASE
    WHEN event_ts IS NULL OR event_ts > received_at + INTERVAL 5 MINUTE THEN 'bad_clock'
    WHEN event_ts < received_at - INTERVAL 2 HOUR THEN 'late'
    ELSE 'on_time' END AS route,
    received_at::DATE AS received_date
FROM event_feed
