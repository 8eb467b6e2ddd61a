SELECT received_at::DATE AS received_date, event_type, count(*) AS event_count,
    coalesce(sum(amount), 0) AS amount,
    received_at::DATE < DATE '2024-04-01' AS is_expired
FROM (SELECT DISTINCT * FROM event_feed)
GROUP BY 1, 2
