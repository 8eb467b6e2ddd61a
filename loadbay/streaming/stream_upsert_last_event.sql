SELECT customer_id, event_id, event_ts, event_type, product_id, amount,
    min(event_ts) OVER (PARTITION BY customer_id) AS first_event_ts
FROM event_feed
WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, event_id DESC) = 1
