SELECT message_id, order_id, received_at, payload
FROM payment_messages
QUALIFY payload IS NULL OR coalesce(received_at > INTERVAL 24 HOUR + lag(received_at) OVER (
    PARTITION BY payload ORDER BY received_at, message_id), true)
