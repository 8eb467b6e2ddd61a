SELECT min(message_id) AS first_message_id, md5(payload) AS payload_md5, count(*) AS copies,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM payment_messages
WHERE payload IS NOT NULL
GROUP BY payload
HAVING count(*) > 1
