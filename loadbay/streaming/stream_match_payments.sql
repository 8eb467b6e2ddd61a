SELECT change_id, message_id, i.order_id, arrived_at, total, received_at
FROM (SELECT DISTINCT * FROM order_changes WHERE op = 'I') i
LEFT JOIN payment_messages m ON m.order_id = i.order_id
    AND received_at BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 24 HOUR
