SELECT DISTINCT event_id, event_ts, customer_id, e.product_id, amount,
    p.product_id IS NOT NULL AS product_known, brand, list_price, c.name AS category_name
FROM event_feed e
LEFT JOIN product_master p ON p.product_id = e.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
WHERE event_type = 'purchase'
