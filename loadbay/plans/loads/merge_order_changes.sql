WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
)
SELECT order_id, change_id, changed_at, customer_id, order_date, status, priority, total, freight,
    currency
FROM live_orders
