WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
)
SELECT order_id, customer_id, order_date, row_number() OVER placed AS order_no,
    sum(coalesce(total, 0)) OVER placed AS running_total,
    lag(total) OVER placed AS previous_total,
    (order_date - lag(order_date) OVER placed)::INT AS days_since_previous,
    lead(order_date) OVER placed AS next_order_date
FROM live_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW placed AS (PARTITION BY customer_id ORDER BY order_date, order_id)
