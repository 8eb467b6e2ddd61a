WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
)
SELECT order_id, line_no, coalesce(strftime(order_date, '%Y%m%d')::INT, -1) AS date_key,
    CASE WHEN customer_id IN (SELECT customer_id FROM customer_snapshots)
        THEN customer_id ELSE -1 END AS customer_key,
    CASE WHEN product_id IN (SELECT product_id FROM product_master)
        THEN product_id ELSE -1 END AS product_key,
    status, quantity,
    round(amount * (1 - coalesce(discount, 0)), 2)::DECIMAL(18, 2) AS net_amount,
    round(net_amount::DECIMAL(24, 2) * coalesce(tax, 0), 2)::DECIMAL(18, 2) AS tax_amount
FROM current_lines JOIN live_orders USING (order_id)
