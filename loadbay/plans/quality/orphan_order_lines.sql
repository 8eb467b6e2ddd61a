WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
)
SELECT order_id, line_no, version_id, product_id, amount,
    CASE WHEN order_id IN (SELECT order_id FROM order_changes)
        THEN 'deleted' ELSE 'unknown' END AS reason
FROM current_lines ANTI JOIN live_orders USING (order_id)
