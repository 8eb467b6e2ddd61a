WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), nested AS (
    SELECT order_id,
        list(struct_pack(line_no, product_id, quantity, amount) ORDER BY line_no) AS items
    FROM current_lines
    GROUP BY 1
)
SELECT order_id, customer_id, order_date, status, total,
    coalesce(len(items), 0)::INT AS line_count, coalesce(items, []) AS lines
FROM live_orders LEFT JOIN nested USING (order_id)
