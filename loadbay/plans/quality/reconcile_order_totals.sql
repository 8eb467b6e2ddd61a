WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), sums AS (
    SELECT order_id, count(*) AS n,
        sum(round(coalesce(amount, 0) * (1 - coalesce(discount, 0)), 2))::DECIMAL(28, 2)
            AS lines_total
    FROM current_lines
    GROUP BY 1
)
SELECT order_id, total AS order_total, coalesce(n, 0) AS line_count, lines_total,
    (total - lines_total)::DECIMAL(28, 2) AS difference,
    CASE WHEN change_id IS NULL THEN 'no_order'
        WHEN n IS NULL THEN 'no_lines'
        WHEN total IS NULL THEN 'no_total'
        WHEN total <> lines_total THEN 'differs'
        ELSE 'equal' END AS verdict
FROM live_orders FULL JOIN sums USING (order_id)
