WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), latest_customers AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY snapshot_date DESC, row_id DESC) = 1
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
    coalesce(n.sales_region, 'UNKNOWN') AS sales_region, coalesce(c.segment, 'UNKNOWN') AS segment,
    count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    sum(amount * (1 - coalesce(discount, 0)))::DECIMAL(38, 4) AS revenue
FROM current_lines
JOIN live_orders USING (order_id)
LEFT JOIN latest_customers c USING (customer_id)
LEFT JOIN countries n ON n.country_code = upper(trim(c.country_code, ' '))
WHERE amount >= 0 AND coalesce(discount, 0) BETWEEN 0 AND 1 AND status IS DISTINCT FROM 'CANCELLED'
GROUP BY 1, 2, 3
