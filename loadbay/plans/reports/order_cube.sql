WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
)
SELECT grouping(status, priority, currency)::INT AS level, status, priority, currency,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(total), 0) AS total
FROM live_orders
GROUP BY CUBE (status, priority, currency)
HAVING count(*) > 0
