WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS record_count,
    coalesce(sum(total), 0) AS total
FROM live_orders
GROUP BY 1
