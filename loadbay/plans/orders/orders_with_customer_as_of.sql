WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
)
SELECT order_id, o.customer_id, order_date, snapshot_date, segment, country_code
FROM live_orders o
LEFT JOIN customer_snapshots c ON c.customer_id = o.customer_id AND snapshot_date <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY snapshot_date DESC, row_id DESC) = 1
