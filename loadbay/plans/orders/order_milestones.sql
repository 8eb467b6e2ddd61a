WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), reached AS (
    SELECT order_id,
        min(changed_at) FILTER (status = 'NEW') AS placed_at,
        min(changed_at) FILTER (status = 'PAID') AS paid_at,
        min(changed_at) FILTER (status = 'SHIPPED') AS shipped_at,
        min(changed_at) FILTER (status = 'DELIVERED') AS delivered_at,
        min(changed_at) FILTER (status = 'CANCELLED') AS cancelled_at
    FROM order_changes
    WHERE op <> 'D'
    GROUP BY 1
)
SELECT order_id, status, placed_at, paid_at, shipped_at, delivered_at, cancelled_at,
    (delivered_at::DATE - placed_at::DATE)::INT AS days_to_deliver
FROM live_orders JOIN reached USING (order_id)
