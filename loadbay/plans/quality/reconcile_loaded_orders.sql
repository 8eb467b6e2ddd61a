WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), copied_orders AS (
    SELECT * FROM order_changes WHERE arrived_at < TIMESTAMP '2024-06-15'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
)
SELECT order_date, status,
    count(*) FILTER (is_source) AS source_count, count(*) FILTER (NOT is_source) AS target_count,
    coalesce(sum(total) FILTER (is_source), 0) AS source_total,
    coalesce(sum(total) FILTER (NOT is_source), 0) AS target_total,
    CASE WHEN target_count = 0 THEN 'source_only'
        WHEN source_count = 0 THEN 'target_only'
        WHEN source_count <> target_count OR source_total <> target_total THEN 'differs'
        ELSE 'equal' END AS verdict
FROM (SELECT *, true AS is_source FROM live_orders UNION ALL SELECT *, false FROM copied_orders)
GROUP BY 1, 2
