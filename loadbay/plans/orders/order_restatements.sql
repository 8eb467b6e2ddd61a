WITH closings AS (
    SELECT DISTINCT date_trunc('month', arrived_at)::DATE AS closing_month FROM order_changes
), known AS (
    SELECT closing_month, date_trunc('month', order_date)::DATE AS order_month, total
    FROM closings JOIN order_changes ON date_trunc('month', arrived_at) <= closing_month
    QUALIFY row_number() OVER (PARTITION BY closing_month, order_id ORDER BY change_id DESC) = 1
        AND op <> 'D' AND status IS DISTINCT FROM 'CANCELLED'
), cells AS (
    SELECT order_month, unnest((SELECT list(closing_month) FROM closings)) AS closing_month
    FROM (SELECT DISTINCT order_month FROM known)
), reported AS (
    SELECT c.order_month, c.closing_month, count(k.closing_month) AS order_count,
        coalesce(sum(k.total), 0) AS total
    FROM cells c
    LEFT JOIN known k
        ON k.closing_month = c.closing_month AND k.order_month IS NOT DISTINCT FROM c.order_month
    GROUP BY 1, 2
)
SELECT *, order_count - lag(order_count, 1, 0) OVER in_time AS count_change,
    total - lag(total, 1, 0) OVER in_time AS total_change
FROM reported
WINDOW in_time AS (PARTITION BY order_month ORDER BY closing_month)
QUALIFY count_change <> 0 OR total_change <> 0
