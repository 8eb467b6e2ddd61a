WITH statuses AS (
    SELECT DISTINCT order_id, change_id,
        CASE WHEN op = 'D' THEN '(absent)' ELSE status END AS to_status
    FROM order_changes
), steps AS (
    SELECT *, lag(to_status, 1, '(absent)') OVER (
        PARTITION BY order_id ORDER BY change_id) AS from_status
    FROM statuses
)
SELECT from_status, to_status, count(*) AS change_count, min(change_id) AS first_change_id,
    coalesce(CASE from_status
        WHEN '(absent)' THEN to_status IN ('(absent)', 'NEW')
        WHEN 'NEW' THEN to_status IN ('(absent)', 'NEW', 'PAID', 'CANCELLED')
        WHEN 'PAID' THEN to_status IN ('(absent)', 'PAID', 'SHIPPED', 'CANCELLED')
        WHEN 'SHIPPED' THEN to_status IN ('(absent)', 'SHIPPED', 'DELIVERED')
        WHEN 'DELIVERED' THEN to_status IN ('(absent)', 'DELIVERED')
        WHEN 'CANCELLED' THEN to_status IN ('(absent)', 'CANCELLED')
    END, false) AS is_allowed
FROM steps
GROUP BY 1, 2
