WITH fields AS (
    SELECT change_id, order_id, changed_at, op,
        unnest(['status', 'priority', 'total', 'freight', 'currency']) AS field_name,
        unnest([status, priority, total::VARCHAR, freight::VARCHAR, currency]) AS own_value
    FROM (SELECT DISTINCT * FROM order_changes)
), images AS (
    SELECT *, CASE WHEN op <> 'D' THEN own_value END AS new_value FROM fields
)
SELECT change_id, field_name, order_id, changed_at,
    lag(new_value) OVER (PARTITION BY order_id, field_name ORDER BY change_id) AS old_value,
    new_value
FROM images
QUALIFY old_value IS DISTINCT FROM new_value
