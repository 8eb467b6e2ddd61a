WITH runs (run_no, sees_until) AS (
    VALUES (1, TIMESTAMP '2024-02-15'), (2, TIMESTAMP '2024-04-15'), (3, TIMESTAMP 'infinity')
), seen_orders AS (
    SELECT run_no, order_id, op, customer_id, EXISTS (
        FROM customer_snapshots AS known
        WHERE known.customer_id = order_changes.customer_id AND snapshot_date < sees_until
    ) AS is_known
    FROM runs JOIN order_changes ON arrived_at < sees_until
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY change_id DESC) = 1
), tests AS (
    SELECT *, CASE
        WHEN op IS NULL THEN 'no_order'
        WHEN op = 'D' THEN 'deleted'
        WHEN customer_id IS NOT NULL AND NOT is_known THEN 'no_customer' END AS reason
    FROM runs
    JOIN order_lines ON arrived_at < sees_until
    LEFT JOIN seen_orders USING (run_no, order_id)
)
SELECT version_id, order_id, line_no, amount, min(run_no) AS first_run,
    first(reason ORDER BY run_no) AS first_reason,
    min(run_no) FILTER (reason IS NULL) AS loaded_run,
    first(customer_id ORDER BY run_no) FILTER (reason IS NULL) AS customer_id,
    CASE WHEN loaded_run IS NULL THEN last(reason ORDER BY run_no) END AS held_reason
FROM tests
GROUP BY 1, 2, 3, 4
