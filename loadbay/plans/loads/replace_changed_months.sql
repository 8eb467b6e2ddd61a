WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), earlier_lines AS (
    SELECT * FROM order_lines WHERE arrived_at < TIMESTAMP '2024-06-01'
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
)
SELECT date_trunc('month', coalesce(e.ship_date, c.ship_date))::DATE AS ship_month,
    count(e.version_id) AS lines_before, count(c.version_id) AS lines_after,
    coalesce(sum(c.amount), 0) AS amount_after,
    bool_or(e.version_id IS NULL OR c.version_id IS NULL) AS replaced
FROM earlier_lines e FULL JOIN current_lines c ON e.version_id = c.version_id
GROUP BY 1
