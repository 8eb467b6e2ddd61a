WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), earlier_lines AS (
    SELECT * FROM order_lines WHERE arrived_at < TIMESTAMP '2024-05-03'
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), counted AS (
    SELECT *, true AS refreshed FROM current_lines
    WHERE ship_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
    UNION ALL
    SELECT *, false FROM earlier_lines
    WHERE ship_date NOT BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
)
SELECT ship_date, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(coalesce(amount, 0) * (1 - coalesce(discount, 0)))::DECIMAL(38, 4) AS revenue, refreshed
FROM counted
GROUP BY ship_date, refreshed
