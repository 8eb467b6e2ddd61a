WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
)
SELECT date_trunc('month', ship_date)::DATE AS ship_month, return_flag, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS quantity, sum(amount) AS amount,
    min(amount) AS min_amount, max(amount) AS max_amount,
    sum(amount)::DOUBLE / count(amount) AS mean_amount
FROM current_lines
GROUP BY 1, 2
