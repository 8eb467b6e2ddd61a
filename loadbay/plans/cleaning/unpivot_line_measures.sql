WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
)
SELECT order_id, line_no, unnest(['quantity', 'amount', 'discount', 'tax']) AS measure,
    unnest([quantity, amount, discount, tax])::DECIMAL(12, 2) AS measure_value
FROM current_lines
