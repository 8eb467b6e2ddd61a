SELECT order_id, line_no, version_id, product_id, quantity, amount, discount, tax, return_flag,
    ship_date, updated_at,
    count(DISTINCT version_id) OVER (PARTITION BY order_id, line_no) AS version_count,
    count(*) OVER (PARTITION BY order_id, line_no) AS row_count
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
