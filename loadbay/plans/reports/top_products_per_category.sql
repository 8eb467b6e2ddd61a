WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), sold AS (
    SELECT category_id, product_id, sum(quantity)::BIGINT AS units, count(*) AS line_count
    FROM current_lines JOIN product_master USING (product_id)
    WHERE quantity IS NOT NULL
    GROUP BY 1, 2
)
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id)::INT AS place,
    product_id, units, line_count
FROM sold
QUALIFY place <= 3
