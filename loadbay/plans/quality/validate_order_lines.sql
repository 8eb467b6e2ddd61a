WITH judged AS (
    SELECT DISTINCT version_id, order_id, line_no, nullif(concat_ws(',',
        CASE WHEN product_id IS NULL THEN 'product' END,
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
        CASE WHEN amount IS NULL OR amount < 0 THEN 'amount' END,
        CASE WHEN discount NOT BETWEEN 0 AND 1 THEN 'discount' END,
        CASE WHEN tax NOT BETWEEN 0 AND 1 THEN 'tax' END,
        CASE WHEN return_flag IS NULL OR return_flag NOT IN ('N', 'A', 'R') THEN 'flag' END,
        CASE WHEN ship_date < DATE '2000-01-01' THEN 'ship_date' END), '') AS reasons
    FROM order_lines
)
SELECT version_id, order_id, line_no, reasons IS NULL AS is_valid, reasons FROM judged
