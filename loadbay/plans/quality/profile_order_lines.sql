SELECT 'product_id' AS column_name, count(*) AS row_count,
    count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count,
    min(product_id)::VARCHAR AS min_value, max(product_id)::VARCHAR AS max_value,
    0::BIGINT AS invalid_count
FROM order_lines
UNION ALL
SELECT 'quantity', count(*), count(*) - count(quantity), count(DISTINCT quantity),
    min(quantity)::VARCHAR, max(quantity)::VARCHAR,
    count(*) FILTER (quantity <= 0)
FROM order_lines
UNION ALL
SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
    min(amount)::VARCHAR, max(amount)::VARCHAR,
    count(*) FILTER (amount < 0)
FROM order_lines
UNION ALL
SELECT 'discount', count(*), count(*) - count(discount), count(DISTINCT discount),
    min(discount)::VARCHAR, max(discount)::VARCHAR,
    count(*) FILTER (discount NOT BETWEEN 0 AND 1)
FROM order_lines
UNION ALL
SELECT 'tax', count(*), count(*) - count(tax), count(DISTINCT tax),
    min(tax)::VARCHAR, max(tax)::VARCHAR,
    count(*) FILTER (tax NOT BETWEEN 0 AND 1)
FROM order_lines
UNION ALL
SELECT 'return_flag', count(*), count(*) - count(return_flag), count(DISTINCT return_flag),
    min(return_flag)::VARCHAR, max(return_flag)::VARCHAR,
    count(*) FILTER (return_flag NOT IN ('N', 'A', 'R'))
FROM order_lines
UNION ALL
SELECT 'ship_date', count(*), count(*) - count(ship_date), count(DISTINCT ship_date),
    min(ship_date)::VARCHAR, max(ship_date)::VARCHAR,
    count(*) FILTER (ship_date < DATE '2000-01-01')
FROM order_lines
