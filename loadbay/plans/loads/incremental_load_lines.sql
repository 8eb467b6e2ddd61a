SELECT *, max(arrived_at) OVER (PARTITION BY run_no) AS run_mark
FROM (
    SELECT DISTINCT version_id, order_id, line_no, product_id, quantity, amount, arrived_at, CASE
        WHEN arrived_at < TIMESTAMP '2024-03-01' THEN 1
        WHEN arrived_at < TIMESTAMP '2024-05-01' THEN 2
        ELSE 3 END AS run_no
    FROM order_lines
)
