WITH RECURSIVE ends AS (
    SELECT product_id, CASE WHEN replaced_by IS NULL THEN product_id END AS final_product_id,
        CASE WHEN replaced_by IS NULL THEN 0 END AS hops
    FROM product_master
    WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT product_id FROM product_master)
    UNION ALL
    SELECT p.product_id, e.final_product_id, e.hops + 1
    FROM product_master p JOIN ends e ON p.replaced_by = e.product_id
)
SELECT p.product_id, CASE
    WHEN e.product_id IS NULL THEN 'cyclic'
    WHEN hops IS NULL THEN 'dangling'
    WHEN hops = 0 THEN 'current'
    ELSE 'replaced' END AS state,
    final_product_id, hops
FROM product_master p LEFT JOIN ends e ON e.product_id = p.product_id
