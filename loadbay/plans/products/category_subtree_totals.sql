WITH RECURSIVE current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), subtrees AS (
    SELECT category_id AS top_id, category_id FROM product_categories
    UNION
    SELECT s.top_id, c.category_id
    FROM subtrees s JOIN product_categories c ON c.parent_id = s.category_id
), own AS (
    SELECT category_id, sum(amount) AS amount, count(*) AS n
    FROM current_lines JOIN product_master USING (product_id)
    GROUP BY 1
)
SELECT top_id AS category_id, count(*) AS subtree_size,
    coalesce(sum(amount) FILTER (s.category_id = top_id), 0) AS own_amount,
    coalesce(sum(amount), 0) AS subtree_amount, coalesce(sum(n), 0)::BIGINT AS subtree_lines
FROM subtrees s LEFT JOIN own o ON o.category_id = s.category_id
GROUP BY top_id
