WITH RECURSIVE placed AS (
    SELECT category_id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS state,
        CASE WHEN parent_id IS NULL THEN category_id END AS root_id,
        CASE WHEN parent_id IS NULL THEN 0 END AS depth,
        CASE WHEN parent_id IS NULL THEN name END AS path
    FROM product_categories
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT category_id FROM product_categories)
    UNION ALL
    SELECT c.category_id, p.state, p.root_id, p.depth + 1, p.path || ' > ' || c.name
    FROM product_categories c JOIN placed p ON c.parent_id = p.category_id
)
SELECT c.category_id, coalesce(p.state, 'cyclic') AS state, root_id, depth, path,
    NOT EXISTS (SELECT 1 FROM product_categories k WHERE k.parent_id = c.category_id) AS is_leaf
FROM product_categories c LEFT JOIN placed p ON p.category_id = c.category_id
