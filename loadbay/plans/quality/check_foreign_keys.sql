SELECT 'order_lines.order_id' AS relation, count(*) AS row_count,
    count(*) - count(k) AS null_count, count(k) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT k) FILTER (NOT known) AS orphan_keys
FROM (SELECT order_id AS k, order_id IN (SELECT order_id FROM order_changes) AS known
    FROM order_lines)
UNION ALL
SELECT 'payment_messages.order_id' AS relation, count(*) AS row_count,
    count(*) - count(k) AS null_count, count(k) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT k) FILTER (NOT known) AS orphan_keys
FROM (SELECT order_id AS k, order_id IN (SELECT order_id FROM order_changes) AS known
    FROM payment_messages)
UNION ALL
SELECT 'order_lines.product_id' AS relation, count(*) AS row_count,
    count(*) - count(k) AS null_count, count(k) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT k) FILTER (NOT known) AS orphan_keys
FROM (SELECT product_id AS k, product_id IN (SELECT product_id FROM product_master) AS known
    FROM order_lines)
UNION ALL
SELECT 'event_feed.product_id' AS relation, count(*) AS row_count,
    count(*) - count(k) AS null_count, count(k) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT k) FILTER (NOT known) AS orphan_keys
FROM (SELECT product_id AS k, product_id IN (SELECT product_id FROM product_master) AS known
    FROM event_feed)
UNION ALL
SELECT 'order_changes.customer_id' AS relation, count(*) AS row_count,
    count(*) - count(k) AS null_count, count(k) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT k) FILTER (NOT known) AS orphan_keys
FROM (SELECT customer_id AS k, customer_id IN (SELECT customer_id FROM customer_snapshots) AS known
    FROM order_changes)
UNION ALL
SELECT 'event_feed.customer_id' AS relation, count(*) AS row_count,
    count(*) - count(k) AS null_count, count(k) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT k) FILTER (NOT known) AS orphan_keys
FROM (SELECT customer_id AS k, customer_id IN (SELECT customer_id FROM customer_snapshots) AS known
    FROM event_feed)
UNION ALL
SELECT 'product_master.category_id' AS relation, count(*) AS row_count,
    count(*) - count(k) AS null_count, count(k) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT k) FILTER (NOT known) AS orphan_keys
FROM (SELECT category_id AS k, category_id IN (SELECT category_id FROM product_categories) AS known
    FROM product_master)
