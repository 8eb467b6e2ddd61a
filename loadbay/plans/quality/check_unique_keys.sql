WITH keys (business_key, is_whole, copies, variants) AS (
    SELECT 'event_feed(event_id)', event_id IS NOT NULL, count(*), count(DISTINCT event_feed)
    FROM event_feed GROUP BY event_id
    UNION ALL
    SELECT 'order_changes(change_id)', change_id IS NOT NULL, count(*),
        count(DISTINCT order_changes)
    FROM order_changes GROUP BY change_id
    UNION ALL
    SELECT 'order_lines(version_id)', version_id IS NOT NULL, count(*),
        count(DISTINCT order_lines)
    FROM order_lines GROUP BY version_id
    UNION ALL
    SELECT 'payment_messages(queue_name, queue_offset)',
        queue_name IS NOT NULL AND queue_offset IS NOT NULL, count(*),
        count(DISTINCT (order_id, payload))
    FROM payment_messages GROUP BY queue_name, queue_offset
    UNION ALL
    SELECT 'customer_snapshots(snapshot_date, customer_id)',
        snapshot_date IS NOT NULL AND customer_id IS NOT NULL, count(*),
        count(DISTINCT (name, email, phone, postcode, country_code, segment, balance_text,
            signup_text, opt_in_text))
    FROM customer_snapshots GROUP BY snapshot_date, customer_id
    UNION ALL
    SELECT 'product_master(sku)', sku IS NOT NULL, count(*),
        count(DISTINCT (name, brand, category_id, list_price, replaced_by, package, description))
    FROM (SELECT * REPLACE (nullif(upper(trim(sku, ' ')), '') AS sku) FROM product_master)
    GROUP BY sku
    UNION ALL
    SELECT 'fx_rates(currency, rate_date)', currency IS NOT NULL AND rate_date IS NOT NULL,
        count(*), count(DISTINCT [rate])
    FROM fx_rates GROUP BY currency, rate_date
), declared (business_key) AS (
    VALUES ('event_feed(event_id)'), ('order_changes(change_id)'), ('order_lines(version_id)'),
        ('payment_messages(queue_name, queue_offset)'),
        ('customer_snapshots(snapshot_date, customer_id)'), ('product_master(sku)'),
        ('fx_rates(currency, rate_date)')
)
SELECT business_key, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (NOT is_whole), 0)::BIGINT AS null_count,
    count(*) FILTER (is_whole) AS key_count,
    count(*) FILTER (is_whole AND copies > 1) AS repeated_keys,
    count(*) FILTER (is_whole AND variants > 1) AS conflicting_keys
FROM declared LEFT JOIN keys USING (business_key)
GROUP BY 1
