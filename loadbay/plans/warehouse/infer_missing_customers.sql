WITH latest_customers AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY snapshot_date DESC, row_id DESC) = 1
), first_facts AS (
    SELECT customer_id, min(arrived_at) AS first_fact_at
    FROM (SELECT customer_id, arrived_at FROM order_changes
        UNION ALL SELECT customer_id, received_at FROM event_feed)
    WHERE customer_id IS NOT NULL
    GROUP BY 1
)
SELECT customer_id, name, segment, false AS is_inferred, first_fact_at
FROM latest_customers LEFT JOIN first_facts USING (customer_id)
UNION ALL
SELECT customer_id, 'UNKNOWN', 'UNKNOWN', true, first_fact_at
FROM first_facts ANTI JOIN latest_customers USING (customer_id)
