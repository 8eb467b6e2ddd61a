WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), buyers AS (
    SELECT customer_id, count(*) AS order_count, coalesce(sum(total), 0) AS spend,
        max(order_date) AS last_order_date
    FROM live_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
    GROUP BY 1
), scored AS (
    SELECT *,
        1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency,
        1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency,
        1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spending
    FROM buyers
), visitors AS (
    SELECT customer_id, count(DISTINCT event_id) AS event_count, max(received_at) AS last_event_at
    FROM event_feed
    WHERE customer_id IS NOT NULL
    GROUP BY 1
), segments AS (
    SELECT customer_id, last(segment ORDER BY snapshot_date, row_id) AS segment
    FROM customer_snapshots
    GROUP BY 1
)
SELECT customer_id, segment, coalesce(order_count, 0) AS order_count, coalesce(spend, 0) AS spend,
    last_order_date, coalesce(event_count, 0) AS event_count, last_event_at,
    recency::INT AS recency_score, frequency::INT AS frequency_score, spending::INT AS spend_score
FROM segments
FULL JOIN scored USING (customer_id)
FULL JOIN visitors USING (customer_id)
