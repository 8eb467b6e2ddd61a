WITH marked AS (
    SELECT DISTINCT event_id, received_at, customer_id, EXISTS (
        SELECT 1 FROM erasure_requests r
        WHERE r.customer_id = e.customer_id AND r.requested_at >= e.received_at) AS erased
    FROM event_feed e
)
SELECT received_at::DATE AS received_date, count(*) AS rows_before,
    count(*) FILTER (erased) AS rows_erased, count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT customer_id) FILTER (NOT erased) AS customers_after
FROM marked
GROUP BY 1
