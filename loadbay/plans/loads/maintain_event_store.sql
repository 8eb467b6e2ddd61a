WITH events AS (
    -- An event can be erased up to the run that totals it.
    SELECT DISTINCT *, received_at::DATE AS received_date, CASE
        WHEN received_date < DATE '2024-03-15' - 90 THEN TIMESTAMP '2024-03-15'
        WHEN received_date < DATE '2024-05-15' - 90 THEN TIMESTAMP '2024-05-15'
        ELSE TIMESTAMP 'infinity' END AS requests_until
    FROM event_feed
), fates AS (
    SELECT *, CASE
        WHEN EXISTS (
            FROM erasure_requests AS request
            WHERE request.customer_id = events.customer_id AND requested_at >= received_at
                AND requested_at < requests_until
        ) THEN 'erased'
        WHEN received_date < DATE '2024-07-01' - 90 THEN 'expired'
        ELSE 'stored' END AS fate
    FROM events
)
SELECT received_date, count(*) FILTER (fate = 'erased') AS rows_erased,
    count(*) FILTER (fate = 'expired') AS rows_expired,
    count(*) FILTER (fate = 'stored') AS rows_stored,
    coalesce(sum(amount) FILTER (fate <> 'erased'), 0) AS amount,
    count(DISTINCT customer_id) FILTER (fate = 'stored') AS customers_stored
FROM fates
GROUP BY 1
