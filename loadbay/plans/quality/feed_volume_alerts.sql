WITH counts AS (
    SELECT 'event_feed' AS feed, received_at::DATE AS arrival_date, count(*) AS n
    FROM event_feed GROUP BY 2
    UNION ALL SELECT 'order_changes', arrived_at::DATE, count(*) FROM order_changes GROUP BY 2
    UNION ALL SELECT 'order_lines', arrived_at::DATE, count(*) FROM order_lines GROUP BY 2
    UNION ALL
    SELECT 'payment_messages', received_at::DATE, count(*) FROM payment_messages GROUP BY 2
), days AS (
    SELECT feed, unnest(generate_series(
        min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM counts GROUP BY 1
), weeks AS (
    SELECT feed, arrival_date, coalesce(n, 0) AS row_count,
        CASE WHEN count(*) OVER prior = 7 THEN sum(coalesce(n, 0)) OVER prior END::BIGINT
            AS prior_week_rows
    FROM days LEFT JOIN counts USING (feed, arrival_date)
    WINDOW prior AS (
        PARTITION BY feed ORDER BY arrival_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN prior_week_rows IS NULL THEN 'no_baseline'
    WHEN row_count * 14 < prior_week_rows THEN 'low'
    WHEN row_count * 7 > prior_week_rows * 2 THEN 'high'
    ELSE 'normal' END AS verdict
FROM weeks
