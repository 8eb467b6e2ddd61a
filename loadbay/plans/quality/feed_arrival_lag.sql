WITH timed AS (
    SELECT 'event_feed' AS feed, event_id, event_ts AS sent, received_at AS arrived FROM event_feed
    UNION SELECT 'order_changes', change_id, changed_at, arrived_at FROM order_changes
    UNION SELECT 'order_lines', version_id, updated_at, arrived_at FROM order_lines
), months AS (
    SELECT feed, date_trunc('month', arrived)::DATE AS arrival_month, count(*) AS row_count,
        list_sort(list(epoch_us(arrived) - epoch_us(sent))) AS lags,
        count(*) FILTER (arrived > sent + INTERVAL 2 HOUR) AS late_count
    FROM timed
    WHERE sent IS NOT NULL
    GROUP BY 1, 2
)
SELECT feed, arrival_month, row_count, lags[(row_count + 1) // 2] AS median_lag_us,
    lags[(row_count * 99 + 99) // 100] AS p99_lag_us, lags[-1] AS max_lag_us, late_count
FROM months
