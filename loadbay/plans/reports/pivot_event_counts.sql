SELECT customer_id,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    count(*) FILTER (event_type = 'signup') AS signup_count,
    count(*) FILTER (event_type = 'error') AS error_count,
    count(*) FILTER (event_type IS NULL
        OR event_type NOT IN ('view', 'click', 'purchase', 'signup', 'error')) AS other_count
FROM (SELECT DISTINCT * FROM event_feed)
GROUP BY 1
