SELECT grouping(event_date, event_type)::INT AS level, event_date, event_type,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM (SELECT ts::DATE AS event_date, event_type, user_id FROM events)
GROUP BY ROLLUP (event_date, event_type)
HAVING count(*) > 0
