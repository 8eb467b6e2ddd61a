WITH latest_customers AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY snapshot_date DESC, row_id DESC) = 1
), keyed AS (
    SELECT *, CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END AS usable
    FROM latest_customers
)
SELECT min(customer_id) AS survivor_id, count(*) AS account_count, usable AS email,
    last(name ORDER BY snapshot_date, row_id) FILTER (trim(name, ' ') <> '') AS name,
    last(phone ORDER BY snapshot_date, row_id) FILTER (trim(phone, ' ') <> '') AS phone,
    last(segment ORDER BY snapshot_date, row_id) FILTER (trim(segment, ' ') <> '') AS segment
FROM keyed
GROUP BY usable, CASE WHEN usable IS NULL THEN customer_id END
