SELECT customer_id, name, email, country_code, segment,
    min(snapshot_date) OVER (PARTITION BY customer_id) AS first_seen,
    snapshot_date AS last_seen,
    snapshot_date = max(snapshot_date) OVER () AS is_active
FROM customer_snapshots
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, row_id DESC) = 1
