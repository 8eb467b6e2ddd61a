SELECT column_name,
    regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '\pL+', 'a', 'g') AS pattern,
    count(*) AS row_count, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM customer_snapshots
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (phone, postcode, balance_text, signup_text, opt_in_text)
)
GROUP BY 1, 2
