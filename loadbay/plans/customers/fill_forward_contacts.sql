WITH extract_rows AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY row_id DESC) = 1
), known AS (
    SELECT customer_id, snapshot_date,
        CASE WHEN trim(email, ' ') <> '' THEN email END AS e,
        CASE WHEN trim(phone, ' ') <> '' THEN phone END AS p,
        CASE WHEN trim(segment, ' ') <> '' THEN segment END AS s
    FROM extract_rows
), filled AS (
    SELECT *, last_value(e IGNORE NULLS) OVER so_far AS email,
        last_value(p IGNORE NULLS) OVER so_far AS phone,
        last_value(s IGNORE NULLS) OVER so_far AS segment
    FROM known
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY snapshot_date)
)
SELECT customer_id, snapshot_date, email, phone, segment,
    (e IS DISTINCT FROM email)::INT + (p IS DISTINCT FROM phone)::INT
        + (s IS DISTINCT FROM segment)::INT AS filled_fields
FROM filled
