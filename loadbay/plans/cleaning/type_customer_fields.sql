WITH trimmed AS (
    SELECT row_id, customer_id, snapshot_date, nullif(trim(balance_text, ' '), '') AS b,
        nullif(trim(signup_text, ' '), '') AS s, nullif(trim(opt_in_text, ' '), '') AS o
    FROM customer_snapshots
)
SELECT row_id, customer_id, snapshot_date AS as_of,
    CASE WHEN regexp_full_match(b, '-?\d{1,10}(\.\d\d?)?')
        THEN TRY_CAST(b AS DECIMAL(12, 2)) END AS balance,
    CASE WHEN regexp_full_match(s, '\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}') AND s NOT LIKE '%0000%'
        THEN try_strptime(s, ['%Y-%m-%d', '%d.%m.%Y'])::DATE END AS signup_date,
    CASE WHEN lower(o) IN ('y', 'yes', 'true', '1') THEN true
        WHEN lower(o) IN ('n', 'no', 'false', '0') THEN false END AS opt_in,
    (b IS NOT NULL AND balance IS NULL)::INT + (s IS NOT NULL AND signup_date IS NULL)::INT
        + (o IS NOT NULL AND opt_in IS NULL)::INT AS failed_fields
FROM trimmed
