WITH extract_rows AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY row_id DESC) = 1
), extracts AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)
), older AS (
    SELECT * FROM extract_rows JOIN extracts USING (snapshot_date) WHERE next_date IS NOT NULL
), paired AS (
    SELECT coalesce(n.snapshot_date, o.next_date) AS snapshot_date,
        coalesce(n.customer_id, o.customer_id) AS customer_id,
        o.row_id AS old_row, n.row_id AS new_row, concat_ws(',',
            CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
            CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
            CASE WHEN n.phone IS DISTINCT FROM o.phone THEN 'phone' END,
            CASE WHEN n.postcode IS DISTINCT FROM o.postcode THEN 'postcode' END,
            CASE WHEN n.country_code IS DISTINCT FROM o.country_code THEN 'country_code' END,
            CASE WHEN n.segment IS DISTINCT FROM o.segment THEN 'segment' END,
            CASE WHEN n.balance_text IS DISTINCT FROM o.balance_text THEN 'balance_text' END,
            CASE WHEN n.signup_text IS DISTINCT FROM o.signup_text THEN 'signup_text' END,
            CASE WHEN n.opt_in_text IS DISTINCT FROM o.opt_in_text THEN 'opt_in_text' END
        ) AS differing
    FROM extract_rows n
    FULL JOIN older o ON o.customer_id = n.customer_id AND o.next_date = n.snapshot_date
)
SELECT snapshot_date, customer_id, CASE
    WHEN old_row IS NULL THEN 'insert'
    WHEN new_row IS NULL THEN 'delete'
    WHEN differing <> '' THEN 'update'
    ELSE 'same' END AS change,
    CASE WHEN change = 'update' THEN differing END AS changed_columns
FROM paired
