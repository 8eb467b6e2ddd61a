-- The history does not depend on the order in which the extracts were loaded.
WITH in_force AS (
    SELECT * FROM (FROM customer_snapshots UNION ALL BY NAME FROM customer_late_extracts)
    QUALIFY rank() OVER (PARTITION BY snapshot_date ORDER BY arrived_at DESC NULLS LAST) = 1
), extract_rows AS (
    SELECT * FROM in_force
    QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY row_id DESC) = 1
), extracts AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS extract_no
    FROM (SELECT DISTINCT snapshot_date FROM in_force)
), islands AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY customer_id, segment, country_code ORDER BY extract_no) AS island
    FROM extract_rows JOIN extracts USING (snapshot_date)
), versions AS (
    SELECT customer_id, segment, country_code, min(snapshot_date) AS valid_from,
        max(extract_no) + 1 AS extract_no
    FROM islands
    GROUP BY customer_id, segment, country_code, island
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY valid_from)::INT AS version_no,
    segment, country_code, valid_from, snapshot_date AS valid_to,
    snapshot_date IS NULL AS is_current
FROM versions LEFT JOIN extracts USING (extract_no)
