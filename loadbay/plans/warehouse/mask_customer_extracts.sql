WITH common_postcodes AS (
    SELECT postcode FROM customer_snapshots GROUP BY 1 HAVING count(DISTINCT customer_id) >= 5
)
SELECT snapshot_date, count(*) AS row_count,
    count(*) FILTER (regexp_matches(name, '[^ \t\r\n\x{A0}]')) AS name_count,
    count(*) FILTER (contains(email, '@')) AS email_count,
    count(*) FILTER (length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7) AS phone_count,
    count(*) FILTER (postcode IN (FROM common_postcodes)) AS postcode_count
FROM customer_snapshots
GROUP BY 1
