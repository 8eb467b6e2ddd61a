WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact
    FROM customer_snapshots WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customer_snapshots WHERE length(digits) >= 7
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (contact)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM customer_snapshots
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS identity_id, count(*) AS identity_size
FROM reachable
GROUP BY 1
