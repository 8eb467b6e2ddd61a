-- DuckDB changes case letter by letter, so this differs for the few letters that Unicode maps to
-- several, or by their place in a word.
WITH trimmed AS (
    SELECT row_id, phone, ' ' || chr(9) || chr(10) || chr(13) || chr(160) AS white,
        trim(name, white) AS n, trim(email, white) AS e, trim(country_code, white) AS c,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customer_snapshots
)
SELECT row_id,
    nullif(lower(regexp_replace(n, '[ \t\r\n\x{a0}]+', ' ', 'g')), '') AS name,
    CASE WHEN regexp_full_match(e, '[^@]+@[^@]+') AND NOT regexp_matches(e, '[ \t\r\n\x{a0}]')
        THEN lower(e) END AS email,
    CASE WHEN length(digits) >= 7 THEN digits END AS phone,
    nullif(upper(c), '') AS country_code
FROM trimmed
