WITH messages AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, so these are looked for outside strings.
    SELECT *, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN payload END AS body
    FROM payment_messages
), used AS (
    SELECT body, date_trunc('month', received_at)::DATE AS received_month,
        count(*) OVER (PARTITION BY date_trunc('month', received_at)) AS month_messages
    FROM messages
    WHERE body IS NOT NULL
), members AS (
    SELECT received_month, month_messages, unnest(json_keys(body)) AS member,
        unnest(json_type(body, '$.*')) AS kind
    FROM used
), counts AS (
    SELECT received_month, member, CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
        count(*) AS message_count, month_messages
    FROM members
    GROUP BY ALL
)
SELECT *, min(received_month) OVER (PARTITION BY member, json_type) AS first_month FROM counts
