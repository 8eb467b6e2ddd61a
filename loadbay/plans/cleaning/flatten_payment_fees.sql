WITH messages AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, so these are looked for outside strings.
    SELECT *, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN payload END AS body
    FROM payment_messages
), fees AS (
    SELECT message_id, order_id, unnest(json_extract(body, '$.fees[*]')) AS fee,
        generate_subscripts(json_extract(body, '$.fees[*]'), 1)::INT AS fee_no
    FROM messages
    WHERE json_type(body, '$.fees') = 'ARRAY'
)
SELECT message_id, fee_no, order_id,
    CASE WHEN json_type(fee, '$.code') = 'VARCHAR'
        THEN fee ->> '$.code' END AS fee_code,
    CASE WHEN json_type(fee, '$.cents') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(fee ->> '$.cents' AS BIGINT) END AS fee_cents
FROM fees
