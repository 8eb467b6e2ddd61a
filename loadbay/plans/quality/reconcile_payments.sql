WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), messages AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, so these are looked for outside strings.
    SELECT *, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN payload END AS body
    FROM payment_messages
), members AS (
    SELECT message_id, order_id, body ->> '$.kind' AS kind,
        CASE WHEN json_type(body, '$.payment_ref') = 'VARCHAR'
            THEN body ->> '$.payment_ref' END AS payment_ref,
        CASE WHEN json_type(body, '$.amount_cents') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.amount_cents' AS BIGINT) END AS cents
    FROM messages
), counted AS (
    SELECT * FROM members
    WHERE order_id IS NOT NULL AND payment_ref <> '' AND kind IN ('capture', 'refund')
        AND cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_ref ORDER BY message_id DESC) = 1
), sums AS (
    SELECT order_id, count(*) AS n,
        sum(cents::DECIMAL(24, 0) * CASE kind WHEN 'capture' THEN 0.01 ELSE -0.01 END) AS net
    FROM counted
    GROUP BY 1
)
SELECT order_id,
    (CASE WHEN status = 'CANCELLED' THEN 0 ELSE coalesce(total, 0) END)::DECIMAL(12, 2) AS due,
    coalesce(net, 0)::DECIMAL(28, 2) AS paid, coalesce(n, 0) AS payment_count,
    CASE WHEN change_id IS NULL THEN 'no_order'
        WHEN paid = due THEN 'settled'
        WHEN paid < due THEN 'underpaid'
        ELSE 'overpaid' END AS verdict
FROM live_orders FULL JOIN sums USING (order_id)
