WITH messages AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, so these are looked for outside strings.
    SELECT *, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN payload END AS body
    FROM payment_messages
), members AS (
    SELECT payload, body,
        CASE WHEN json_type(body, '$.payment_ref') = 'VARCHAR'
            THEN body ->> '$.payment_ref' END AS payment_ref,
        CASE WHEN json_type(body, '$.kind') = 'VARCHAR'
            THEN body ->> '$.kind' END AS kind,
        CASE WHEN json_type(body, '$.amount_cents') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.amount_cents' AS BIGINT) END AS amount_cents,
        CASE WHEN json_type(body, '$.paid_at') = 'VARCHAR'
            THEN body ->> '$.paid_at' END AS paid_text,
        CASE WHEN json_type(body, '$.method.type') = 'VARCHAR'
            THEN body ->> '$.method.type' END AS method_type
    FROM messages
    WHERE trim(payload, ' ' || chr(9)) <> ''
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(paid_text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
            AND paid_text NOT LIKE '0000%' AND paid_text[21:] <= '18:00'
        THEN TRY_CAST(paid_text[:19] AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(paid_text[20:22] AS INT) * 60
            + TRY_CAST(paid_text[20] || paid_text[24:25] AS INT), 0))
        END AS paid_at
    FROM members
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'json'
        WHEN coalesce(payment_ref, '') = '' THEN 'ref'
        WHEN amount_cents IS NULL THEN 'amount'
        WHEN paid_at IS NULL THEN 'time' END AS reject_reason
    FROM timed
)
SELECT payment_ref, kind, amount_cents, paid_at, method_type, reject_reason, NULL AS rejected_line
FROM judged WHERE reject_reason IS NULL
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, reject_reason, payload
FROM judged WHERE reject_reason IS NOT NULL
