WITH split AS (
    SELECT raw_line,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){7}') AS has_shape,
        [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM order_export
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'order_id,') AND raw_line NOT LIKE '#%'
), judged AS (
    SELECT raw_line, CASE
        WHEN NOT has_shape THEN 'shape'
        WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}')
            OR NOT regexp_full_match(coalesce(f[2], '0'), '[0-9]{1,18}') THEN 'id'
        WHEN NOT regexp_full_match(coalesce(f[4], ''), '-?[0-9]{1,10}\.[0-9]{2}') THEN 'total'
        WHEN NOT regexp_full_match(coalesce(f[5], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR f[5] LIKE '0000%' OR TRY_CAST(f[5] AS DATE) IS NULL THEN 'date'
        END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN f END AS good
    FROM split
)
SELECT good[1]::BIGINT AS order_id, good[2]::BIGINT AS customer_id, good[3] AS status,
    good[4]::DECIMAL(12, 2) AS total, good[5]::DATE AS order_date, good[6] AS priority,
    good[7] AS note, reject_reason,
    CASE WHEN reject_reason IS NOT NULL THEN raw_line END AS rejected_line
FROM judged
