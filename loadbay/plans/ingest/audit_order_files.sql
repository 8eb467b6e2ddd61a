WITH files AS (
    SELECT file_name, list(raw_line ORDER BY line_id) AS content,
        count(*) FILTER (raw_line <> '' AND NOT starts_with(raw_line, 'order_id,')
            AND raw_line NOT LIKE '#%') AS record_count,
        arg_max(TRY_CAST(raw_line[8:] AS BIGINT), line_id)
            FILTER (regexp_full_match(raw_line, '#COUNT,[0-9]{1,18}')) AS declared_count
    FROM order_export
    GROUP BY 1
), compared AS (
    SELECT *, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of FROM files
)
SELECT file_name, record_count, declared_count, copy_of, CASE
    WHEN copy_of IS NOT NULL THEN 'copy'
    WHEN declared_count IS NULL THEN 'no_trailer'
    WHEN declared_count <> record_count THEN 'count_mismatch'
    ELSE 'ok' END AS verdict
FROM compared
