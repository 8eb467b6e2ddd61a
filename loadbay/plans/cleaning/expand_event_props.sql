WITH parsed_events AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, so these are looked for outside strings.
    SELECT *, CASE
        WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN props END AS body
    FROM event_feed
)
SELECT DISTINCT event_id, body IS NOT NULL AS props_ok,
    CASE WHEN json_type(body, '$.k') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> '$.k' AS BIGINT) END AS k,
    CASE WHEN json_type(body, '$.campaign') = 'VARCHAR'
        THEN body ->> '$.campaign' END AS campaign,
    CASE WHEN json_type(body, '$.device.kind') = 'VARCHAR'
        THEN body ->> '$.device.kind' END AS device_kind,
    CASE WHEN json_type(body, '$.device.app') = 'VARCHAR'
        THEN body ->> '$.device.app' END AS app_version
FROM parsed_events
