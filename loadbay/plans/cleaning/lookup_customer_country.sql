SELECT row_id, customer_id, n.country_code IS NOT NULL AS matched,
    coalesce(n.country_name, 'UNKNOWN') AS country_name,
    coalesce(n.sales_region, 'UNKNOWN') AS sales_region,
    coalesce(c.segment, 'UNKNOWN') AS segment
FROM customer_snapshots c
LEFT JOIN countries n ON n.country_code = upper(trim(c.country_code, ' '))
