WITH whole AS (
    SELECT *, quantity::BIGINT AS units, trunc(amount)::BIGINT AS euros,
        ship_date - arrived_at::DATE AS lead_days
    FROM order_lines
), bucketed AS (
    SELECT date_trunc('month', arrived_at)::DATE AS arrival_month,
        (sign(units) * 2 ** floor(log2(abs(units) + 0.5)))::BIGINT::VARCHAR AS quantity,
        (sign(euros) * 2 ** floor(log2(abs(euros) + 0.5)))::BIGINT::VARCHAR AS amount,
        discount::VARCHAR AS discount, tax::VARCHAR AS tax, return_flag,
        ((product_id % 61 + 61) % 61)::VARCHAR AS product_id,
        (sign(lead_days) * 2 ** floor(log2(abs(lead_days) + 0.5)))::BIGINT::VARCHAR AS ship_date
    FROM whole
), counts AS (
    SELECT column_name, arrival_month, bucket, count(*) AS n
    FROM bucketed
    UNPIVOT INCLUDE NULLS (bucket FOR column_name IN (
        product_id, quantity, amount, discount, tax, return_flag, ship_date))
    GROUP BY ALL
), paired AS (
    SELECT column_name, arrival_month, bucket, sum(now) AS n, sum(earlier) AS m,
        sum(sum(now)) OVER one_month AS size, sum(sum(earlier)) OVER one_month AS previous_size
    FROM (
        SELECT column_name, arrival_month, bucket, n AS now, 0 AS earlier FROM counts
        UNION ALL
        SELECT column_name, (arrival_month + INTERVAL 1 MONTH)::DATE, bucket, 0, n FROM counts
    )
    GROUP BY 1, 2, 3
    WINDOW one_month AS (PARTITION BY column_name, arrival_month)
)
SELECT column_name, arrival_month, size::BIGINT AS row_count,
    previous_size::BIGINT AS previous_row_count,
    (sum(abs(n * previous_size - m * size)) * 5000 // (size * previous_size))::BIGINT AS shift_bp,
    first(bucket ORDER BY abs(n * previous_size - m * size) DESC, bucket DESC NULLS LAST)
        AS most_shifted
FROM paired
WHERE size > 0 AND previous_size > 0
GROUP BY column_name, arrival_month, size, previous_size
