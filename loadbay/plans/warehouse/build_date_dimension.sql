WITH days AS (
    SELECT unnest(generate_series(
        min(o_orderdate)::DATE, max(o_orderdate)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM orders
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, date_trunc('month', d)::DATE AS month_start,
    isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
    isodow(d) >= 6 AS is_weekend, count(o_orderkey) AS order_count
FROM days LEFT JOIN orders ON o_orderdate::DATE = d
GROUP BY d
