WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), rated AS (
    SELECT order_id, o.currency, order_date, total, rate_date,
        (CASE WHEN o.currency = 'EUR' THEN 1 ELSE r.rate END)::DECIMAL(12, 6) AS rate
    FROM live_orders o
    LEFT JOIN (SELECT * FROM fx_rates WHERE rate IS NOT NULL AND currency <> 'EUR') r
        ON r.currency = o.currency AND rate_date <= order_date
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rate_date DESC, rate_id DESC) = 1
)
SELECT *, round(total::DECIMAL(24, 2) * rate, 2)::DECIMAL(20, 2) AS invoice_total FROM rated
