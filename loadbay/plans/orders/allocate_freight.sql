WITH live_orders AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_id DESC) = 1
), weighted AS (
    SELECT order_id, line_no, (coalesce(freight, 0)::DECIMAL(24, 2) * 100)::HUGEINT AS cents,
        CASE WHEN max(amount) OVER (PARTITION BY order_id) > 0
            THEN (greatest(amount, 0)::DECIMAL(24, 2) * 100)::HUGEINT ELSE 1 END AS weight
    FROM current_lines JOIN live_orders USING (order_id)
), divided AS (
    SELECT *, abs(cents) * weight // sum(weight) OVER (PARTITION BY order_id) AS whole,
        abs(cents) * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighted
), ranked AS (
    SELECT *, abs(cents) - sum(whole) OVER (PARTITION BY order_id) AS spare,
        row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, line_no) AS place
    FROM divided
)
SELECT order_id, line_no,
    ((sign(cents) * (whole + (place <= spare)::INT))::DECIMAL(24, 0) * 0.01)::DECIMAL(12, 2)
        AS freight_share
FROM ranked
