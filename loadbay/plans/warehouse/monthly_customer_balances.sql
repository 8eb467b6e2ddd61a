WITH messages AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, so these are looked for outside strings.
    SELECT *, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN payload END AS body
    FROM payment_messages
), members AS (
    SELECT message_id, order_id, received_at, body ->> '$.kind' AS kind,
        CASE WHEN json_type(body, '$.payment_ref') = 'VARCHAR'
            THEN body ->> '$.payment_ref' END AS payment_ref,
        CASE WHEN json_type(body, '$.amount_cents') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.amount_cents' AS BIGINT) END AS cents
    FROM messages
), payments AS (
    SELECT message_id, order_id, payment_ref, date_trunc('month', received_at)::DATE AS arrived_in,
        cents::DECIMAL(24, 0) * CASE kind WHEN 'capture' THEN 0.01 ELSE -0.01 END AS amount
    FROM members
    WHERE order_id IS NOT NULL AND payment_ref <> '' AND kind IN ('capture', 'refund')
        AND cents IS NOT NULL
), changes AS (
    SELECT *, date_trunc('month', arrived_at)::DATE AS arrived_in FROM order_changes
), closings (month) AS (
    SELECT arrived_in FROM changes UNION SELECT arrived_in FROM payments
), known_orders AS (
    -- Each month is closed anew from all that had arrived by its end.
    SELECT month, order_id, arg_max(customer_id, change_id) AS customer_id,
        arg_max(CASE WHEN op = 'D' OR status = 'CANCELLED' THEN 0 ELSE coalesce(total, 0) END,
            change_id) AS due,
        max(arrived_in) = month AS has_news
    FROM closings JOIN changes ON arrived_in <= month
    GROUP BY 1, 2
), known_payments AS (
    SELECT month, payment_ref, arg_max(order_id, message_id) AS order_id,
        arg_max(amount, message_id) AS amount, arg_max(arrived_in, message_id) = month AS has_news
    FROM closings JOIN payments ON arrived_in <= month
    GROUP BY 1, 2
), receipts AS (
    SELECT month, order_id, sum(amount) AS received, bool_or(has_news) AS has_news
    FROM (
        SELECT month, order_id, amount, has_news FROM known_payments
        UNION ALL
        SELECT month, lag(order_id) OVER (PARTITION BY payment_ref ORDER BY month), 0, has_news
        FROM known_payments
    )
    GROUP BY 1, 2
), accounts AS (
    SELECT customer_id, month, sum(due) AS due, sum(received) AS received,
        bool_or(known_orders.has_news OR receipts.has_news) AS has_news
    FROM known_orders LEFT JOIN receipts USING (month, order_id)
    WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
), months AS (
    SELECT customer_id, unnest(generate_series(min(month),
        (SELECT max(month) FROM accounts WHERE has_news), INTERVAL 1 MONTH))::DATE AS month
    FROM accounts
    GROUP BY 1
), standing AS (
    SELECT months.*, coalesce(due, 0) AS due, coalesce(received, 0) AS received
    FROM months
    ASOF JOIN closings ON months.month >= closings.month
    LEFT JOIN accounts
        ON accounts.customer_id = months.customer_id AND accounts.month = closings.month
)
SELECT customer_id, month, due - lag(due, 1, 0) OVER in_time AS ordered,
    received - lag(received, 1, 0) OVER in_time AS paid, due - received AS balance
FROM standing
WINDOW in_time AS (PARTITION BY customer_id ORDER BY month)
