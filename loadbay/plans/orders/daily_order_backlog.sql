WITH days AS (
    SELECT unnest(generate_series(
        min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM order_changes
), states AS (
    SELECT backlog_date, arg_max(struct_pack(op, status, total), change_id) AS state
    FROM days JOIN order_changes ON changed_at::DATE <= backlog_date
    GROUP BY backlog_date, order_id
), cells AS (
    SELECT backlog_date, unnest(['NEW', 'PAID', 'SHIPPED']) AS status FROM days
)
SELECT c.backlog_date, c.status, count(s.state) AS order_count,
    coalesce(sum(s.state.total), 0) AS total
FROM cells c
LEFT JOIN (SELECT * FROM states WHERE state.op <> 'D') s
    ON s.backlog_date = c.backlog_date AND s.state.status = c.status
GROUP BY 1, 2
