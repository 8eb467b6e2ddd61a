SELECT queue_name,
    lag(queue_offset) OVER (PARTITION BY queue_name ORDER BY queue_offset) + 1 AS gap_start,
    queue_offset - 1 AS gap_end, queue_offset - gap_start AS missing_count
FROM (SELECT DISTINCT queue_name, queue_offset FROM payment_messages)
QUALIFY gap_start < queue_offset
