SELECT *, max(instant) OVER earlier AS previous_instant, lag(received_at) OVER earlier AS previous_arrival,
    coalesce(instant > max(instant) OVER earlier, true) AS is_fresh
FROM @message_decode
WINDOW earlier AS (PARTITION BY machine ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
