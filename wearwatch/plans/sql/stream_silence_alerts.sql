WITH scored AS MATERIALIZED (SELECT machine, msg_offset, tick, if(has_model, prediction, NULL) AS risk FROM @live_predictions),
heard AS (
    SELECT machine, msg_offset, received_at FROM @message_decode
    UNION ALL
    SELECT DISTINCT machine, 9223372036854775807, NULL FROM @message_decode
), silences AS (
    SELECT *, max(received_at) OVER earlier AS last_heard_at
    FROM heard
    WINDOW earlier AS (PARTITION BY machine ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY received_at IS NULL OR received_at > last_heard_at + INTERVAL 200 SECOND
)
SELECT s.machine, last_heard_at, last_heard_at + INTERVAL 200 SECOND AS alert_at, received_at AS resumed_at,
    tick AS last_tick, risk AS last_prediction
FROM silences s ASOF LEFT JOIN scored p ON s.machine = p.machine AND s.msg_offset > p.msg_offset
