SELECT time_bucket(INTERVAL 4 SECOND, received_at) + INTERVAL 4 SECOND AS batch_end, msg_offset, machine, instant, tick,
    volt, pressure, rotate, vibration, {{ error$n }}, {{ service$n }}, prediction,
    row_number() OVER (PARTITION BY batch_end ORDER BY msg_offset)::INT AS place
FROM @live_predictions
QUALIFY place <= 10
