SELECT msg_offset, machine, instant, tick, volt, pressure, rotate, vibration, {{ error$n }}, {{ service$n }},
    row_number() OVER (PARTITION BY machine ORDER BY instant_ms DESC, msg_offset DESC)::INT AS recency
FROM @message_decode
QUALIFY recency <= 36
