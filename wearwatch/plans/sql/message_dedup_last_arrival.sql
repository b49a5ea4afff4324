SELECT msg_offset, machine, instant, tick, volt, pressure, rotate, vibration, {{ error$n }}, {{ service$n }},
    instant_ms, count(*) OVER same_time AS copies
FROM @message_decode
WINDOW same_time AS (PARTITION BY machine, instant_ms)
QUALIFY msg_offset = max(msg_offset) OVER same_time
