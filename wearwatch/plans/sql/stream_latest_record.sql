SELECT msg_offset, machine, instant, tick, volt, pressure, rotate, vibration, {{ error$n }}, {{ service$n }},
    count(*) OVER (PARTITION BY machine) AS n_records
FROM @message_decode
QUALIFY row_number() OVER (PARTITION BY machine ORDER BY instant_ms DESC, msg_offset DESC) = 1
