SELECT msg_offset, machine, instant, tick, volt, pressure, rotate, vibration, {{ error$n }}, {{ service$n }},
    previous_instant
FROM @arrivals
WHERE is_fresh
