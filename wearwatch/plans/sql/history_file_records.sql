SELECT line_no, machine, TIMESTAMP '2024-01-01' + to_seconds(5 * tick) AS instant, tick,
    volt, pressure, rotate, vibration, {{ error$n = 1 AS error$n }}, {{ service$n = 1 AS service$n }}
FROM @accepted_history_lines
