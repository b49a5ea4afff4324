SELECT machineid, tick, any_failure, max(any_failure) OVER horizon AS label,
    {{ max(failure$n) OVER horizon AS label$n }},
    min(tick) FILTER (any_failure = 1) OVER (PARTITION BY machineid ORDER BY tick DESC) - tick AS ticks_to_failure
FROM (SELECT *, greatest({{ failure$n }}) AS any_failure FROM @history)
WINDOW horizon AS (PARTITION BY machineid ORDER BY tick ROWS BETWEEN CURRENT ROW AND 84 FOLLOWING)
