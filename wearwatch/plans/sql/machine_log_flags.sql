SELECT datetime, machineid, {{ $sensor }},
    {{ coalesce(list_contains(flags, 'failure$n'), false)::INT AS failure$n,
    coalesce(list_contains(flags, 'service$n'), false)::INT AS service$n }},
    {{ coalesce(list_contains(flags, 'error$n'), false)::INT AS error$n }}
FROM telemetry
LEFT JOIN (SELECT machineid, datetime, list(flag) AS flags FROM @events GROUP BY ALL) USING (machineid, datetime)
WHERE machineid IN (SELECT machineid FROM machines)
