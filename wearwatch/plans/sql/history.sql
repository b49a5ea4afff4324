SELECT *, row_number() OVER (PARTITION BY machineid ORDER BY datetime, {{ $sensor NULLS LAST }}) AS tick
FROM @machine_log_flags
WHERE datetime IS NOT NULL
