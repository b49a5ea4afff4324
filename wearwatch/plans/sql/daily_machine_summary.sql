SELECT machineid, datetime::DATE AS log_date, count(*) AS readings,
    {{ avg($sensor) FILTER (isfinite($sensor)) AS ${sensor}_mean,
    min($sensor) FILTER (isfinite($sensor)) AS ${sensor}_min,
    max($sensor) FILTER (isfinite($sensor)) AS ${sensor}_max }},
    count(*) FILTER (1 IN ({{ error$n }})) AS error_rows,
    count(*) FILTER (1 IN ({{ service$n }})) AS service_rows,
    count(*) FILTER (1 IN ({{ failure$n }})) AS failure_rows
FROM @machine_log_flags
WHERE datetime IS NOT NULL
GROUP BY ALL
