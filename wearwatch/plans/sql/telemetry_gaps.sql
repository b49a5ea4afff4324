SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (
    SELECT machineid, lag(datetime) OVER (PARTITION BY machineid ORDER BY datetime) AS gap_start, datetime AS gap_end
    FROM (SELECT DISTINCT machineid, datetime FROM telemetry WHERE machineid IS NOT NULL AND datetime IS NOT NULL)
)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
