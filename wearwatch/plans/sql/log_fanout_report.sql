SELECT machineid, datetime, readings, machine_rows, log_rows // (readings * machine_rows) AS event_factor, log_rows
FROM (SELECT machineid, datetime, count(*) AS log_rows FROM @machine_log_build GROUP BY ALL)
JOIN (SELECT machineid, datetime, count(*) AS readings FROM telemetry GROUP BY ALL) USING (machineid, datetime)
JOIN (SELECT machineid, count(*) AS machine_rows FROM machines GROUP BY ALL) USING (machineid)
WHERE log_rows > 1
