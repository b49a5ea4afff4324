WITH judged AS (
    SELECT 'telemetry' AS table_name, machineid, machineid IS NULL OR datetime IS NULL AS null_key,
        row_number() OVER (PARTITION BY datetime, machineid, {{ $sensor }}) > 1 AS repeated,
        isfinite(volt) AND isfinite(rotate) AND isfinite(pressure) AND isfinite(vibration) AS good
    FROM telemetry
    UNION ALL
    SELECT 'machines', machineid, machineid IS NULL, row_number() OVER (PARTITION BY machineid, model, age) > 1,
        model IS NOT NULL AND age IS NOT NULL
    FROM machines
    UNION ALL
    SELECT table_name, machineid, machineid IS NULL OR datetime IS NULL,
        row_number() OVER (PARTITION BY table_name, datetime, machineid, kind) > 1, flag IS NOT NULL
    FROM @events
)
SELECT table_name, count(null_key) AS n_rows, count(*) FILTER (null_key) AS null_keys,
    count(*) FILTER (repeated) AS repeated_rows,
    count(machineid) FILTER (machineid NOT IN (SELECT machineid FROM machines WHERE machineid IS NOT NULL)) AS unlisted_rows,
    count(null_key) FILTER (good IS NOT true) AS bad_values
FROM unnest(['telemetry', 'machines', 'machine_errors', 'maint', 'failures']) AS names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
