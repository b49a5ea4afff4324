WITH refreshed AS (
    WITH delivered AS MATERIALIZED @delivery_load,
    telemetry AS (FROM telemetry UNION ALL SELECT datetime, machineid, {{ $sensor }} FROM delivered WHERE target_table = 'telemetry'),
    machines AS (FROM machines UNION ALL SELECT machineid, model, age FROM delivered WHERE target_table = 'machines'),
    machine_errors AS (FROM machine_errors UNION ALL SELECT datetime, machineid, kind FROM delivered WHERE target_table = 'machine_errors'),
    maint AS (FROM maint UNION ALL SELECT datetime, machineid, kind FROM delivered WHERE target_table = 'maint'),
    failures AS (FROM failures UNION ALL SELECT datetime, machineid, kind FROM delivered WHERE target_table = 'failures')
    SELECT *, row_number() OVER (PARTITION BY machineid, datetime, {{ $sensor }}) AS copy_no FROM @machine_log_flags
), stored AS (
    SELECT *, row_number() OVER (PARTITION BY machineid, datetime, {{ $sensor }}) AS copy_no FROM @machine_log_flags
)
SELECT r.* EXCLUDE (copy_no),
    CASE WHEN s.copy_no IS NULL THEN 'added'
         WHEN [{{ r.failure$n, r.service$n, r.error$n }}] = [{{ s.failure$n, s.service$n, s.error$n }}] THEN 'kept'
         ELSE 'reflagged' END AS outcome
FROM refreshed r
LEFT JOIN stored s ON (r.machineid, r.datetime, r.copy_no, {{ r.$sensor }})
    IS NOT DISTINCT FROM (s.machineid, s.datetime, s.copy_no, {{ s.$sensor }})
