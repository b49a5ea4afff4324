FROM (
    SELECT table_name, datetime, machineid, kind,
        CASE WHEN datetime IS NULL OR machineid IS NULL OR kind IS NULL THEN 'null_field'
             WHEN flag IS NULL THEN 'unknown_kind'
             WHEN NOT EXISTS (FROM machines m WHERE m.machineid = e.machineid) THEN 'unlisted_machine'
             WHEN NOT EXISTS (FROM telemetry t WHERE t.machineid = e.machineid AND t.datetime = e.datetime)
                 THEN 'no_reading' END AS reason
    FROM @events e
)
WHERE reason IS NOT NULL
