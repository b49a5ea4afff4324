WITH candidates AS (
    FROM @delivery_load WHERE target_table = 'telemetry'
    UNION ALL BY NAME
    FROM telemetry
)
SELECT machineid, datetime, {{ $sensor }}, file_id,
    CASE count(file_id) OVER moment WHEN 0 THEN 'kept' WHEN count(*) OVER moment THEN 'inserted' ELSE 'updated' END AS outcome
FROM candidates
WHERE machineid IS NOT NULL AND datetime IS NOT NULL
WINDOW moment AS (PARTITION BY machineid, datetime)
QUALIFY row_number() OVER (moment ORDER BY file_id DESC NULLS LAST, line_no DESC, {{ $sensor NULLS LAST }}) = 1
