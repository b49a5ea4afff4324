WITH ends AS (
    SELECT machineid, comp, datetime, 'service' AS outcome FROM maint
    UNION
    SELECT machineid, failure, datetime, 'failure' FROM failures
)
SELECT s.machineid, s.comp, s.datetime AS serviced_at, e.datetime AS ended_at, coalesce(e.outcome, 'open') AS outcome,
    (epoch_us(e.datetime) - epoch_us(s.datetime)) / 3.6e9 AS hours
FROM maint s
LEFT JOIN ends e ON e.machineid = s.machineid AND e.comp = s.comp AND e.datetime > s.datetime
WHERE s.machineid IS NOT NULL AND s.datetime IS NOT NULL AND s.comp IN ({{ 'comp$n' }})
QUALIFY row_number() OVER (PARTITION BY s.machineid, s.comp, s.datetime ORDER BY e.datetime, e.outcome) = 1
