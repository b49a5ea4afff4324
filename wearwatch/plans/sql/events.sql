SELECT 'machine_errors' AS table_name, datetime, machineid, errorid AS kind,
    CASE WHEN errorid IN ({{ 'error$n' }}) THEN errorid END AS flag
FROM machine_errors
UNION ALL
SELECT 'maint', datetime, machineid, comp, CASE WHEN comp IN ({{ 'comp$n' }}) THEN 'service' || comp[5] END
FROM maint
UNION ALL
SELECT 'failures', datetime, machineid, failure, CASE WHEN failure IN ({{ 'comp$n' }}) THEN 'failure' || failure[5] END
FROM failures
