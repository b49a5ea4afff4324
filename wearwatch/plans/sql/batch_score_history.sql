WITH inputs AS MATERIALIZED (SELECT *, 'Machine' || machineid AS machine, tick AS row_id FROM @training_table)
SELECT machineid, tick, datetime, probability AS prediction, (probability > 0.5)::INT AS predicted
FROM inputs
JOIN (SELECT machineid, tick, datetime FROM @history) USING (machineid, tick)
LEFT JOIN @probabilities USING (machine, row_id)
