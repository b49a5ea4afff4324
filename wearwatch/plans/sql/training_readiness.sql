SELECT machineid, count(tick) AS history_rows, count(*) FILTER (any_failure = 1) AS failure_rows,
    count(*) FILTER (tick >= 36) AS training_rows, count(*) FILTER (tick >= 36 AND label = 1) AS positives,
    count(DISTINCT label) FILTER (tick >= 36) = 2 AS trainable,
    'Machine' || machineid || '.model' IN (SELECT file_name FROM model_files) AS has_model
FROM (SELECT DISTINCT machineid FROM machines WHERE machineid IS NOT NULL)
LEFT JOIN @failure_label USING (machineid)
GROUP BY machineid
