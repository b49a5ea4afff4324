WITH inputs AS MATERIALIZED (SELECT *, 'Machine' || machineid AS machine, tick AS row_id FROM @training_table),
deployed AS MATERIALIZED (SELECT machine, row_id, (probability > 0.5)::INT AS old FROM @probabilities),
retrained AS MATERIALIZED (
    WITH model_files AS (FROM retrained_model_files)
    SELECT machine, row_id, (probability > 0.5)::INT AS new FROM @probabilities
), candidates AS (
    SELECT file_name[:-7] AS machine, file_name IN (SELECT file_name FROM model_files) AS has_rival
    FROM retrained_model_files
    WHERE file_name LIKE '%.model'
)
SELECT machine, count(label) AS n_rows, count(*) FILTER (new != label) AS candidate_wrong,
    if(has_rival, count(*) FILTER (old != label), NULL) AS deployed_wrong,
    if(has_rival, count(*) FILTER (old != new), NULL) AS n_flipped,
    CASE WHEN n_rows = 0 THEN 'untested' WHEN NOT has_rival THEN 'added'
        WHEN candidate_wrong < deployed_wrong THEN 'replaced' ELSE 'rejected' END AS outcome
FROM candidates
LEFT JOIN inputs USING (machine)
LEFT JOIN retrained USING (machine, row_id)
LEFT JOIN deployed USING (machine, row_id)
GROUP BY machine, has_rival
