-- Expects a table "inputs" of (machine, row_id, the 36 features); scores the rows that have a model.
SELECT machine, row_id, 1 / (1 + exp(-coalesce(sum(leaf ORDER BY tree), 0))) AS probability
FROM inputs
LEFT JOIN @tree_paths USING (machine, row_id)
WHERE machine || '.model' IN (SELECT file_name FROM model_files)
GROUP BY ALL
