SELECT machineid, cell.label, cell.predicted, count(*) FILTER (j.label = cell.label AND j.predicted = cell.predicted) AS n_rows
FROM @judged_predictions j, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(label, predicted)
GROUP BY ALL
