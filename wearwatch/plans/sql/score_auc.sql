WITH ranked AS (
    SELECT machine, label,
        rank() OVER (PARTITION BY machine ORDER BY prediction) + (count(*) OVER (PARTITION BY machine, prediction) - 1) / 2 AS mid_rank
    FROM (SELECT unnest(['Machine' || machineid, 'all']) AS machine, label, prediction FROM @judged_predictions)
)
SELECT machine, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY machine
