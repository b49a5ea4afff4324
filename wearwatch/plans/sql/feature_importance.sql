SELECT machine, feature, count(*) AS n_splits, sum(n.gain) / sum(sum(n.gain)) OVER whole AS gain,
    sum(n.cover) / sum(sum(n.cover)) OVER whole AS cover, count(*) / sum(count(*)) OVER whole AS frequency
FROM @model_nodes n
WHERE feature IS NOT NULL
GROUP BY machine, feature
WINDOW whole AS (PARTITION BY machine)
