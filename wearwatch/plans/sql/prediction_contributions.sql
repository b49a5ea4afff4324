WITH inputs AS MATERIALIZED (
    SELECT *, 'Machine' || machineid AS machine, tick AS row_id
    FROM @training_table
    WHERE 'Machine' || machineid || '.model' IN (SELECT file_name FROM model_files)
    QUALIFY tick = max(tick) OVER (PARTITION BY machineid)
), worth AS (
    SELECT machine, tree, split AS node, feature, sum(leaf * cover) / sum(cover) AS expected FROM @leaf_ancestors GROUP BY ALL
    UNION ALL
    SELECT machine, tree, node, NULL, leaf FROM @model_nodes WHERE feature IS NULL
), credits AS (
    SELECT p.machine, above.feature, here.expected - coalesce(above.expected, 0) AS credit
    FROM @tree_paths p
    JOIN worth here USING (machine, tree, node)
    LEFT JOIN worth above ON above.machine = p.machine AND above.tree = p.tree AND above.node = p.parent
)
SELECT machineid, tick, coalesce(feature, 'bias') AS feature,
    if(abs(sum(credit)) > 1e-12, sum(credit), 0) AS contribution, count(feature)::INT AS n_steps
FROM inputs
LEFT JOIN credits USING (machine)
GROUP BY machineid, tick, credits.feature
