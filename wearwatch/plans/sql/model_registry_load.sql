SELECT machine, list_unique([n.tree FOR n IN nodes])::INT AS n_trees, len(nodes)::INT AS n_nodes,
    len([n FOR n IN nodes IF n.leaf IS NOT NULL])::INT AS n_leaves,
    list_unique([n.feature FOR n IN nodes])::INT AS n_features, coalesce(depth, 0) AS max_depth,
    EXISTS (FROM machines WHERE 'Machine' || machineid = machine) AS listed
FROM (SELECT file_name[:-7] AS machine, nodes FROM model_files WHERE file_name LIKE '%.model')
LEFT JOIN (SELECT machine, max(depth) AS depth FROM @leaf_ancestors GROUP BY machine) USING (machine)
