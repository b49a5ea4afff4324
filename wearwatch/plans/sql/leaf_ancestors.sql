WITH RECURSIVE nodes AS MATERIALIZED @model_nodes,
edges AS (
    SELECT machine, tree, node AS split, unnest([yes_node, no_node]) AS child FROM nodes WHERE feature IS NOT NULL
), climb AS (
    SELECT n.machine, n.tree, node AS leaf_node, leaf, cover, split, child
    FROM nodes n JOIN edges e ON (e.machine, e.tree, e.child) = (n.machine, n.tree, n.node)
    WHERE feature IS NULL
    UNION ALL
    SELECT c.machine, c.tree, leaf_node, leaf, cover, e.split, e.child
    FROM climb c JOIN edges e ON (e.machine, e.tree, e.child) = (c.machine, c.tree, c.split)
)
SELECT c.*, feature, threshold, yes_node, no_node, missing_node,
    count(*) OVER (PARTITION BY c.machine, c.tree, leaf_node)::INT AS depth
FROM climb c JOIN nodes n ON (n.machine, n.tree, n.node) = (c.machine, c.tree, c.split)
