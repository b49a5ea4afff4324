-- Expects a table "inputs" of (machine, row_id, the 36 features); gives every node that each row visits.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, list_position([{{ '$feature' }}], feature) AS slot FROM @model_nodes
), walk AS (
    SELECT machine, row_id, [{{ $feature::FLOAT }}] AS x, tree, node, NULL::INT AS parent
    FROM inputs JOIN nodes USING (machine)
    WHERE node = 0
    UNION ALL
    SELECT machine, row_id, x, tree,
        CASE WHEN x[slot] IS NULL THEN missing_node WHEN x[slot] < threshold THEN yes_node ELSE no_node END, node
    FROM walk JOIN nodes USING (machine, tree, node)
    WHERE feature IS NOT NULL
)
SELECT machine, row_id, tree, node, parent, leaf
FROM walk JOIN nodes USING (machine, tree, node)
