SELECT machine, tree, leaf_node AS node, feature, max(threshold) FILTER (child = no_node) AS at_least,
    min(threshold) FILTER (child = yes_node) AS below, bool_and(child = missing_node) AS takes_missing, depth, leaf
FROM @leaf_ancestors
GROUP BY ALL
