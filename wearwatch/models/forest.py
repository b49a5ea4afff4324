"""Decision tree representations: rows of nodes for storage, and flat arrays for vectorized batch traversal."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearwatch.functions.arrays import concat_ranges
from wearwatch.models.growing import Node
from wearwatch.schema import FEATURES

YES, NO, MISSING = range(3)

# Drop rows that have reached a leaf from the working set once the active fraction is at or below this threshold.
_SHARE_MOVING = 0.7

_STORED_NODE_TYPE = pa.struct(
    {
        **dict.fromkeys(("tree", "node"), pa.int32()),
        "feature": pa.string(),
        "threshold": pa.float32(),
        **dict.fromkeys(("yes_node", "no_node", "missing_node"), pa.int32()),
        **dict.fromkeys(("leaf", "gain", "cover"), pa.float64()),
    }
)


def serialize_model(
    machine: str, trees: Mapping[int, list[Node]], edges: np.ndarray
) -> pa.Table:
    """Serialize trained trees as one row of a model table, converting bin indices to thresholds."""

    def serialize_node(tree_id: int, node: Node) -> tuple:
        if node.feature is None:
            return (
                tree_id,
                node.number,
                None,
                None,
                None,
                None,
                None,
                node.leaf,
                None,
                node.cover,
            )
        yes, no = node.children
        split = (
            FEATURES[node.feature],
            edges[node.feature, node.last_bin],
            yes,
            no,
            yes if node.missing_is_yes else no,
        )
        return tree_id, node.number, *split, None, node.gain, node.cover

    nodes = [
        serialize_node(tree_id, node)
        for tree_id, tree_nodes in trees.items()
        for node in sorted(tree_nodes)
    ]
    return pa.table(
        {"machine": [machine], "nodes": pa.array([nodes], pa.list_(_STORED_NODE_TYPE))}
    )


class Forest:
    """Flat node arrays for any number of models, sorted by model, tree and node number.

    Built from (machine, nodes) rows. Each row holds complete trees or null, and a model may span multiple rows.
    Nodes reference each other by array index. A leaf has feature index -1 and points to itself.
    """

    def __init__(self, models: pa.Table | pa.RecordBatch):
        self.index: dict[str, int] = {}
        names = models["machine"].filter(models["nodes"].is_valid())
        row_model_ids = [
            self.index.setdefault(name, len(self.index)) for name in names.to_pylist()
        ]
        nodes = pc.list_flatten(models["nodes"])

        def field(name: str) -> np.ndarray:
            return (
                pc.struct_field(nodes, name).fill_null(0).to_numpy(zero_copy_only=False)
            )

        node_counts = (
            pc.list_value_length(models["nodes"])
            .drop_null()
            .to_numpy(zero_copy_only=False)
        )
        model_ids = np.repeat(np.array(row_model_ids, np.int32), node_counts)
        order = np.lexsort((field("node"), field("tree"), model_ids))
        self.model = model_ids[order]
        self.tree = field("tree")[order]
        self.number = field("node")[order]
        self.threshold = field("threshold")[order]
        self.leaf = field("leaf")[order]
        self.cover = field("cover")[order]
        feature_ids = pc.index_in(pc.struct_field(nodes, "feature"), pa.array(FEATURES))
        self.feature = feature_ids.fill_null(-1).to_numpy(zero_copy_only=False)[order]

        self.roots = np.flatnonzero(self.number == 0)
        self._first_root = np.searchsorted(
            self.model[self.roots], np.arange(len(self.index) + 2)
        )
        tree_key = np.cumsum(self.number == 0, dtype=np.int64) << 32
        keys = tree_key + self.number
        self.children = np.empty((len(order), 3), np.int32)
        for branch, child_field in enumerate(("yes_node", "no_node", "missing_node")):
            self.children[:, branch] = keys.searchsorted(
                tree_key + field(child_field)[order]
            )
        self.children[self.feature < 0] = np.flatnonzero(self.feature < 0)[:, None]

    def models_of(self, machines: pa.Array) -> np.ndarray:
        """Return each machine's model ID. Machines without a model get ``len(index)``, a sentinel with no trees."""
        encoded = pc.dictionary_encode(machines, null_encoding="encode")
        model_ids = [
            self.index.get(name, len(self.index))
            for name in encoded.dictionary.to_pylist()
        ]
        return np.array(model_ids, np.int64)[encoded.indices.to_numpy()]

    def names(self, models: np.ndarray) -> pa.Array:
        return pa.array(list(self.index), pa.string()).take(models)

    def starts(self, models: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with the root of every tree in its model."""
        offsets = self._first_root[models]
        tree_counts = self._first_root[models + 1] - offsets
        return (
            np.repeat(np.arange(len(models)), tree_counts),
            self.roots[concat_ranges(offsets, tree_counts)],
        )

    def steps(
        self, row_ids: np.ndarray, nodes: np.ndarray, features: np.ndarray
    ) -> Iterator[tuple]:
        """Traverse from each (row, node) pair to its leaf, yielding (pair, split, child) indices per level."""
        active = np.flatnonzero(self.feature[nodes] >= 0)
        splits = nodes[active]
        offsets = row_ids * len(FEATURES)
        while len(active):
            children = self._step(
                splits, features.take(offsets[active] + self.feature[splits])
            )
            yield active, splits, children
            non_leaf = np.flatnonzero(self.feature[children] >= 0)
            active = active[non_leaf]
            splits = children[non_leaf]

    def leaves(
        self, models: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with the leaf that it reaches in every tree of its model."""
        row_ids, leaf_nodes = self.starts(models)
        pairs, nodes, offsets = (
            np.arange(len(row_ids)),
            leaf_nodes,
            row_ids * len(FEATURES),
        )
        while len(pairs):
            feature_ids = self.feature.take(nodes)
            if np.count_nonzero(feature_ids >= 0) <= _SHARE_MOVING * len(pairs):
                leaf_nodes[pairs], active = nodes, np.flatnonzero(feature_ids >= 0)
                pairs, nodes, offsets, feature_ids = (
                    arr.take(active) for arr in (pairs, nodes, offsets, feature_ids)
                )
            nodes = self._step(nodes, features.take(offsets + feature_ids))
        return row_ids, leaf_nodes

    def levels(self) -> list[np.ndarray]:
        """Return the split nodes of all trees, grouped by depth starting at the roots."""
        levels, nodes = [], self.roots
        while len(splits := nodes[self.feature[nodes] >= 0]):
            levels.append(splits)
            nodes = self.children[splits, :MISSING].ravel()
        return levels

    def _step(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        branches = np.int8(NO) * (values >= self.threshold.take(nodes)) + np.int8(
            MISSING
        ) * np.isnan(values)
        return self.children.take(3 * nodes + branches).astype(np.intp)
