"""Decision trees stored as flat arrays of nodes, with the root at index 0.

A row goes to node ``left`` if its feature value is at most the threshold, and to ``left + 1`` otherwise. A leaf points
to itself and has an infinite threshold.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("left", "<i4"), ("threshold", "<f8"), ("value", "<f8")]
)

# For trees with at most this many nodes, comparing whole columns is faster than per-row traversal.
SMALL_TREE_NODES = 128

_DESCENT_STEPS_PER_BATCH = 4


def make_leaves(values: Sequence[float] | np.ndarray, start_id: int = 0) -> np.ndarray:
    """Create leaf nodes with the given values, numbered from ``start_id``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["left"], nodes["threshold"], nodes["value"] = (
        start_id + np.arange(len(values)),
        np.inf,
        values,
    )
    return nodes


def split_leaves(
    tree: np.ndarray,
    parents: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    child_values: np.ndarray,
) -> np.ndarray:
    """Return a new tree with the leaves in ``parents`` split. ``child_values`` interleaves left and right values."""
    new_tree = np.concatenate(
        [tree, make_leaves(child_values, len(tree))], dtype=NODE_DTYPE
    )
    new_tree["feature"][parents], new_tree["threshold"][parents] = features, thresholds
    new_tree["left"][parents] = len(tree) + 2 * np.arange(len(parents))
    return new_tree


def with_real_thresholds(tree: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a copy of the tree with each bin-index threshold replaced by the upper edge of that feature's bin."""
    tree, is_split = tree.copy(), np.isfinite(tree["threshold"])
    tree["threshold"][is_split] = edges[
        tree["feature"][is_split], tree["threshold"][is_split].astype(int)
    ]
    return tree


def pack_tree(tree: np.ndarray) -> bytes:
    """Serialise only the splits and leaf values needed for scoring, compressed to about a fifth of the tree's size."""
    is_split = tree["left"] != np.arange(len(tree))
    splits = tree[is_split]
    values = tree["value"][~is_split]
    columns = (
        is_split,
        np.diff(splits["left"], prepend=np.int32(0)),
        splits["feature"],
        splits["threshold"],
        values,
    )
    return zlib.compress(pickle.dumps(columns), level=4)


def unpacked(content: bytes) -> np.ndarray:
    """Deserialise the output of :func:`pack_tree`. Internal nodes get the value 0."""
    is_split, left_deltas, features, thresholds, values = pickle.loads(
        zlib.decompress(content)
    )
    tree = make_leaves(np.zeros(len(is_split)))
    split_ids = np.flatnonzero(is_split)
    tree["feature"][split_ids], tree["threshold"][split_ids] = features, thresholds
    tree["left"][split_ids], tree["value"][~is_split] = left_deltas.cumsum(), values
    return tree


def descend(
    tree: np.ndarray, features: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Return the leaf that each of ``rows`` reaches from ``node_ids``. ``features`` must be C- or F-contiguous."""
    row_stride, feature_stride = (
        (1, len(features)) if np.isfortran(features) else (features.shape[1], 1)
    )
    left = tree["left"].astype(np.intp)
    threshold = np.ascontiguousarray(tree["threshold"])
    flat = features.ravel("A")
    col_offsets = tree["feature"].astype(np.intp) * feature_stride
    node_ids = node_ids.copy()
    active = np.flatnonzero(left.take(node_ids) != node_ids)
    n_steps = 1
    while len(active):
        current = node_ids.take(active)
        row_offsets = rows.take(active) * row_stride
        # Leaves point to themselves, so finished rows only need to be filtered out every few steps.
        for _ in range(n_steps):
            current = left.take(current) + (
                flat.take(row_offsets + col_offsets.take(current))
                > threshold.take(current)
            )
        node_ids[active] = current
        active = active.compress(left.take(current) != current)
        n_steps = _DESCENT_STEPS_PER_BATCH
    return node_ids


def predict_leaves(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row. Small trees are fastest on a column-major matrix."""
    if len(tree) > SMALL_TREE_NODES:
        return descend(
            tree, features, np.arange(len(features)), np.zeros(len(features), np.intp)
        )
    # Compare bin indices as bytes; a float threshold would upcast the whole column first.
    node_ids = np.zeros(len(features), np.uint8)
    threshold_type = int if features.dtype == np.uint8 else np.float64
    for node_id, (feature, left, threshold, _) in enumerate(tree.tolist()):
        if left != node_id:
            child_offsets = (features[:, feature] > threshold_type(threshold)).view(
                np.uint8
            ) + (left - node_id)
            node_ids += (node_ids == node_id).view(np.uint8) * child_offsets
    return node_ids.astype(np.intp)


def summed_values(trees: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Return each row's leaf values summed over all trees."""
    features, total = np.asfortranarray(features), np.zeros(len(features))
    for tree in trees:
        total += tree["value"].take(predict_leaves(tree, features))
    return total


def split_features(tree: np.ndarray) -> np.ndarray:
    """Return the feature index of each internal node."""
    return tree["feature"][tree["left"] != np.arange(len(tree))]


def format_tree_lines(
    tree: np.ndarray, feature_names: Sequence[str], node_id: int = 0, indent: str = " "
) -> Iterator[str]:
    """Yield the tree as indented lines of text, with one ``If (<feature> <= <threshold>)`` line per split."""
    feature, left, threshold, value = tree[node_id].tolist()
    if left == node_id:
        yield f"{indent}Value: {value}"
        return
    yield f"{indent}If ({feature_names[feature]} <= {threshold})"
    yield from format_tree_lines(tree, feature_names, left, indent + " ")
    yield f"{indent}Else"
    yield from format_tree_lines(tree, feature_names, left + 1, indent + " ")
