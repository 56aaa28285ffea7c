"""Connected components of tiles within one block of the map."""

import numpy as np

_ROW_STRIDE = 2**26
_FORWARD_NEIGHBOUR_OFFSETS = np.array(
    [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]
)


def merge_adjacent_tiles(
    x: np.ndarray, y: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each tile's component. Tiles are connected if they are adjacent or share a label."""
    unique_labels, label_idx = np.unique(labels, return_inverse=True)
    keys = x.astype(np.int64) * _ROW_STRIDE + y
    order = np.argsort(keys)
    neighbour_keys = keys[:, None] + _FORWARD_NEIGHBOUR_OFFSETS
    candidate_idx = order[
        np.minimum(np.searchsorted(keys[order], neighbour_keys), len(keys) - 1)
    ]
    tile, direction = np.nonzero(keys[candidate_idx] == neighbour_keys)
    left = label_idx[tile]
    right = label_idx[candidate_idx[tile, direction]]
    root = np.arange(len(unique_labels))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return unique_labels[root[label_idx]]
