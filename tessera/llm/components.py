"""Connected components of links that fit in one task."""

from __future__ import annotations

import numpy as np


def local_components(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links and the smallest node each one reaches through them."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[: len(left)], index[len(left) :]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        for ends in (a, b, before[a], before[b]):
            np.minimum.at(label, ends, low)
        label = label[label]
        if np.array_equal(label, before):
            return nodes, nodes[label]
