"""Links found by one task, reduced to a spanning forest."""

from __future__ import annotations

import numpy as np


class Forest:
    """Union-find over the rows of one task, fed with arrays of linked rows."""

    def __init__(self, rows: int) -> None:
        self.root = np.arange(rows)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of rows a[i] and b[i]."""
        root = self.root
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        while (apart := high != low).any():
            high, low = high[apart], low[apart]
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
            self.root = root
            high, low = np.maximum(root[high], root[low]), np.minimum(root[high], root[low])

    def links(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row joined to others, its name and that of its group's first row."""
        joined = self.root != np.arange(len(self.root))
        return names[joined], names[self.root[joined]]
