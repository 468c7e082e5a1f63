"""Reference implementation of connected components."""

from collections.abc import Sequence

import numpy as np


def reference_components(
    adjacency: np.ndarray, ids: Sequence[int | None]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component, given a symmetric adjacency matrix."""
    component_ids = {}
    for start in (node for node in range(len(ids)) if node not in component_ids):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(np.flatnonzero(adjacency[stack.pop()]).tolist()) - visited
            visited |= unvisited
            stack += unvisited
        component_ids |= dict.fromkeys(
            visited,
            min((ids[node] for node in visited if ids[node] is not None), default=None),
        )
    return [component_ids[node] for node in range(len(ids))]
