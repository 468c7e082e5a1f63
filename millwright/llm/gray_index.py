"""A hierarchical index of 64-bit fingerprints for Hamming distance search.

Neighbours in Gray-code order differ in few of their leading bits. Fingerprints are sorted in that order, and the bits
shared by consecutive fingerprints are factored out into a parent node, level by level. A search accumulates the
distance as it descends and prunes a subtree once the maximum is exceeded (Tang, Yu, Aref, Malluhi and Ouzzani,
"Efficient processing of Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015).
"""

from typing import NamedTuple

import numpy as np

from millwright.llm.batches import expand_ranges
from millwright.llm.linking import merged

FANOUT = 4
_VISITS_PER_STEP = 2**15


class TreeLevel(NamedTuple):
    """The nodes of one tree level. The children of node `i` in the level above are at `offsets[i]:offsets[i + 1]`.

    Attributes:
        mask: The bits shared by all of a node's fingerprints, excluding those already covered by its parent.
        pattern: The values of the masked bits.
        first_leaf: The index of the node's first fingerprint in Gray-code order.
    """

    offsets: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected binary Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


def build_levels(codes: np.ndarray, tree_ids: np.ndarray) -> list[TreeLevel]:
    """Build the levels from the leaves up to the roots' children. Codes must be sorted by tree ID and Gray rank."""
    levels = []
    shared_bits = ~np.zeros_like(codes)
    first_leaf = np.arange(len(codes))
    while (np.diff(tree_ids) == 0).any():
        is_first_child = (
            np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
        ) % FANOUT == 0
        first_children = np.flatnonzero(is_first_child)
        parent = np.cumsum(is_first_child) - 1
        parent_shared_bits = np.bitwise_and.reduceat(
            shared_bits & ~(codes ^ codes[first_children][parent]), first_children
        )
        mask = shared_bits & ~parent_shared_bits[parent]
        levels.append(
            TreeLevel(
                np.append(first_children, len(tree_ids)), mask, codes & mask, first_leaf
            )
        )
        codes = codes[first_children]
        tree_ids = tree_ids[first_children]
        first_leaf = first_leaf[first_children]
        shared_bits = parent_shared_bits
    return levels


def build_spanning_forest(
    codes: np.ndarray, tree_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link codes within `max_distance` bits of each other in each tree and return a spanning forest as code pairs.

    Tree IDs must be consecutive from 0. Each code searches the preceding codes and skips subtrees that are already
    entirely in its component, which avoids most comparisons in a dense cluster of near-duplicates.
    """
    order = np.lexsort((gray_rank(codes), tree_ids))
    codes, tree_ids = codes[order], tree_ids[order]
    levels = build_levels(codes, tree_ids)
    roots = np.arange(len(codes))
    node_roots = _find_node_roots(levels, roots)
    stack = (
        [
            (
                len(levels) - 1,
                np.arange(len(codes)),
                tree_ids,
                np.zeros(len(codes), np.uint8),
            )
        ]
        if levels
        else []
    )
    while stack:
        height, *visits = stack.pop()
        if len(visits[0]) > _VISITS_PER_STEP:
            stack.append((height, *(array[_VISITS_PER_STEP:] for array in visits)))
        leaf, parent, distance = (array[:_VISITS_PER_STEP] for array in visits)

        level = levels[height]
        child_counts = level.offsets[parent + 1] - level.offsets[parent]
        node = expand_ranges(level.offsets[parent], child_counts)
        leaf = np.repeat(leaf, child_counts)
        level_distance = np.bitwise_count(
            (codes[leaf] & level.mask[node]) ^ level.pattern[node]
        )
        distance = np.repeat(distance, child_counts) + level_distance
        is_candidate = (
            (distance <= max_distance)
            & (level.first_leaf[node] < leaf)
            & (node_roots[height][node] != roots[leaf])
        )
        if not is_candidate.any():
            continue
        if height:
            stack.append(
                (
                    height - 1,
                    leaf[is_candidate],
                    node[is_candidate],
                    distance[is_candidate],
                )
            )
        else:
            roots = merged(roots, leaf[is_candidate], node[is_candidate])
            node_roots = _find_node_roots(levels, roots)
    is_linked = roots != np.arange(len(codes))
    return codes[is_linked], codes[roots[is_linked]]


def _find_node_roots(levels: list[TreeLevel], roots: np.ndarray) -> list[np.ndarray]:
    """Return, per level, the component root shared by each node's leaves, or -1 if they span several components."""
    node_roots = [roots]
    for level in levels[:-1]:
        min_root, max_root = (
            ufunc.reduceat(node_roots[-1], level.offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        node_roots.append(np.where(min_root == max_root, min_root, -1))
    return node_roots
