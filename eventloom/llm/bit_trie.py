"""Hamming distance similarity joins over binary tries of 64-bit values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BATCH = 32_768


class BitTrie:
    """A compressed binary trie, most significant bit first. Every internal node has two children.

    ``values`` must be sorted, distinct and unsigned. Nodes ``0`` to ``n - 1`` are the leaves, and
    node ``n + i`` is the lowest common ancestor of leaves ``i`` and ``i + 1``. With
    ``wildcard_masks``, each leaf represents all values that match it on the bits outside its mask.
    """

    def __init__(self, values: np.ndarray, wildcard_masks: np.ndarray | None = None):
        num_leaves = len(values)
        leaves = np.arange(num_leaves)
        if wildcard_masks is None:
            wildcard_masks = np.zeros_like(values)
        adjacent_xor = values[:-1] ^ values[1:]
        suffix_masks = _fill_lower_bits(adjacent_xor)
        first = np.searchsorted(values, values[1:] & ~suffix_masks)
        last = np.searchsorted(values, values[1:] | suffix_masks, "right") - 1
        diff_masks = np.append(
            adjacent_xor | wildcard_masks[:-1] | wildcard_masks[1:], np.uint64(0)
        )
        varying_bits = np.bitwise_or.reduceat(
            diff_masks, np.column_stack([first, last]).ravel()
        )[::2]

        self._leaves = num_leaves
        self._value = np.concatenate([values, values[1:]])
        self._fixed = ~np.concatenate([wildcard_masks, varying_bits])
        self._height = np.concatenate(
            [np.zeros(num_leaves, np.uint8), np.bitwise_count(suffix_masks)]
        )
        self._root = int(self._height.argmax())
        self._children = self._link(
            np.concatenate([leaves, first]), np.concatenate([leaves, last])
        )

    def close_pairs(
        self, max_distance: int, other: BitTrie | None = None
    ) -> Iterator[np.ndarray]:
        """Yield leaf pairs from this trie and ``other`` within Hamming distance ``max_distance``.

        Without ``other``, performs a self-join that yields each pair once. Each batch has two
        rows: leaf indices in this trie and the indices of their matches.

        Nodes are traversed in pairs. Their differing fixed bits give a lower bound on the
        distance, and a pair is pruned as soon as that bound exceeds ``max_distance``. Depth-first
        traversal keeps the number of pending pairs small.
        """
        if other is None:
            other = self
            stack = [self._children[self._leaves :].T]
        else:
            stack = [np.array([[self._root], [other._root]])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            left, right = pairs
            diff_bits = self._value[left] ^ other._value[right]
            min_distance = np.bitwise_count(
                diff_bits & self._fixed[left] & other._fixed[right]
            )
            pairs = pairs.compress(min_distance <= max_distance, axis=1)
            if not pairs.size:
                continue
            left_height = self._height[pairs[0]]
            right_height = other._height[pairs[1]]
            is_leaf_pair = (left_height | right_height) == 0
            if is_leaf_pair.any():
                yield pairs.compress(is_leaf_pair, axis=1)
            expand_right = left_height < right_height
            child_pairs = (
                self._descend(
                    pairs.compress(~(is_leaf_pair | expand_right), axis=1), 0
                ),
                other._descend(pairs.compress(expand_right, axis=1), 1),
            )
            stack.append(np.concatenate(child_pairs, axis=1))

    def _descend(self, pairs: np.ndarray, side: int) -> np.ndarray:
        """Expand each pair into two, one for each child of its node on ``side``."""
        child_pairs = pairs.repeat(2, axis=1)
        child_pairs[side] = self._children.take(pairs[side], axis=0).ravel()
        return child_pairs

    def _link(self, first_leaf: np.ndarray, last_leaf: np.ndarray) -> np.ndarray:
        """Build the array of child indices for each internal node.

        A node's parent is the lower of the two internal nodes adjacent to its leaf range.
        """
        boundary_heights = np.pad(self._height[self._leaves :], 1, constant_values=255)
        is_right_child = boundary_heights[first_leaf] < boundary_heights[last_leaf + 1]
        parent = self._leaves + np.where(is_right_child, first_leaf - 1, last_leaf)
        nodes = np.delete(np.arange(len(first_leaf)), self._root)
        children = np.zeros((len(first_leaf), 2), np.intp)
        children[parent[nodes], is_right_child[nodes].astype(np.intp)] = nodes
        return children


def _fill_lower_bits(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return values
