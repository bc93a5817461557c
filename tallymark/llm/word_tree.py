"""Word tree for hierarchical softmax, so a model normalises over a few dozen siblings at a time.

Nodes are numbered level by level from the leaves up, and each run of ``BRANCHING_FACTOR`` nodes is
a sibling group. The most frequent words each have a dedicated leaf, ordered by word shape so that
siblings are similar. The last leaves of every group are shared: any other word is hashed, on the
whole word, to a shared leaf among the words of the same shape.
"""

import numpy as np

from tallymark.llm.arrays import lengths_to_bounds

BRANCHING_FACTOR = 40
DEDICATED_LEAVES = 30
SHARED_LEAVES = BRANCHING_FACTOR - DEDICATED_LEAVES


def own_leaves(n_words: int) -> np.ndarray:
    """Return the dedicated leaf indices for ``n_words`` words, in order."""
    group, position = np.divmod(np.arange(n_words), DEDICATED_LEAVES)
    return group * BRANCHING_FACTOR + position


def count_leaves(n_words: int) -> int:
    """Return the number of leaves for ``n_words`` words, including shared and unused leaves."""
    return -(-n_words // DEDICATED_LEAVES) * BRANCHING_FACTOR


def assign_shared_leaves(
    vocab_shapes: np.ndarray, hashes: np.ndarray, shapes: np.ndarray
) -> np.ndarray:
    """Map out-of-vocabulary words to shared leaves. ``vocab_shapes`` must be sorted ascending."""
    start, end = (
        np.searchsorted(vocab_shapes, shapes, side) for side in ("left", "right")
    )
    similar_word = np.minimum(
        start + hashes % np.maximum(end - start, 1), len(vocab_shapes) - 1
    )
    return (
        similar_word // DEDICATED_LEAVES * BRANCHING_FACTOR
        + DEDICATED_LEAVES
        + (hashes >> 32) % SHARED_LEAVES
    )


class WordTree:
    """Tree over weighted leaves. ``shares`` holds the weights normalised per sibling group."""

    def __init__(self, leaf_weights: np.ndarray):
        levels = [leaf_weights.reshape(-1, BRANCHING_FACTOR)]
        while len(levels[-1]) > 1:
            parent_weights = levels[-1].sum(axis=1)
            levels.append(
                np.pad(
                    parent_weights, (0, -len(parent_weights) % BRANCHING_FACTOR)
                ).reshape(-1, BRANCHING_FACTOR)
            )
        sibling_groups = np.concatenate(levels)
        self.shares = sibling_groups / sibling_groups.sum(axis=1, keepdims=True)
        self.n_nodes = sibling_groups.size
        self._level_starts = lengths_to_bounds([level.size for level in levels])[
            :-1
        ].tolist()

    def paths(self, leaves: np.ndarray) -> np.ndarray:
        """Return an array whose row ``i`` holds the ancestor ``i`` levels above each leaf."""
        leaves, starts = leaves.astype(np.intp), enumerate(self._level_starts)
        return np.stack(
            [start + leaves // BRANCHING_FACTOR**level for level, start in starts]
        )

    def parents(self, leaves: np.ndarray) -> np.ndarray:
        """Return the parent of each leaf, or the leaf itself if the tree has a single level."""
        leaves = leaves.astype(np.int32)
        return (
            self._level_starts[1] + leaves // BRANCHING_FACTOR
            if self._level_starts[1:]
            else leaves
        )
