"""Find word pairs at edit distance 1 by comparing dense tiles of code points.

Words are encoded in two padded matrices, one forward and one reversed. Two distinct words are one
edit apart if and only if the lengths of their common prefix and common suffix sum to at least the
length of the longer word minus one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymark.llm.arrays import lengths_to_bounds, flatten_bytes, concat_ranges

# Number of words per block. Each tile compares two blocks.
BLOCK_WORDS = 32

_TILES_PER_BATCH = 128
# Sentinel that is not a valid code point.
_PADDING = -1


def find_single_edit_pairs(
    words: pa.Array, groups: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of word pairs at edit distance 1: both row indices and the first mismatch offset.

    Each word must have ``length`` or ``length - 1`` code points, and every pair includes at least
    one full-length word. Only rows with the same id in ``groups`` are paired; ``groups`` must be
    sorted in ascending order.
    """
    block_size = min(BLOCK_WORDS, len(words))
    # Pad the last block with copies of the last row; these are masked out by row index below.
    rows = np.arange(-(-len(words) // block_size) * block_size).reshape(-1, block_size)
    clamped_rows = np.minimum(rows, len(words) - 1)
    forward, backward = (
        matrix[:, clamped_rows] for matrix in _build_code_point_matrices(words, length)
    )
    groups = groups[clamped_rows]
    is_full_length = forward[-1] != _PADDING

    blocks = np.arange(len(rows))
    tiles_per_block = np.searchsorted(groups[:, 0], groups[:, -1], "right") - blocks
    tiles = np.stack(
        [np.repeat(blocks, tiles_per_block), concat_ranges(blocks, tiles_per_block)]
    )
    for start in range(0, tiles.shape[1], _TILES_PER_BATCH):
        left, right = tiles[:, start : start + _TILES_PER_BATCH]
        candidate_mask = groups[left, :, None] == groups[right, None, :]
        candidate_mask &= (rows[left, :, None] < rows[right, None, :]) & (
            rows == clamped_rows
        )[right, None, :]
        candidate_mask &= is_full_length[left, :, None] | is_full_length[right, None, :]
        prefix, suffix = (
            _common_prefix_lengths(matrix, left, right, candidate_mask)
            for matrix in (forward, backward)
        )
        tile, row, column = np.nonzero(candidate_mask & (prefix + suffix >= length - 1))
        yield rows[left[tile], row], rows[right[tile], column], prefix[
            tile, row, column
        ]


def _build_code_point_matrices(
    words: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed matrices whose entry ``i, w`` is code point ``i`` of word ``w``."""
    text = flatten_bytes(words)[0].tobytes().decode()
    code_points = np.append(
        np.frombuffer(text.encode("utf-32-le"), np.int32), np.int32(_PADDING)
    )
    bounds = lengths_to_bounds(pc.utf8_length(words).to_numpy())
    offsets = np.arange(length)[:, None]
    in_bounds = offsets < np.diff(bounds)
    positions = bounds[:-1] + offsets, bounds[1:] - 1 - offsets
    return tuple(code_points[np.where(in_bounds, indices, -1)] for indices in positions)


def _common_prefix_lengths(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in code points, of each tile's candidate word pairs."""
    matching = candidate_mask.copy()
    lengths = np.zeros(candidate_mask.shape, np.min_scalar_type(2 * len(matrix)))
    for code_points in matrix:
        matching &= code_points[left, :, None] == code_points[right, None, :]
        if not matching.any():
            break
        lengths += matching
    return lengths
