"""Suffix array construction by bucket-pointer refinement.

Suffixes are first bucketed by their leading eight bytes, and each has a pointer to its bucket. A
bucket is refined by sorting it on the pointers of the suffixes at a given offset. Its pointers are
updated immediately, so subsequent buckets and all deeper passes sort on more selective keys
(Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007).
"""

import numpy as np

from tallymark.llm.arrays import view_byte_8grams, find_run_bounds

GRAM_BYTES = 8

# Approximate number of suffixes refined per sort. A batch always contains whole buckets.
_SORTED_AT_ONCE = 2**15


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by at least their first ``depth`` bytes; return the order and their buckets.

    Suffixes in the same bucket share a prefix of that length. Suffixes in adjacent buckets may
    share it too, because refined pointers can distinguish suffixes beyond ``depth``.
    """
    grams = view_byte_8grams(data).astype(np.uint64)
    order = np.argsort(grams)
    # A pointer is the end position of a bucket in the sort order; 0 marks the end of the data.
    pointers = np.zeros(len(data) + depth, np.uint32)

    def split_buckets(positions: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Create a bucket per run of equal keys and return the positions that are still tied."""
        run_bounds = find_run_bounds(sorted_keys)
        sizes = np.diff(run_bounds)
        pointers[order[positions]] = np.repeat(positions[run_bounds[1:] - 1] + 1, sizes)
        return positions[np.repeat(sizes > 1, sizes)]

    def refine(positions: np.ndarray, offset: int) -> np.ndarray:
        suffixes = order[positions]
        keys = pointers[suffixes].astype(np.uint64) << 32 | pointers[suffixes + offset]
        key_order = np.argsort(keys, kind="stable")
        order[positions] = suffixes[key_order]
        return split_buckets(positions, keys[key_order])

    def refine_all(batches: list[np.ndarray], offset: int) -> None:
        """Refine buckets recursively, doubling the common prefix length ``offset`` each pass."""
        if batches and offset < depth:
            refine_all(
                [refine(positions, offset) for positions in batches if len(positions)],
                2 * offset,
            )

    tied_positions = split_buckets(np.arange(len(data)), grams[order])
    bucket_ends = pointers[order[tied_positions[_SORTED_AT_ONCE::_SORTED_AT_ONCE]]]
    refine_all(
        np.split(tied_positions, np.searchsorted(tied_positions, bucket_ends)),
        GRAM_BYTES,
    )
    return order, pointers[: len(data)]


def find_repeated_windows(
    data: np.ndarray, is_window: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the ``is_window`` positions whose ``width`` bytes repeat an earlier window."""
    order, buckets = sort_suffixes(data, width)
    order = order[is_window[order]]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.diff(buckets[order]) != 0
    boundaries = np.flatnonzero(is_group_start)[1:]
    is_group_start[
        boundaries[
            _find_equal_windows(data, order[boundaries - 1], order[boundaries], width)
        ]
    ] = False
    is_repeated = is_window.copy()
    is_repeated[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    return is_repeated


def _find_equal_windows(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices where the ``width``-byte windows at ``left`` and ``right`` are equal."""
    grams = view_byte_8grams(data)
    matches = np.arange(len(left))
    for offset in gram_offsets(width):
        matches = matches[
            grams[left[matches] + offset] == grams[right[matches] + offset]
        ]
    return matches


def gram_offsets(width: int) -> list[int]:
    """Return the offsets of the fewest eight-byte grams that cover ``width`` bytes."""
    return [*range(0, width - GRAM_BYTES, GRAM_BYTES), width - GRAM_BYTES]
