"""NumPy helpers for ragged arrays, stored as flat values plus row offsets (``bounds``)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(bounds) - 1, {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, int)
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` in ascending order and their counts."""
    sorted_keys = np.sort(keys)
    run_bounds = find_run_bounds(sorted_keys)
    return sorted_keys[run_bounds[:-1]], np.diff(run_bounds)


def count_keys_per_row(
    keys: np.ndarray, bounds: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's :func:`tally` and the result's bounds. Keys must be below ``n_keys``."""
    key_bits = int(n_keys).bit_length()
    row_prefixes = np.arange(len(bounds)) << key_bits
    packed_keys, counts = tally(np.repeat(row_prefixes[:-1], np.diff(bounds)) | keys)
    return (
        packed_keys & (1 << key_bits) - 1,
        counts,
        np.searchsorted(packed_keys, row_prefixes),
    )


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of true values within a row."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    is_true_run = mask[run_bounds[:-1]]
    return run_bounds[:-1][is_true_run], np.diff(run_bounds)[is_true_run]


def positions_to_rows(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the row index for each of the flat ``positions``."""
    return np.searchsorted(bounds, positions, "right") - 1


def find_key_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the distinct ``keys``, or -1 if it is missing."""
    return pc.index_in(queries, value_set=pa.array(keys)).fill_null(-1).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def view_byte_8grams(data: np.ndarray) -> np.ndarray:
    """View the 8 bytes at each position as a big-endian integer, preserving lexicographic order."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row bounds of a string or binary array, treating null as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_binary()).combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the elements of each row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_span_array(
    starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Convert sorted flat spans to per-row lists of ``start, length`` with row-relative starts."""
    relative_starts = starts - bounds[positions_to_rows(starts, bounds)]
    spans = pa.StructArray.from_arrays([relative_starts, lengths], ["start", "length"])
    return to_list_array(spans, np.searchsorted(starts, bounds))
