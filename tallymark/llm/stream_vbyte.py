"""Byte-aligned variable-length encoding of 32-bit integers, with lengths in a separate stream.

Each integer takes one to four little-endian *data* bytes. Each *control* byte stores the lengths of
four integers, two bits each, starting at the least significant bits. Because lengths are stored
separately from the data, a whole block can be decoded with branchless table lookups (Lemire, Kurz
and Rupp, "Stream VByte", 2018).
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables indexed by control byte: the lengths, offsets and bit masks of its four integers.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_TOTALS = _LENGTHS.sum(axis=1)
_MASKS = (256**_LENGTHS - 1).astype(np.uint32)
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(count: int) -> int:
    """How many control bytes describe ``count`` numbers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes."""
    padded = np.zeros(4 * count_control_bytes(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 256**length).view(np.uint8) for length in (1, 2, 3))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = np.compress(_USED_BYTES.take(control, axis=0).ravel(), padded.view(np.uint8))
    return control.tobytes(), data[: len(data) - len(padded) + len(values)].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    codes = np.frombuffer(control, np.uint8)
    totals = _TOTALS[codes]
    if len(codes) != count_control_bytes(count) or totals.sum() - 4 * len(
        codes
    ) + count != len(data):
        raise ValueError("the control bytes do not match the data bytes")
    starts = (np.cumsum(totals) - totals)[:, None] + _STARTS.take(codes, axis=0)
    uint32_view = np.ndarray(len(data) + 3, "<u4", data + bytes(6), strides=1)
    return (uint32_view[starts] & _MASKS.take(codes, axis=0)).ravel()[:count]
