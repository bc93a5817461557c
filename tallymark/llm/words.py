"""Vectorized word splitting for batches of texts, with no per-word Python overhead.

Operators identify words and word n-grams by their 64-bit hashes.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import translate

from tallymark.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""

# Lookup tables from byte value to character class. A word is a run of bytes of one nonzero class.
BY_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
BY_PUNCTUATION = bytes(
    2 if byte in PUNCTUATION else BY_WHITESPACE[byte] for byte in range(256)
)
BY_ALPHANUMERICS = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
# Regex matching the words that ``BY_ALPHANUMERICS`` yields.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The equivalent regex for text that has not been lower-cased.
CASED_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Longer strings are rare and are hashed one at a time.
_SHORT_BYTES = 32


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch; ``bounds`` delimits the words of each text."""

    raw: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.raw, self.starts, self.lengths)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        lengths = self.lengths[indices]
        data = np.frombuffer(self.raw, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        return to_binary_array(data, lengths_to_bounds(lengths)).view(pa.string())


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Upper-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def split_words(
    texts: pa.Array, class_table: bytes = BY_WHITESPACE, *, lower: bool = True
) -> WordSpans:
    """Split each text into words, lower-casing ASCII letters unless ``lower`` is false."""
    data, text_bounds = flatten_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    byte_classes = np.frombuffer(b"\0" + raw.translate(class_table) + b"\0", np.uint8)
    is_boundary = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0))
    ends = np.flatnonzero(is_boundary & (byte_classes[:-1] != 0))
    return WordSpans(raw, starts, ends - starts, np.searchsorted(starts, text_bounds))


def hash_strings(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each given byte range of ``raw``."""
    blocks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=1)
    hashes = mix64(
        blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending]) + block
        pending = pending[remaining_bytes > 8]
    spans = zip(starts[pending].tolist(), (starts[pending] + lengths[pending]).tolist())
    digests = (xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in spans)
    hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
    return mix64(hashes)


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int, *, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram within each text, and the per-text bounds.

    With ``keep_short``, a text of 1 to ``n - 1`` words yields a single n-gram of all its words.
    """
    lengths = np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    grams = hashes
    for offset in range(1, n):
        extended_grams = mix64(grams) + padded[offset : offset + len(hashes)]
        short_text_starts = bounds[:-1][(lengths > 0) & (lengths <= offset)]
        extended_grams[short_text_starts] = grams[short_text_starts]
        grams = extended_grams
    counts = np.maximum(lengths - n + 1, (lengths > 0) if keep_short else 0)
    return mix64(grams[concat_ranges(bounds[:-1], counts)]), lengths_to_bounds(counts)


def byte_membership_mask(raw: bytes, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes of ``raw`` that are in ``byte_values``."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return np.frombuffer(raw.translate(table.tobytes()), bool)
