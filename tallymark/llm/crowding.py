"""Downweight exact and near duplicates so that each cluster counts roughly as one text.

Texts are counted in a fixed-size hash table under several MinHash values of their word shingles.
Nearly every member of a duplicate cluster shares at least one value with most other members.
"""

import numpy as np

from tallymark.llm.arrays import mix64
from tallymark.llm.words import ngram_hashes

NUM_SIGNATURES = 4
NUM_SLOTS = 2**20
SHINGLE_WORDS = 8

_MINHASH_MULTIPLIERS = mix64(np.arange(1, NUM_SIGNATURES + 1, dtype=np.uint64)) | 1


def compute_signature_slots(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's slot, with one row per MinHash function. Texts without words use slot 0."""
    shingles, bounds = ngram_hashes(hashes, bounds, SHINGLE_WORDS, keep_short=True)
    slots = np.zeros((NUM_SIGNATURES, len(bounds) - 1), np.int64)
    has_words = np.diff(bounds) > 0
    for row, multiplier in zip(slots, _MINHASH_MULTIPLIERS):
        row[has_words] = (
            mix64(np.minimum.reduceat(shingles * multiplier, bounds[:-1][has_words]))
            % NUM_SLOTS
        )
    return slots


def slot_weights(slot_counts: np.ndarray) -> np.ndarray:
    """Return the per-text weight of each slot: 1, scaled down if its count exceeds the median."""
    median_count = max(float(np.median(slot_counts)), 1)
    return (median_count / np.maximum(slot_counts, median_count)).astype(np.float32)
