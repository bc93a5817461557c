"""Hashed bag-of-n-grams models and likelihood-ratio scoring of texts.

The features are words and punctuation, stems of long words, and word bigrams. There are three
models, each a vector of counts: the *raw* corpus, *target* text and *unwanted* text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    tally,
)
from tallymark.llm.words import (
    BY_PUNCTUATION,
    WordSpans,
    hash_strings,
    ngram_hashes,
    split_words,
)

# Unigrams (including stems) and bigrams are hashed into separate spaces of this many bits.
BUCKET_BITS = 19
NUM_BUCKETS = 2 * 2**BUCKET_BITS
# Byte lengths of the prefixes used as stems, so that the models generalize across word forms.
STEM_BYTES = (4, 6, 8)
# After this many tokens that only repeat one or two tokens, further repeats all map to a single
# repetition feature, regardless of the word.
REPETITION_THRESHOLD = 5
# Additive smoothing for a bucket's target count and its expected count under the raw model.
SMOOTHING = 0.1
# The prior probability that a word is indicative of unwanted text, and how many times more often
# unwanted text uses such a word.
DISCRIMINATIVE_PRIOR = 1e-4
DISCRIMINATIVE_FACTOR = 200
# Cap on an n-gram's count per unwanted text, so one repetitive text cannot make it discriminative.
MAX_PENALTY = 2

RAW, TARGET, UNWANTED = range(3)


@dataclass(frozen=True)
class NgramBags:
    """Sparse n-gram counts: each text's distinct ``buckets`` and ``counts``, split by ``bounds``."""

    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def per_bucket(self, per_text: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its buckets."""
        return np.repeat(per_text, np.diff(self.bounds))


def split_tokens(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Split texts into words and punctuation runs, and return their spans and hashes."""
    words = split_words(texts, BY_PUNCTUATION)
    return words, words.hashes()


def build_ngram_bags(words: WordSpans, hashes: np.ndarray) -> NgramBags:
    """Count the hashed n-grams of each text from the output of :func:`split_tokens`."""
    hashes = np.where(_find_repetitions(hashes, words.bounds), np.uint64(1), hashes)
    unigrams = [
        (hashes, words.bounds),
        *(_hash_stems(words, size) for size in STEM_BYTES),
    ]
    features_by_order = [unigrams, [ngram_hashes(hashes, words.bounds, 2)]]
    keys = [
        (2 * bounds_to_row_indices(bounds) + order) << BUCKET_BITS
        | (ngrams >> 64 - BUCKET_BITS).view(int)
        for order, features in enumerate(features_by_order)
        for ngrams, bounds in features
    ]
    distinct_keys, counts = tally(np.concatenate(keys))
    bounds = np.searchsorted(distinct_keys, NUM_BUCKETS * np.arange(len(words.bounds)))
    return NgramBags(distinct_keys & NUM_BUCKETS - 1, counts.astype(np.float32), bounds)


def add_counts(
    models: np.ndarray, bags: NgramBags, weights: np.ndarray, labels: np.ndarray
) -> None:
    """Add each text's weighted counts to the raw model and to the model for its label, in place."""
    for model, contributions in zip(
        models, _compute_contributions(bags, weights, labels)
    ):
        np.add.at(model, bags.buckets, contributions.astype(model.dtype))


def _compute_contributions(
    bags: NgramBags, weights: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the weighted count that each bucket of each text adds to each of the three models."""
    return [
        bags.counts * bags.per_bucket(weights),
        bags.counts * bags.per_bucket(weights * (labels == TARGET)),
        np.minimum(bags.counts, MAX_PENALTY)
        * bags.per_bucket(weights * (labels == UNWANTED)),
    ]


class LikelihoodRatioScorer:
    """Scores texts the models were fitted on, leaving out each text's own labelled counts."""

    def __init__(self, models: np.ndarray):
        self._models = models.astype(np.float32)
        self._totals = models.sum(axis=1).tolist()
        # Normalization constant that makes the smoothed target probabilities sum to 1.
        mass = np.einsum(
            "b,b", models[RAW], self._contrast(models[TARGET], models[RAW])
        )
        self._normaliser = float(mass / self._totals[RAW]) if mass else 1.0

    def mean_logs(
        self, bags: NgramBags, weights: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean log ratio per n-gram, for target/raw and for target/unwanted."""
        raw, target, unwanted = (model[bags.buckets] for model in self._models)
        _, own_target, own_unwanted = _compute_contributions(bags, weights, labels)
        target = np.maximum(target - own_target, 0)
        unwanted = np.maximum(unwanted - own_unwanted, 0)
        raw_log_ratio = np.log(self._contrast(target, raw) / self._normaliser)
        log_ratios = raw_log_ratio, self._against_unwanted(target, unwanted)
        n_ngrams = np.maximum(row_sums(bags.counts, bags.bounds), 1)
        return tuple(
            row_sums(bags.counts * log_ratio, bags.bounds) / n_ngrams
            for log_ratio in log_ratios
        )

    def _contrast(self, target: np.ndarray, raw: np.ndarray) -> np.ndarray:
        expected = raw * (self._totals[TARGET] / (self._totals[RAW] or 1))
        return (target + SMOOTHING) / (expected + SMOOTHING)

    def _against_unwanted(self, target: np.ndarray, unwanted: np.ndarray) -> np.ndarray:
        """Return the log ratio of target to unwanted for each bucket.

        Unwanted text is modelled as target text in which a few *discriminative* n-grams are much
        more frequent. Toxic text is otherwise fluent, and noise from the other n-grams would swamp
        the signal. Each log ratio is therefore weighted by the posterior probability that its
        bucket is discriminative.
        """
        if not self._totals[TARGET] or not self._totals[UNWANTED]:
            return np.zeros_like(target)
        unwanted_share = self._totals[UNWANTED] / (
            self._totals[TARGET] + self._totals[UNWANTED]
        )
        log_factor, log_inflation = np.log(
            [DISCRIMINATIVE_FACTOR, 1 + unwanted_share * (DISCRIMINATIVE_FACTOR - 1)]
        ).tolist()
        log_odds = (
            unwanted * log_factor
            - (target + unwanted) * log_inflation
            + float(np.log(DISCRIMINATIVE_PRIOR))
        )
        return -log_factor * (0.5 + 0.5 * np.tanh(log_odds / 2))


def _find_repetitions(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    matches_lag2 = np.zeros(len(hashes), bool)
    matches_lag2[2:] = hashes[2:] == hashes[:-2]
    is_repetition = matches_lag2.copy()
    for lag in range(1, REPETITION_THRESHOLD - 1):
        is_repetition[lag:] &= matches_lag2[:-lag]
    is_repetition[
        concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), REPETITION_THRESHOLD))
    ] = False
    return is_repetition


def _hash_stems(words: WordSpans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the first ``size`` bytes of each longer word; return the hashes and per-text bounds."""
    has_stem = words.lengths > size
    starts = words.starts[has_stem]
    hashes = hash_strings(words.raw, starts, np.full(len(starts), size))
    return mix64(hashes), lengths_to_bounds(row_sums(has_stem, words.bounds))
