"""Approximate Jaccard join using MinHash LSH banding (Broder, 1997).

A set's buckets depend only on its own tokens and are computed in the pass that deduplicates sets,
so the vocabulary is never counted, joined or sorted. Every candidate is verified exactly: false
negatives are possible, false positives are not, and whether a pair is found depends on no other row.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, size, transform, xxhash64

from tallymark.functions.sets import build_set_bitmap
from tallymark.operators import similarity
from tallymark.operators.prefixes import generate_candidate_pairs
from tallymark.runtime.scratch import materialize
from tallymark.validation import require_positive_int, require_threshold


def approx_jaccard_join(
    left: DataFrame, right: DataFrame, threshold: float, **options: float
) -> DataFrame:
    """Run :func:`approx_jaccard_join_sides` on two DataFrames with columns ``rid, tokens``."""
    return approx_jaccard_join_sides(
        similarity.union_sides(left, right), threshold, **options
    )


def approx_jaccard_join_sides(
    records: DataFrame, threshold: float, miss_rate: float = 0.03, most_hashes: int = 48
) -> DataFrame:
    """Return ``rid1, rid2, sim`` for nearly all matching pairs. The result is deterministic.

    A pair exactly at the threshold is missed with probability ``miss_rate``. More similar pairs are
    missed far less often, and identical sets never. Raising ``most_hashes`` reduces spurious bucket
    collisions, which is worthwhile for very large datasets.
    """
    n_bands, band_size = choose_lsh_bands(
        require_threshold(threshold), miss_rate, most_hashes
    )
    tokens = col("tokens")
    signature_cols = {
        "buckets": _hash_bands(tokens, n_bands, band_size),
        "bitmap": build_set_bitmap(tokens),
    }
    sets = materialize(
        similarity.aggregate_distinct_sets(records).withColumns(
            signature_cols | {"n": size(tokens)}
        )
    )
    postings = sets.select(
        "side", "rid", "n", "bitmap", explode("buckets").alias("token")
    )
    candidates = generate_candidate_pairs(*similarity.split_sides(postings), threshold)
    matches = similarity.verify_candidates(
        candidates, *similarity.split_sides(sets), threshold
    )
    return similarity.expand_cross_side_pairs(matches, records, sets).select(
        "rid1", "rid2", "sim"
    )


def choose_lsh_bands(
    threshold: float, miss_rate: float, most_hashes: int
) -> tuple[int, int]:
    """Return the number of bands and hashes per band needed to satisfy ``miss_rate``.

    Uses the largest band size that fits within ``most_hashes``, or one hash per band if none fits.
    """
    if not 0 < miss_rate < 1:
        raise ValueError(f"the miss rate must lie between 0 and 1, not {miss_rate!r}")
    if threshold == 1:
        return 1, require_positive_int("most_hashes", most_hashes)

    def count_required_bands(band_size: int) -> int:
        return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_size)))

    band_size = 1
    while count_required_bands(band_size + 1) * (band_size + 1) <= most_hashes:
        band_size += 1
    return count_required_bands(band_size), band_size


def _hash_bands(tokens: Column, n_bands: int, band_size: int) -> Column:
    """Hash each band's MinHash values into a bucket key. An empty set yields no keys."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(n_bands, band_size), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_bucket_keys(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
        sizes = hashed_sets.value_lengths().to_numpy()
        starts = (sizes.cumsum() - sizes)[sizes > 0]
        bucket_keys = np.zeros((n_bands, len(starts)), np.uint64)
        for band_keys, band_multipliers in zip(bucket_keys, multipliers):
            for multiplier in band_multipliers:
                band_keys += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = pa.array(np.append(0, n_bands * (sizes > 0).cumsum()), pa.int32())
        return pa.ListArray.from_arrays(offsets, bucket_keys.T.ravel().view(np.int64))

    return compute_bucket_keys(transform(tokens, lambda token: xxhash64(token)))
