"""Build each document's set of word shingles, ordered by document frequency.

A *singleton* shingle occurs in only one document and can never be part of an intersection. Only the
number of singletons is retained, which leaves most documents with an empty shingle list.

All shingles are counted as packed 32-bit keys within buckets. Shingles whose keys collide are
counted together. This overestimates their frequency but causes no false negatives, since prefix
filtering is exact for any ordering shared by all documents.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallymark.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    find_key_indices,
    bounds_to_row_indices,
    row_sums,
    find_run_bounds,
    tally,
)
from tallymark.llm.documents import partition_into_blocks
from tallymark.llm.tasks import Columns, map_group_pairs, map_groups
from tallymark.llm.words import ngram_hashes, split_words

# Bitmap size in 64-bit words. Each shared shingle toggles one bit.
BITMAP_WORDS = 4

# Counts are log-quantized to one byte for the shuffle, with this many levels per doubling.
# Level 0 marks a singleton.
_LEVELS_PER_DOUBLING = 6


def build_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``doc_id, row_key, size, digest, shared, bitmap, commonness`` for every row.

    Identical sets have the same ``digest``. ``shared`` lists the non-singleton shingles, rarest
    first, and is empty if there are too few to reach the similarity ``threshold`` with any other
    set. ``commonness`` increases with the mean log document frequency of the shingles.
    """
    blocks, n_blocks = partition_into_blocks(docs, block_bytes=block_bytes)
    n_buckets = math.ceil(n_blocks / 2)
    count_shingles = partial(_count_block_shingles, words, n_buckets)
    counts = map_groups(
        blocks,
        "block",
        count_shingles,
        "bucket int, block int, keys binary, counts binary",
    )
    levels = map_groups(
        counts,
        "bucket",
        _aggregate_bucket_counts,
        "bucket int, block int, levels binary",
    )
    order_shingles = partial(_order_by_rarity, words, n_buckets, threshold)
    schema = """doc_id long, row_key long, size long, digest binary, shared array<long>,
        bitmap array<long>, commonness double"""
    return map_group_pairs(blocks, levels, "block", order_shingles, schema)


def _hash_distinct_shingles(
    texts: pa.ChunkedArray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their row bounds."""
    tokens = split_words(texts)
    shingles, bounds = ngram_hashes(
        tokens.hashes(), tokens.bounds, words, keep_short=True
    )
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    run_starts = find_run_bounds(shingles, bounds_to_row_indices(bounds))[:-1]
    return shingles[run_starts], np.searchsorted(run_starts, bounds)


def _make_bucket_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket id into the high 32 bits and the in-bucket key into the low 32 bits."""
    return ((shingles >> 32) * n_buckets) >> 32 << 32 | shingles & 0xFFFFFFFF


def _count_block_shingles(words: int, n_buckets: int, block: pa.Table) -> Columns:
    keys, counts = tally(
        _make_bucket_keys(_hash_distinct_shingles(block["text"], words)[0], n_buckets)
    )
    bucket_bounds = find_run_bounds(keys >> 32)
    return {
        "bucket": keys[bucket_bounds[:-1]] >> 32,
        "block": pa.repeat(block["block"][0], len(bucket_bounds) - 1),
        "keys": to_binary_array(keys.astype(np.uint32), bucket_bounds),
        "counts": to_binary_array(counts.astype(np.uint32), bucket_bounds),
    }


def _aggregate_bucket_counts(bucket: pa.Table) -> Columns:
    """Sum counts across blocks and return each block's frequency levels in its input key order."""
    keys, byte_bounds = flatten_bytes(bucket["keys"])
    codes = pa.array(keys.view(np.uint32)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, flatten_bytes(bucket["counts"])[0].view(np.uint32))
    levels = np.minimum(_LEVELS_PER_DOUBLING * np.log2(totals), 255).astype(np.uint8)
    block_levels = to_binary_array(levels[codes], byte_bounds // 4)
    return {
        "bucket": bucket["bucket"],
        "block": bucket["block"],
        "levels": block_levels,
    }


def _order_by_rarity(
    words: int, n_buckets: int, threshold: Fraction, block: pa.Table, answers: pa.Table
) -> Columns:
    shingles, bounds = _hash_distinct_shingles(block["text"], words)
    keys = _make_bucket_keys(shingles, n_buckets)
    sizes = np.diff(bounds)
    levels = flatten_bytes(answers.sort_by("bucket")["levels"])[0]
    key_indices = find_key_indices(tally(keys)[0][levels > 0], keys)
    n_shared = row_sums(key_indices >= 0, bounds)
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0

    is_retained = (key_indices >= 0) & np.repeat(n_shared > 0, sizes)
    list_bounds = lengths_to_bounds(n_shared)
    levels = levels[levels > 0][key_indices[is_retained]]
    sort_keys = bounds_to_row_indices(list_bounds) << 8 | levels
    shared = shingles[is_retained][np.argsort(sort_keys, kind="stable")].view(np.int64)
    bitmaps = np.zeros((len(sizes), BITMAP_WORDS), np.int64)
    bitmap_indices = (
        bounds_to_row_indices(list_bounds) * BITMAP_WORDS + (shared >> 6) % BITMAP_WORDS
    )
    np.bitwise_xor.at(bitmaps.ravel(), bitmap_indices, 1 << (shared & 63))
    offsets = bounds.tolist()
    return {
        "doc_id": block["doc_id"],
        "row_key": block["row_key"],
        "size": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in zip(offsets, offsets[1:])
        ],
        "shared": to_list_array(shared, list_bounds),
        "bitmap": to_list_array(bitmaps.ravel(), np.arange(len(bounds)) * BITMAP_WORDS),
        "commonness": row_sums(levels, list_bounds) / np.maximum(sizes, 1),
    }
