"""Shuffle volume tests for set overlap counting, using long synthetic IDs."""

import math
import random

from tallymark.operators.overlap import find_overlapping_sets
from tests.helpers import make_df, collect_sorted

ID_BYTES = 1000


def test_pairs_below_min_overlap_are_shuffled_without_ids(spark, shuffled):
    rng = random.Random(0)
    ids = sorted(rng.randbytes(ID_BYTES // 2).hex() for _ in range(300))
    rows = [
        (set_id, member) for i, set_id in enumerate(ids) for member in (-1, -2, i // 2)
    ]
    with shuffled() as metrics:
        actual = collect_sorted(
            find_overlapping_sets(
                make_df(spark, rows, "id string, member int"), min_common=3
            )
        )
    assert actual == [(*pair, 3, 3, 3, 3) for pair in zip(ids[::2], ids[1::2])]
    assert metrics.bytes < math.comb(len(ids), 2) * ID_BYTES / 8
