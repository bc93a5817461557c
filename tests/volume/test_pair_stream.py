"""Shuffle volume tests for the streaming Jaccard join, using synthetic records."""

import random

import pyarrow.parquet as pq

from tallymark.incremental import pairs
from tallymark.sources.store import Store
from tallymark.sources.tables import SCHEMAS
from tallymark.streaming import streams
from tests.helpers import make_arrow_table, collect_sorted


def test_batch_does_not_shuffle_previous_batches(spark, tmp_path, shuffled):
    input_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    input_dir.mkdir()

    def ingest_batch(side, rids):
        rows = [(rid, side, [f"t{rid}-{i}" for i in range(10)]) for rid in rids]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["token_sets"]), input_dir / f"{side}.parquet"
        )
        streams.jaccard_join(spark, str(input_dir), store_path, 0.6).awaitTermination()

    ingest_batch(2, range(8000))
    with shuffled() as metrics:
        ingest_batch(1, range(40))
    pairs_df = Store(spark, store_path).read(pairs.SIMILAR_PAIRS)
    assert collect_sorted(pairs_df) == [(rid, rid, 1) for rid in range(40)]
    assert metrics.rows < 8000


def test_large_batch_shuffles_prefixes_instead_of_all_tokens(spark, tmp_path, shuffled):
    input_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    input_dir.mkdir()
    vocabulary = [f"t{i}" for i in range(1000)]

    def ingest_batch(side, rids):
        rows = [(rid, side, random.Random(rid).sample(vocabulary, 20)) for rid in rids]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["token_sets"]), input_dir / f"{side}.parquet"
        )
        streams.jaccard_join(spark, str(input_dir), store_path, 0.6).awaitTermination()

    ingest_batch(2, range(8000))
    with shuffled() as metrics:
        ingest_batch(1, range(7960, 15960))
    pairs_df = Store(spark, store_path).read(pairs.SIMILAR_PAIRS)
    assert collect_sorted(pairs_df) == [(rid, rid, 1) for rid in range(7960, 8000)]
    assert metrics.rows < 2 * 20 * 8000
