"""Tests that packing preserves tokens, follows the sum-of-squares rule and needs little padding."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymark.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_sum_of_squares,
)
from tests.helpers import make_df
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = plain.token_ids(text, 2)
        ends = range(len(ids), 0, -capacity)[::-1]
        for index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, index, start, end - start, plain.crc32(ids[start:end]), ids[
                start:end
            ]


def validate_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) <= capacity
    return sequences


def test_edge_case_rows_are_split_and_packed_contiguously(spark):
    packed = pack_documents(make_edge_case_df(spark), 256, 2, lot_pieces=500)
    pieces = packed.collect()
    assert sort_rows(piece[:6] for piece in pieces) == sort_rows(
        expected_pieces(make_edge_case_rows(), 256)
    )
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert assembled == validate_sequences(pieces, 256)


@pytest.mark.parametrize(
    "n_ids, lengths", [(7, [7]), (8, [8]), (9, [1, 8]), (16, [8, 8])]
)
def test_splits_only_documents_exceeding_capacity(spark, n_ids, lengths):
    docs = make_df(spark, [(1, " a" * (n_ids - 1))], TEXTS_SCHEMA)
    assert [
        piece.length for piece in sorted(pack_documents(docs, 8, 2).collect())
    ] == lengths


def test_sequence_count_is_near_lower_bound_with_multiple_batches(spark):
    rng = random.Random(1)
    docs = make_df(
        spark,
        [(n, prose(rng, rng.randrange(1, 40))) for n in range(3000)],
        TEXTS_SCHEMA,
    )
    sequences = validate_sequences(
        pack_documents(docs, 128, 2, lot_pieces=1000).collect(), 128
    )
    assert len(sequences) <= 1.01 * math.ceil(sum(map(len, sequences.values())) / 128)


def test_assigns_each_piece_to_open_sequence_with_minimum_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths = np.random.default_rng(0).integers(1, 21, 600)
    gaps = {}
    for length, sequence in zip(lengths, pack_sum_of_squares(lengths, 20)[0]):
        candidates = {
            seq_id: gap - length for seq_id, gap in gaps.items() if gap >= length
        }
        costs = {
            seq_id: sum_of_squares(gaps | {seq_id: remaining})
            for seq_id, remaining in candidates.items()
        }
        assert (
            costs[sequence] == min(costs.values())
            if candidates
            else sequence not in gaps
        )
        gaps[sequence] = gaps.get(sequence, 20) - length


def test_empty_input(spark):
    assert pack_documents(make_df(spark, [], TEXTS_SCHEMA), 8, 2).collect() == []
