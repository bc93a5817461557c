"""Tests for token file round trips, ordering and corruption detection."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import stream_vbyte
from tallymark.llm.token_files import read_token_files, unpack_block, write_token_files
from tests.helpers import make_df
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
)

BOUNDARY_TOKEN_IDS = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]


def test_stream_vbyte_encodes_expected_bytes_and_rejects_truncated_data():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0x0C0B])
    )
    assert (control, data) == (bytes([0b11_10_01_00, 0b01]), bytes(range(1, 13)))
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data[:-1], 5)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(BOUNDARY_TOKEN_IDS) | st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(numbers):
    encoded = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(*encoded, len(numbers)).tolist() == numbers


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, many_partitions):
    output_dir = tmp_path / "token files"
    write_token_files(make_edge_case_df(spark), str(output_dir), end_id=0)
    # Simulate an orphaned file left by a failed task.
    (output_dir / "tokens-0-abandoned.bin").write_bytes(b"half a block")

    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    tokenized_docs = [
        (doc_id, plain.token_ids(text, 0)) for doc_id, text in make_edge_case_rows()
    ]
    expected = sort_rows(
        (doc_id, len(token_ids), plain.pack_token_ids(token_ids))
        for doc_id, token_ids in tokenized_docs
    )
    assert sort_rows((row.doc_id, row.n_tokens, row.ids) for row in rows) == expected
    assert [row.doc_id for row in rows] == [row[0] for row in expected]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    counts = Counter(token for _, token_ids in tokenized_docs for token in token_ids)
    counts_by_rank = [
        counts[token] for token in np.fromfile(output_dir / "ranks.bin", "<u4")
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    index = sorted(spark.read.parquet(str(output_dir / "index")).collect())
    assert len({entry.file for entry in index}) > 1
    assert sum(entry.size for entry in index) < 1.5 * counts.total()
    blocks = [
        (output_dir / e.file).read_bytes()[e.offset : e.offset + e.size] for e in index
    ]
    stored_doc_ids = [
        doc_id for block in blocks for doc_id in unpack_block(block)[0].to_pylist()
    ]
    assert stored_doc_ids == [row.doc_id for row in rows]


def test_detects_corruption_and_rejects_existing_directory(spark, tmp_path):
    docs = make_df(spark, [(1, "some text")], TEXTS_SCHEMA)
    output_dir = tmp_path / "tokens"
    write_token_files(docs, str(output_dir), end_id=0)
    [file] = output_dir.glob("tokens-*.bin")
    # Deliberately corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), end_id=0)


def test_empty_table_round_trip(spark, tmp_path):
    write_token_files(
        make_df(spark, [], TEXTS_SCHEMA), str(tmp_path / "tokens"), end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
