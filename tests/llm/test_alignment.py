"""Test token groups and link counts against a reference that runs both tokenizers on full texts."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim

from tallymark.llm import alignment, queries
from tallymark.llm.aligner import load_aligner
from tallymark.llm.alignment import (
    align_documents,
    count_links,
    compute_transfer_weights,
)
from tallymark.llm.pieces import DEFAULT_MODEL
from tallymark.llm.tokens import resolve_vocabulary_path
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,=a1é\x00\xa0\u2581\ufffd字\U0001f3c6",
    "  ",
    " the",
    "ing",
    "<s>",
    "<unk>",
]
TEXT_FRAGMENTS += ["<0x41>", "<|endoftext|>", "'ll", "e\u0301", "====", "\ufb01"]
MIXED_TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


def paths():
    return resolve_vocabulary_path(), resolve_vocabulary_path(None, DEFAULT_MODEL)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(MIXED_TEXTS, min_size=1))
def test_groups_are_independent_of_word_splitting(texts):
    aligner = load_aligner(*paths())
    serialized = aligner.written_groups(aligner.align(pa.array(texts, pa.string())))
    assert serialized.to_pylist() == [
        plain.written(plain.token_groups(text)[0]) for text in texts
    ]


@pytest.fixture(scope="module")
def odd_alignments():
    ids, texts = zip(*make_edge_case_rows())
    rows = zip(ids, plain.compute_alignments(texts))
    return sort_rows(
        (doc_id, *counts, plain.written(groups)) for doc_id, (*counts, groups) in rows
    )


@pytest.mark.parametrize("common_pairs", [40, 2**20])
def test_edge_cases_match_reference_for_any_broadcast_size(
    spark, odd_alignments, common_pairs
):
    actual = align_documents(
        make_edge_case_df(spark), groups_as=trim, common_pairs=common_pairs
    )
    assert collect_sorted(actual) == odd_alignments


def test_returns_groups_as_token_id_lists(spark):
    texts = ["Tokenizers disagree on 12345.", "", "the end"]
    actual = align_documents(
        make_df(spark, enumerate(texts), TEXTS_SCHEMA), common_pairs=1
    )
    assert [row[1:] for row in collect_sorted(actual)] == list(
        plain.compute_alignments(texts)
    )


def test_identical_tokens_with_partial_overlaps_count_once_per_document(spark):
    texts = [
        " ".join(unit * n for n in range(1, 40)) for unit in [*"=a-字", "ha", "xy"]
    ]
    expected = Counter(
        link for text in texts * 2 for link in set(plain.token_groups(text)[1])
    )
    actual = count_links(
        make_df(spark, enumerate(texts * 2), TEXTS_SCHEMA).repartition(3)
    )
    assert collect_sorted(actual) == sorted((*link, n) for link, n in expected.items())


@pytest.mark.parametrize(
    "texts", [[], [None, "", "in 2024 and 2025", *["in 2024, 字"] * 2]]
)
def test_transfer_weights_normalize_link_counts_or_fall_back_to_identical_token(
    spark, texts
):
    link_counts = defaultdict(Counter)
    for a, b in (link for text in texts for link in set(plain.token_groups(text)[1])):
        link_counts[a][b] += 1
    identical_pairs = enumerate(load_aligner(*paths()).twins.tolist())
    expected = [
        (a, b, 0, 1.0, 1) for a, b in identical_pairs if b >= 0 and a not in link_counts
    ]
    for a, counts in link_counts.items():
        ranked = enumerate(sorted(counts, key=lambda b: (-counts[b], b)), start=1)
        expected += [
            (a, b, counts[b], counts[b] / counts.total(), rank) for rank, b in ranked
        ]
    assert collect_sorted(
        compute_transfer_weights(make_df(spark, enumerate(texts), TEXTS_SCHEMA))
    ) == sorted(expected)


def test_pair_table_excludes_one_to_one_groups(spark):
    rng = random.Random(0)
    texts = [prose(rng, 200, "de") for _ in range(20)]
    groups = [group for text in texts for group in plain.token_groups(text)[0]]
    n_b = load_aligner(*paths()).n_b
    one_to_one = {a[0] * n_b + b[0] for a, b in groups if len(a) == len(b) == 1}
    counts = alignment._compute_link_counts(
        make_df(spark, enumerate(texts), TEXTS_SCHEMA), paths()
    )
    shuffled_pairs = {row.pair for row in counts.irregular.collect()}
    assert one_to_one and shuffled_pairs and not one_to_one & shuffled_pairs


def test_texts_without_tokens_have_zero_counts_and_empty_digest(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, None), (2, ""), (3, "a \u2581 b")], [])
    actual = collect_sorted(queries.tokenizer_alignment(spark, data_dir))
    assert actual == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)]


def test_handles_empty_input_and_rejects_non_byte_level_vocabulary(spark):
    docs = make_df(spark, [], TEXTS_SCHEMA)
    assert align_documents(docs).collect() == count_links(docs).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        align_documents(docs, resolve_vocabulary_path(None, "word_bpe_49k.json"))
