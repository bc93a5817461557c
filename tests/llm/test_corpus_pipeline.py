"""Test that each pipeline stage affects only the synthetic documents it targets."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallymark.llm.documents import read_documents
from tallymark.runtime.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import (
    TOXIC_WORDS,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)

CLEAN = range(100, 400)
JUNK = range(400, 460)
RUDE = range(460, 500)
EXACT_COPY, NEAR_COPY, QUOTING = 500, 501, 502


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {n: prose(rng, 200) for n in CLEAN} | {n: junk(rng, 200) for n in JUNK}
    texts |= {
        n: " ".join(f"{prose(rng, 20)} {word}" for word in TOXIC_WORDS * 4)
        for n in RUDE
    }
    texts |= {EXACT_COPY: texts[100], NEAR_COPY: f"{texts[101]} than"}
    texts[QUOTING] = f"{texts[102][:500]}\n{prose(rng, 300)}"
    rows = [(n, text, "en", f"src{n % 20}", len(text)) for n, text in texts.items()]
    rows += [(*row, None, None, None) for row in make_edge_case_rows()]
    labels = [(n, int(n not in JUNK), int(n in RUDE)) for n in range(100, 500, 2)]
    labels += [(None, 1, 0), (103, None, None)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def after(spark, data_dir):
    """Run the stages on documents with extra columns and return the output rows by stage name."""
    docs = with_conflicting_columns(read_documents(spark, data_dir))
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def get_planted_docs(rows):
    return {row.doc_id: row for row in rows if row.doc_id in range(100, 600)}


def test_removes_low_quality_and_toxic_documents(after):
    assert set(get_planted_docs(after["quality_classifier"])) == {
        *CLEAN,
        EXACT_COPY,
        NEAR_COPY,
        QUOTING,
    }


def test_removes_exact_and_near_duplicates(after):
    assert set(get_planted_docs(after["near_duplicates"])) == {*CLEAN, QUOTING}
    assert max(Counter(after["near_duplicates"]).values()) == 1


def test_removes_only_later_occurrence_of_repeated_passage(after):
    inputs = get_planted_docs(after["near_duplicates"])
    outputs = get_planted_docs(after["repeated_passages"])
    assert [n for n in inputs if inputs[n] != outputs[n]] == [QUOTING]
    assert outputs[QUOTING].text == inputs[QUOTING].text[500:]
    assert outputs[QUOTING].n_chars == len(outputs[QUOTING].text)


def test_mixing_upsamples_and_truncates_only_last_document_per_leaf(after):
    sample_counts = Counter(after["source_mixing"])
    inputs = after["repeated_passages"]
    truncated = set(sample_counts) - set(inputs)
    assert max(Counter(row.source for row in truncated).values()) == 1
    for row in truncated:
        assert any(
            orig.doc_id == row.doc_id and orig.text.startswith(row.text)
            for orig in inputs
        )
        assert row.n_chars == len(row.text)
    assert max(sample_counts.values()) == 2


def test_packing_preserves_all_tokens(after):
    expected, packed = Counter(), Counter()
    for row in after["source_mixing"]:
        expected.update((row.doc_id, token) for token in plain.token_ids(row.text, 2))
    for segment in after["packing"]:
        packed.update((segment.doc_id, token) for token in segment.ids)
    assert packed == expected


def test_run_applies_all_stages(spark, data_dir, after):
    segments = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row[:5] for row in segments) == Counter(
        row[:5] for row in after["packing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
