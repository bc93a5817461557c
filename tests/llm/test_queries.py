"""Test the standard corpus queries on generated documents against brute-force results and labels."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from tallymark.llm import queries, queries_sql
from tallymark.llm.documents import read_documents, read_labels
from tallymark.llm.importance import resample_documents
from tests.comparison import assert_same_rows
from tests.conftest import get_data_dir
from tests.helpers import collect_sorted
from tests.llm import plain
from tests.llm.test_packing import expected_pieces


@pytest.fixture(scope="module")
def texts(small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def labels(small_dir):
    return pq.read_table(f"{small_dir}/labels.parquet").to_pylist()


def test_packed_pieces(spark, small_dir, texts):
    pieces = collect_sorted(queries.packed_pieces(spark, small_dir))
    assert [row[:5] for row in pieces] == [
        row[:5] for row in expected_pieces(texts.items(), 1024)
    ]
    assert (
        len({row[5] for row in pieces}) <= 1.02 * sum(row[3] for row in pieces) / 1024
    )


def test_language_model_scores(spark, small_dir, texts):
    training_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    rows = collect_sorted(queries.language_model_scores(spark, small_dir))
    expected = plain.unigram_scores(training_texts, texts.values())
    assert [row[2:6] for row in rows] == list(map(pytest.approx, expected))
    held_out = [row for row in rows if row[1]]
    assert len(held_out) == len(texts) - len(training_texts)
    assert sum(row[6] for row in held_out) > sum(row[5] for row in held_out)


def test_repeated_passages(spark, small_dir, texts):
    expected = []
    for (doc_id, text), (spans, deduplicated) in zip(
        texts.items(), plain.find_repeated_spans(texts.values(), 100)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append((doc_id, size, size - len(deduplicated), len(spans), digest))
    assert collect_sorted(queries.repeated_passages(spark, small_dir)) == expected


def test_quality_sample(spark, small_dir, labels):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_sample(spark, small_dir).collect()
    }
    assert all(
        kept_by_id[row["doc_id"]]
        for row in labels
        if row["quality"] and not row["toxic"]
    )
    assert not any(kept_by_id[row["doc_id"]] for row in labels if not row["quality"])


def test_quality_sample_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    training_labels = queries.target_labels(spark, data_dir).filter("doc_id % 4 > 0")
    sample = resample_documents(read_documents(spark, data_dir), training_labels)
    held_out = sample.join(read_labels(spark, data_dir), "doc_id").filter(
        "doc_id % 4 = 0"
    )
    retention_df = held_out.groupBy("quality", "toxic").agg(
        avg(col("kept").cast("int"))
    )
    retention = {
        (quality, toxic): rate for quality, toxic, rate in retention_df.collect()
    }
    assert (
        retention[1, 0] >= 0.98 and retention[1, 1] <= 0.05 and retention[0, 0] <= 0.02
    )


def test_token_file_contents(spark, small_dir, texts):
    ids = [plain.token_ids(text, 0) for text in texts.values()]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(zip(texts, starts, map(len, ids), map(plain.crc32, ids)))
    assert collect_sorted(queries.token_file_contents(spark, small_dir)) == expected


def test_source_mixture(spark, small_dir, texts):
    token_counts = Counter()
    for row in queries.source_mixture(spark, small_dir).collect():
        token_counts[row.domain] += row.n_taken
    assert token_counts.total() == sum(
        len(plain.token_ids(text, 0)) for text in texts.values()
    )
    percentages = {
        domain: 100 * count / token_counts.total()
        for domain, count in token_counts.items()
    }
    assert percentages == pytest.approx(
        queries.STANDARD_RECIPE.weights["domain"], abs=0.01
    )


def test_quality_verdicts(spark, small_dir, texts):
    rows = collect_sorted(queries.quality_verdicts(spark, small_dir))
    assert [row[1:6] for row in rows] == list(map(plain.quality_counts, texts.values()))
    assert not any(
        base_failed and kept for base_failed, kept in (row[6:8] for row in rows)
    )


def test_license_findings(spark, small_dir, texts):
    rows = collect_sorted(queries.license_findings(spark, small_dir))
    assert [row[1:6] for row in rows] == list(
        map(plain.license_phrases, texts.values())
    )
    assert ["gpl-3" in row[6] for row in rows] == [
        "GNU General" in text for text in texts.values()
    ]


def test_duplicate_components(spark, small_dir, texts):
    expected = list(plain.find_components(list(texts.items()), 4, 0.85))
    assert collect_sorted(queries.duplicate_components(spark, small_dir)) == expected


def test_benchmark_overlap(spark, small_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(queries_sql.BENCHMARK_OVERLAP))
    assert_same_rows(queries.benchmark_overlap(spark, small_dir).toArrow(), expected)
    assert set(expected["contaminated"].to_pylist()) == {False, True}


def test_tokenizer_alignment(spark, small_dir, texts):
    expected = []
    for doc_id, (*counts, groups) in zip(
        texts, plain.compute_alignments(texts.values())
    ):
        serialized = plain.written(groups)
        expected.append(
            (
                doc_id,
                *counts,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert collect_sorted(queries.tokenizer_alignment(spark, small_dir)) == expected
