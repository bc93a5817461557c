"""Tests that importance resampling keeps clean unlabelled text and samples by weight."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, log, max_by

from tallymark.llm import importance, ngram_ratios
from tallymark.llm.importance import filter_resampled, resample_documents
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TOXIC_WORDS,
    TEXTS_SCHEMA,
    sort_rows,
    junk,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
    apply_random_edits,
)

TARGETS_SCHEMA = "doc_id bigint, is_target boolean"
DOCUMENT_KINDS = ["clean"] * 5 + ["junk", "rude"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 1,400 documents and labels for the first half. ``doc_id`` determines the kind."""
    rng = random.Random(0)

    def make_text(kind, lang):
        if kind == "rude":
            return " ".join(
                f"{prose(rng, 25, lang)} {rng.choice(TOXIC_WORDS)}" for _ in range(4)
            )
        return (prose if kind == "clean" else junk)(rng, rng.randrange(20, 200), lang)

    rows = [
        (n, make_text(DOCUMENT_KINDS[n % 7], rng.choice(["en", "de"])))
        for n in range(1400)
    ]
    labels = [(n, DOCUMENT_KINDS[n % 7] == "clean") for n in range(700)]
    return make_df(spark, rows, TEXTS_SCHEMA), make_df(spark, labels, TARGETS_SCHEMA)


@pytest.mark.parametrize("max_targets", [400, 10_000])
def test_classifies_unlabelled_documents(corpus, max_targets):
    sample = resample_documents(*corpus, max_targets=max_targets).filter(
        "kept AND doc_id >= 700"
    )
    kind_counts = Counter(DOCUMENT_KINDS[row.doc_id % 7] for row in sample.collect())
    assert (
        kind_counts["clean"] >= 495
        and kind_counts["junk"] == 0
        and kind_counts["rude"] <= 5
    )


def test_retains_unlabelled_clean_duplicates(spark, corpus):
    docs, labels = corpus
    text = prose(random.Random(1), 150)
    duplicates = make_df(spark, [(n, text) for n in range(2000, 2700)], TEXTS_SCHEMA)
    assert (
        filter_resampled(docs.union(duplicates), labels)
        .filter("doc_id >= 2000")
        .count()
        == 700
    )


def test_retains_clean_near_duplicates_and_drops_unseen_spam_types(spark, corpus):
    docs, labels = corpus
    rng = random.Random(3)
    text = prose(rng, 150)
    spam_words = "buy cheap pills now click here free casino bonus win".split()
    rows = [(n, apply_random_edits(rng, text, 2)) for n in range(2000, 2700)]
    rows += [(n, " ".join(rng.choices(spam_words, k=80))) for n in range(3000, 3100)]
    noise = ("".join(rng.choices("qxzjkvw ", k=500)) for _ in range(100))
    rows += enumerate(noise, start=3100)
    result = filter_resampled(
        docs.union(make_df(spark, rows, TEXTS_SCHEMA)), labels
    ).filter("doc_id >= 2000")
    assert collect_sorted(result.select("doc_id")) == [(n,) for n in range(2000, 2700)]


def reference_ngrams(text):
    tokens = re.findall(r"[^\s.,!]+|[.,!]+", text.lower())
    stems = [
        ("stem", token[:size])
        for token in tokens
        for size in (4, 6, 8)
        if len(token) > size
    ]
    return Counter([*tokens, *stems, *zip(tokens, tokens[1:])])


def test_weight_and_safety_match_leave_one_out_reference(spark):
    texts = [
        "The cat sat.",
        "the cats sat, the dog ran",
        "A dog ran home.",
        "the dog sat at home",
    ]
    texts += [
        "snark you snark! The snark",
        "a snark, one snark",
        "dog snark",
        "concatenations ran",
    ]
    texts += ["copied words", "copied words"]
    labels = {0: True, 1: True, 2: True, 4: False, 5: False, 8: True}

    def count_ngrams(doc_ids, max_count=math.inf):
        counts = Counter()
        for n in doc_ids:
            for ngram, count in reference_ngrams(texts[n]).items():
                counts[ngram] += min(count, max_count) / texts.count(texts[n])
        return counts

    def count_by_label(exclude_id=None):
        doc_ids = [
            [n for n in labels if labels[n] == label and n != exclude_id]
            for label in (1, 0)
        ]
        return count_ngrams(doc_ids[0]), count_ngrams(
            doc_ids[1], ngram_ratios.MAX_PENALTY
        )

    raw, (targets, non_targets) = count_ngrams(range(len(texts))), count_by_label()
    base_rate = non_targets.total() / (non_targets + targets).total()
    factor = ngram_ratios.DISCRIMINATIVE_FACTOR

    def importance_ratio(ngram, target):
        return (target[ngram] + 0.1) / (
            raw[ngram] * targets.total() / raw.total() + 0.1
        )

    def posterior(ngram, target, non_target):
        likelihood = (
            factor ** non_target[ngram]
            / (1 - base_rate + base_rate * factor) ** (target + non_target)[ngram]
        )
        return 1 / (1 + 1 / (ngram_ratios.DISCRIMINATIVE_PRIOR * likelihood))

    normaliser = (
        sum(raw[ngram] * importance_ratio(ngram, targets) for ngram in raw)
        / raw.total()
    )
    expected = []
    for n, text in enumerate(texts):
        ngrams, (target, non_target) = list(
            reference_ngrams(text).elements()
        ), count_by_label(exclude_id=n)
        weight = sum(
            math.log(importance_ratio(ngram, target) / normaliser) for ngram in ngrams
        )
        safety = -math.log(factor) * sum(
            posterior(ngram, target, non_target) for ngram in ngrams
        )
        expected.append((n, 1024 * weight / len(ngrams), 1024 * safety / len(ngrams)))

    docs = make_df(spark, enumerate(texts), TEXTS_SCHEMA)
    result = resample_documents(docs, make_df(spark, labels.items(), TARGETS_SCHEMA))
    weights = collect_sorted(result.select("doc_id", "log_weight", "log_safety"))
    assert weights == [pytest.approx(row, abs=0.01) for row in expected]


def test_detects_unseen_toxic_word_forms_by_stem(spark):
    rng = random.Random(2)

    def make_text(n):
        toxic = [
            f"{TOXIC_WORDS[0]}{n}{suffix}"
            for suffix in ("en", "er", "es")
            if n % 5 == 0
        ]
        return " ".join([prose(rng, 60), *toxic, prose(rng, 60)])

    docs = make_df(spark, [(n, make_text(n)) for n in range(1000)], TEXTS_SCHEMA)
    labels = make_df(spark, [(n, n % 5 > 0) for n in range(500)], TARGETS_SCHEMA)
    sampled_rows = filter_resampled(docs, labels).filter("doc_id >= 500").collect()
    label_counts = Counter(row.doc_id % 5 > 0 for row in sampled_rows)
    assert label_counts[True] >= 396 and label_counts[False] == 0


def test_top_k_sampling_needs_only_target_labels(corpus):
    docs, labels = corpus
    sampled_rows = filter_resampled(docs, labels.filter("is_target"), k=300).collect()
    assert {DOCUMENT_KINDS[row.doc_id % 7] for row in sampled_rows} == {"clean"}


def test_top_k_sample_depends_on_seed_not_partitioning(corpus):
    docs, labels = corpus

    def sample_ids(df, seed):
        return collect_sorted(
            filter_resampled(df, labels, k=300, seed=seed).select("doc_id")
        )

    baseline = sample_ids(docs, 1)
    assert len(baseline) == 300 and {DOCUMENT_KINDS[n % 7] for (n,) in baseline} == {
        "clean"
    }
    assert sample_ids(docs.repartition(3), 1) == baseline != sample_ids(docs, 2)


def test_gumbel_noise_samples_in_proportion_to_weight(spark):
    weight = col("row_key") % 3 + 1
    key = log(weight) + importance._gumbel_noise(0)
    keyed = spark.range(90_000).toDF("row_key").withColumn("key", key)
    sampled = keyed.groupBy(expr("row_key div 3")).agg(
        max_by(weight, "key").alias("weight")
    )
    counts = [count for _, count in collect_sorted(sampled.groupBy("weight").count())]
    assert counts == pytest.approx([5000, 10_000, 15_000], rel=0.04)


def test_edge_case_rows_and_labels(spark):
    labels = [
        (15, True),
        (15, True),
        (19, True),
        (13, True),
        (13, False),
        (None, True),
        (3, True),
    ]
    labels = make_df(spark, [*labels, (6, None), (999, False)], TARGETS_SCHEMA)
    rows = resample_documents(make_edge_case_df(spark), labels).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert sorted(row.rank for row in rows) == list(range(1, len(rows) + 1))
    assert {row.doc_id for row in rows if row.log_weight is None} == {None, 3, 4, 5}
    sampled_ids = {row.doc_id for row in rows if row.kept}
    assert sampled_ids >= {15, 16, 19} and not sampled_ids & {3, 4, 5, 13}


def test_without_labels_documents_with_words_pass_through_unchanged(spark):
    docs = make_edge_case_df(spark)
    result = filter_resampled(docs, make_df(spark, [], TARGETS_SCHEMA))
    assert result.dtypes == docs.dtypes
    expected = [row for row in make_edge_case_rows() if plain.words(row[1])]
    assert [row[:2] for row in collect_sorted(result)] == sort_rows(expected)


def test_empty_input(spark, corpus):
    assert (
        resample_documents(make_df(spark, [], TEXTS_SCHEMA), corpus[1]).collect() == []
    )
