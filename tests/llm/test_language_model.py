"""Tests that the language model has exact counts, is normalised, and learns from context."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymark.llm import language_model, log_bilinear
from tallymark.llm.language_model import score_documents
from tallymark.llm.log_bilinear import LogBilinear, Trainer
from tallymark.llm.word_tree import BRANCHING_FACTOR, DEDICATED_LEAVES, WordTree
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
)


@pytest.mark.parametrize("common_words", [1, 2**18])
def test_counts_are_exact_for_any_broadcast_vocabulary_size(spark, common_words):
    rows = make_edge_case_rows()
    held_out = [doc_id is None or doc_id % 4 == 0 for doc_id, _ in rows]
    training = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    scores = plain.unigram_scores(training, [text for _, text in rows])
    expected = sort_rows(
        (row[0], is_held_out, *score)
        for row, is_held_out, score in zip(rows, held_out, scores)
    )

    scored = score_documents(
        make_edge_case_df(spark), col("doc_id") % 4 == 0, common_words=common_words
    )

    actual = collect_sorted(scored)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-np.inf < row[6] < 0 for row in actual)


def test_held_out_score_depends_on_word_order(spark):
    rng = random.Random(0)

    def make_markov_chain():
        """Generate words that are usually determined by the word two positions earlier."""
        word_ids = [rng.randrange(12), rng.randrange(12)]
        for _ in range(100):
            word_ids.append(
                (word_ids[-2] + 1) % 12 if rng.random() < 0.9 else rng.randrange(12)
            )
        return [f"w{word_id}" for word_id in word_ids]

    texts = [make_markov_chain() for _ in range(420)]
    texts += [rng.sample(words, len(words)) for words in texts[400:]]
    docs = make_df(spark, enumerate(map(" ".join, texts)), TEXTS_SCHEMA)
    scored = sorted(score_documents(docs, col("doc_id") >= 400).collect())
    assert all(row.score > 0.6 * row.base_score for row in scored[400:420])
    assert all(row.score < row.base_score for row in scored[420:])


def test_held_out_text_does_not_leak_into_training(spark):
    def get_training_scores(held_out_text):
        docs = make_df(
            spark, [(1, "a b a c"), (2, "b a b"), (3, held_out_text)], TEXTS_SCHEMA
        ).coalesce(1)
        return collect_sorted(score_documents(docs, col("doc_id") == 3))[:2]

    assert get_training_scores("a a a a") == get_training_scores("something else")


def test_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        make_df(spark, [(1, "a b")], TEXTS_SCHEMA), lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score < 0
    assert score_documents(make_df(spark, [], TEXTS_SCHEMA), lit(False)).collect() == []


@pytest.fixture(scope="module")
def long_chain():
    """Return texts drawn from 2,000 words with a common prefix. Each word determines the next."""
    rng = random.Random(0)
    words = rng.sample([f"word{n}" for n in range(2000)], 2000) * 2
    return [
        " ".join(words[start : start + 100])
        for start in rng.choices(range(2000), k=1000)
    ]


@pytest.mark.parametrize(
    "sizes, of_base", [({}, 0.15), ({"own_leaves": 900, "shard_tokens": 50_000}, 0.5)]
)
def test_learns_full_vocabulary_regardless_of_partitioning(
    spark, long_chain, sizes, of_base
):
    def compute_scores(num_partitions):
        docs = make_df(spark, enumerate(long_chain), TEXTS_SCHEMA).repartition(
            num_partitions
        )
        scored = score_documents(docs, col("doc_id") >= 900, **sizes).filter("held_out")
        return np.array(collect_sorted(scored.select("doc_id", "base_score", "score")))[
            :, 1:
        ].T

    base_scores, scores = compute_scores(1)
    assert scores.sum() > of_base * base_scores.sum()
    assert compute_scores(16)[1] == pytest.approx(scores, rel=1e-5)


def test_vocabulary_and_unknown_word_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    texts = [prose(rng, 60) for _ in range(60)]
    vocabulary = language_model._build_vocabulary(
        make_df(spark, enumerate(texts), TEXTS_SCHEMA), 100
    )
    masses = language_model._compute_leaf_masses(vocabulary)
    counts = vocabulary.counts.toArrow()
    unknown_leaves = np.flatnonzero(
        np.arange(len(masses)) % BRANCHING_FACTOR >= DEDICATED_LEAVES
    )
    leaves = np.append(
        language_model._map_words_to_leaves(vocabulary.own, counts), unknown_leaves
    )
    word_masses = np.append(
        counts["n"].to_numpy() + 0.1, [vocabulary.unknown_mass] * len(unknown_leaves)
    )
    log_probs = make_random_model(masses).log_probabilities(
        np.full((3, len(leaves)), 7), leaves
    )
    assert len(counts) > 500 and np.exp(log_probs) @ (
        word_masses / masses[leaves]
    ) == pytest.approx(1)


def make_random_model(masses):
    model = LogBilinear.untrained(WordTree(masses), seed=0)
    model.vector += np.random.default_rng(1).normal(0, 0.2, len(model.vector))
    return model


def test_contexts_do_not_cross_document_boundaries():
    contexts = make_random_model(np.ones(80)).contexts(np.array([5, 46, 0, 7, 0]))
    assert contexts.tolist() == [
        [0, 5, 46, 0, 7],
        [0, 0, 5, 0, 0],
        [80, 80, 81, 80, 80],
    ]


def test_probabilities_match_reference_hierarchical_softmax_and_sum_to_one():
    masses = np.arange(1.0, 2001)
    model = make_random_model(masses)
    context = [3, 1999, 2000]
    leaves = np.arange(2000)
    prediction = sum(
        model.inputs[node] @ matrix for node, matrix in zip(context, model.positions)
    )
    expected, level_offset = np.ones(2000), 0
    for nodes in (leaves, leaves // 40, leaves // 1600):
        mass = np.bincount(nodes, masses)
        odds = mass * np.exp(model.outputs[level_offset:][: len(mass)] @ prediction)
        expected *= (
            odds[nodes] / np.bincount(np.arange(len(mass)) // 40, odds)[nodes // 40]
        )
        level_offset += -(-len(mass) // 40) * 40
    actual = np.exp(model.log_probabilities(np.tile(context, (2000, 1)).T, leaves))
    assert actual == pytest.approx(
        expected, rel=1e-4
    ) and actual.sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences_of_contrastive_loss():
    rng = np.random.default_rng(2)
    k = log_bilinear.NOISE_SAMPLES
    model = make_random_model(np.ones(2000))
    contexts = rng.integers(82, size=(3, 50))
    parents = rng.integers(2, size=50)
    leaves = BRANCHING_FACTOR * parents + rng.integers(
        BRANCHING_FACTOR, size=(1 + k, 50)
    )
    candidates = np.stack([leaves, 2000 + leaves % 37, 2080 + leaves % 2], axis=1)
    trainer = Trainer(model, 0.1, rng)

    def loss(vector):
        perturbed = LogBilinear(vector, model.tree)
        predicted = sum(
            perturbed.inputs[nodes] @ matrix
            for nodes, matrix in zip(contexts, perturbed.positions)
        )
        scores = (perturbed.outputs[candidates] * predicted).sum(-1)
        odds = np.exp(scores + trainer.prior_log_odds[candidates])
        return (np.log1p(1 / odds[0]) + np.log1p(odds[1:]).sum(axis=0)).mean(
            dtype=float
        )

    rows, gradient = trainer.gradient(contexts, candidates)
    for step in rng.normal(0, 1e-3, (5, len(model.vector))):
        numerical = (loss(model.vector + step) - loss(model.vector - step)) / 2
        analytic = (
            gradient * step.reshape(-1, gradient.shape[1])[rows]
        ).sum() / candidates[0].size
        assert analytic == pytest.approx(numerical, abs=5e-6)
