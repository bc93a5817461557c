"""Tests for quality rule feature counts and the risk guarantee of calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tallymark.llm.quality_rules import BASE_COUNTS, apply_quality_rules, count_features
from tallymark.llm.risk_control import NO_CUTOFF, RiskGuarantee, binomial_cdf, calibrate
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    junk,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
)

QUALITY_LABELS_SCHEMA = "doc_id bigint, is_good boolean"
HOLDOUT_SCHEMA = "stratum int, signals array<int>, is_good boolean"
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aA#|é \n\r\u00a0", "a ", "b ", "a b c\n"])
).map("".join)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | TEXT_STRATEGY))
def test_feature_counts_match_brute_force(texts):
    counts = count_features(pa.array(texts, pa.string()))
    assert list(zip(*map(counts.get, BASE_COUNTS))) == list(
        map(plain.quality_counts, texts)
    )


@pytest.mark.parametrize("trials", [0, 1, 59, 1500])
def test_binomial_cdf_matches_exact_values(trials):
    probability = Fraction(1, 20)
    counts = range(min(trials, 120) + 1)
    terms = [
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in counts
    ]
    expected = np.cumsum(list(map(float, terms)))
    assert binomial_cdf(np.array(counts), trials, 0.05) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_multiple_testing_correction_bounds_risk_in_every_stratum(spark):
    rng = np.random.default_rng(0)
    good_signals = rng.integers(1, 101, (100, 300, 2)).tolist()
    rows = [
        (stratum, signals, True)
        for stratum in range(100)
        for signals in good_signals[stratum]
    ]
    rows += [
        (stratum, [n, n], False) for stratum in range(100) for n in range(60, 101)
    ] * 12
    guarantee = RiskGuarantee(max_rejection=0.3, confidence=0.9)

    def compute_true_risks(n_strata):
        calibrated = calibrate(
            make_df(spark, rows, HOLDOUT_SCHEMA), guarantee, n_strata, 2
        ).collect()
        return [1 - row.cutoffs[0] * row.cutoffs[1] / 100**2 for row in calibrated]

    corrected_risks = compute_true_risks(100)
    assert 0.1 < min(corrected_risks) and max(corrected_risks) <= 0.3
    assert max(compute_true_risks(1)) > 0.3


def test_insufficient_labels_yield_no_cutoff(spark):
    min_labels = RiskGuarantee().least_labels(n_strata=2, n_rules=1)
    rows = [(0, [0], True)] * (min_labels - 1) + [(1, [0], True)] * min_labels
    rows += [(0, [80], False), (1, [80], False)]
    cutoffs = calibrate(
        make_df(spark, rows, HOLDOUT_SCHEMA), RiskGuarantee(), n_strata=2, n_rules=1
    )
    assert collect_sorted(cutoffs) == [(0, [NO_CUTOFF]), (1, [40])]


def test_significance_levels_sum_to_error_budget():
    assert 7 * sum(
        RiskGuarantee(confidence=0.9).errors(7, 5).values()
    ) == pytest.approx(0.1)


def test_rules_are_calibrated_per_stratum(spark):
    rng, rows = random.Random(0), []
    for n in range(1500):
        lang = rng.choice(["en", "en", "capitals", f"rare{n % 7}"])
        text = prose(rng, 80) if n % 5 else junk(rng, 80)
        if lang == "capitals":
            text = text.upper() if n % 5 else " | ".join(prose(rng, 80).split())
        rows.append((n, text, lang))
    labels = make_df(
        spark, [(n, n % 5 > 0) for n in range(1000)], QUALITY_LABELS_SCHEMA
    )
    verdicts = apply_quality_rules(
        make_df(spark, rows, f"{TEXTS_SCHEMA}, lang string"), labels
    )
    unlabelled = verdicts.filter("doc_id >= 1000").collect()
    # The seven rare languages have too few labels and do not inherit cutoffs from other strata.
    for row in unlabelled:
        assert row.certified == (rows[row.doc_id][2] in ("en", "capitals"))
        assert row.kept == (
            row.doc_id % 5 > 0 if row.certified else not row.base_failed
        )


def test_unlabelled_stratum_retains_formula_documents(spark):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, 80) if n % 5 else junk(rng, 80), f"rare{n % 7}")
        for n in range(300)
    ]
    rows += [
        (n, prose(rng, 80) if n % 5 else junk(rng, 80), None) for n in range(300, 400)
    ]
    rows += [
        (n, " < ".join(f"x{n + k}" for k in range(80)), "maths")
        for n in range(400, 600)
    ]
    labels = make_df(spark, [(n, n % 5 > 0) for n in range(400)], QUALITY_LABELS_SCHEMA)
    verdicts = apply_quality_rules(
        make_df(spark, rows, f"{TEXTS_SCHEMA}, lang string"), labels
    )
    outcomes = verdicts.filter("doc_id >= 300").select(
        "n_good_labels", "risk_bound", "kept"
    )
    assert Counter(collect_sorted(outcomes)) == {
        (80, 0.05, True): 80,
        (80, 0.05, False): 20,
        (0, None, True): 200,
    }


def reference_cutoffs(good_signals, bad_signals, guarantee, error_budgets):
    """Compute one stratum's cutoffs by evaluating every rule set and cutoff on the raw rows."""

    def count_rejected(rows, rule_set, cutoff):
        return sum(any(row[rule] > cutoff for rule in rule_set) for row in rows)

    def compute_gain(rule_set, cutoff):
        return count_rejected(bad_signals, rule_set, cutoff) - count_rejected(
            good_signals, rule_set, cutoff
        )

    def is_certified(rule_set, cutoff):
        n = len(good_signals)
        p = guarantee.max_rejection
        counts = range(count_rejected(good_signals, rule_set, cutoff) + 1)
        return (
            sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in counts)
            <= error_budgets[rule_set]
        )

    allowed = {
        rule_set: [c for c in range(NO_CUTOFF) if is_certified(rule_set, c)]
        + [NO_CUTOFF]
        for rule_set in error_budgets
    }
    rule_set = max(
        error_budgets,
        key=lambda rule_set: max(
            compute_gain(rule_set, cutoff) for cutoff in allowed[rule_set]
        ),
    )
    cutoffs = [NO_CUTOFF] * len(good_signals[0])
    for rule in rule_set:
        gains = {cutoff: compute_gain([rule], cutoff) for cutoff in allowed[rule_set]}
        best_cutoffs = [
            cutoff for cutoff in gains if gains[cutoff] == max(gains.values())
        ]
        cutoffs[rule] = best_cutoffs[len(best_cutoffs) // 2]
    return cutoffs


def test_cutoffs_match_brute_force(spark):
    rng = np.random.default_rng(1)
    guarantee = RiskGuarantee(0.1, 0.9)
    rows = []
    expected = []
    for stratum in range(10):
        good_signals = rng.integers(
            rng.integers(5, 101, 3), size=(30 + 25 * stratum, 3)
        ).tolist()
        bad_signals = rng.integers(101, size=(60, 3)).tolist()
        rows += [
            (stratum, row, signals is good_signals)
            for signals in (good_signals, bad_signals)
            for row in signals
        ]
        expected.append(
            (
                stratum,
                reference_cutoffs(
                    good_signals, bad_signals, guarantee, guarantee.errors(10, 3)
                ),
            )
        )
    assert (
        collect_sorted(
            calibrate(make_df(spark, rows, HOLDOUT_SCHEMA), guarantee, 10, 3)
        )
        == expected
    )


def test_edge_case_rows_and_labels_fall_back_to_base_rule(spark):
    docs = make_edge_case_df(spark).withColumn("lang", when(col("doc_id") > 15, "en"))
    labels = make_df(
        spark,
        [(15, True), (15, False), (None, True), (16, None), (41, True)],
        QUALITY_LABELS_SCHEMA,
    )
    expected = []
    for doc_id, text in make_edge_case_rows():
        counts = plain.quality_counts(text)
        base_failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, base_failed, not base_failed))
    assert [
        row[:8] for row in collect_sorted(apply_quality_rules(docs, labels))
    ] == sort_rows(expected)


def test_empty_tables(spark):
    docs = make_df(spark, [], f"{TEXTS_SCHEMA}, lang string")
    assert (
        apply_quality_rules(docs, make_df(spark, [], QUALITY_LABELS_SCHEMA)).collect()
        == []
    )
