"""Test pairwise correlations for correctness, numerical stability and join size with hot keys."""

import random
import statistics
from itertools import combinations

import pytest

from tallymark.analyses.grades import compute_course_correlations
from tallymark.operators import correlation, overlap
from tallymark.operators.correlation import pairwise_correlations
from tallymark.sources.tables import SCHEMAS
from tests.helpers import count_join_rows, make_df, collect_sorted

VALUES_SCHEMA = "id int, member int, value double"


@pytest.mark.parametrize("busy", [1, 9, 1000])
def test_matches_brute_force_for_any_hot_key_threshold(spark, busy):
    rng = random.Random(0)
    series = [
        {
            member: float(rng.randrange(9))
            for member in [0, 1, *rng.sample(range(40), 3 + n)]
        }
        for n in range(20)
    ]
    expected = []
    for (id1, first), (id2, second) in combinations(enumerate(series), 2):
        if len(common := list(first.keys() & second.keys())) >= 8:
            xs, ys = (
                [values[member] for member in common] for values in (first, second)
            )
            means = statistics.mean(xs), statistics.mean(ys)
            expected.append(
                (id1, id2, len(common), *means, statistics.correlation(xs, ys))
            )
    rows = [(n, *entry) for n, values in enumerate(series) for entry in values.items()]
    result = pairwise_correlations(make_df(spark, rows, VALUES_SCHEMA), 8, busy)
    assert collect_sorted(result) == list(map(pytest.approx, expected))


def test_handles_large_offsets_extreme_scales_regrades_and_zero_variance(spark):
    course_grades = {
        "a": [1.0, 2.0, 3.0],
        "flat": [0.1, 0.1, 0.1],
        "huge": [1e300, 3e300, 2e300],
        "offset": [1e15 + 1, 1e15 + 3, 1e15 + 2],
        "tiny": [3e-300, 2e-300, 1e-300],
    }
    rows = [("s0", "a", 99.0), ("outsider", "a", 1e280), ("outsider", "flat", None)]
    rows += [
        (f"s{n}", course, grade)
        for course in course_grades
        for n, grade in enumerate(course_grades[course])
    ]
    rows += [("s1", "a", float("nan")), (None, "a", 5.0), (None, "flat", 5.0)]
    grades = make_df(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["grades"]
    )
    result = compute_course_correlations(grades, 3).filter("course1 = 'a'")
    assert collect_sorted(
        result.select("course2", "n", "avg_grade1", "correlation")
    ) == [
        ("flat", 3, 2.0, None),
        ("huge", 3, 2.0, 0.5),
        ("offset", 3, 2.0, 0.5),
        ("tiny", 3, 2.0, -1.0),
    ]


def test_member_of_every_series_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = count_join_rows(monkeypatch, correlation, overlap)
    rows = [(n, m, float(m)) for n in range(3000) for m in (-1, n // 2, 5000 + n // 2)]
    result = pairwise_correlations(make_df(spark, rows, VALUES_SCHEMA), 3)
    assert collect_sorted(result.select("id1", "id2", "n")) == [
        (n, n + 1, 3) for n in range(0, 3000, 2)
    ]
    assert sum(join_row_counts) < 4 * len(rows)
