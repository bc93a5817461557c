"""Test that estimates stay within their error bounds, even when inputs exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import pytest

from tallymark.plans import common_sql, estimates, headlines_sql, streams_sql
from tests.comparison import run_sql
from tests.helpers import collect_sorted
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write the edge-case tables with extra groups that far exceed sketch capacity."""
    rng = random.Random(0)
    tables = make_edge_case_tables()
    tables["checkins"] += [
        (n, f"u{rng.randrange(60_000)}", "hub", datetime(2021 + n % 2, 1, 1))
        for n in range(90_000)
    ]
    tables["grades"] += [
        (n, None, "CORE", round(rng.gauss(60, 15), n % 4)) for n in range(30_000)
    ]
    for n in range(30_000):
        common_terms = [f"c{int(rng.paretovariate(0.4))}" for _ in range(3)]
        rare_terms = [f"r{rng.randrange(60_000) + 20_000 * (n % 3)}" for _ in range(5)]
        tables["headlines"].append(
            (n, f"{2015 + n % 3}0101", " ".join(common_terms + rare_terms))
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(params=["medium_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def term_counts(data_dir):
    counts_by_period = defaultdict(Counter)
    for period, term, tf, *_ in exact(headlines_sql.TFIDF_WEIGHTS, data_dir):
        counts_by_period[period][term] = tf
    return counts_by_period


def sorted_grades(data_dir):
    sql = f"SELECT course, list(grade ORDER BY grade) FROM {common_sql.VALID_GRADES} GROUP BY ALL"
    return dict(exact(sql, data_dir))


def test_jaccard_join(spark, data_dir):
    exact_pairs = set(exact(streams_sql.STREAM_JACCARD_JOIN, data_dir))
    actual = collect_sorted(estimates.approx_jaccard_join(spark, data_dir))
    assert len(actual) == len(set(actual)) >= 0.95 * len(exact_pairs)
    assert {pair for pair in exact_pairs if pair[2] == 1} <= set(actual) <= exact_pairs


def test_location_visitors(spark, data_dir):
    sql = f"""
        SELECT loc_id, unnest([year(check_in_time)::VARCHAR, 'all']) AS period, user_id
        FROM {common_sql.TIMED_CHECKINS}"""
    sql = f"SELECT loc_id, period, count(*), count(DISTINCT user_id) FROM ({sql}) GROUP BY ALL"
    actual = collect_sorted(estimates.approx_location_visitors(spark, data_dir))
    exact_rows = sorted(exact(sql, data_dir))
    for (*key, estimate), (*exact_key, user_count) in zip(
        actual, exact_rows, strict=True
    ):
        assert key == exact_key
        assert estimate >= 1
        assert abs(estimate - user_count) <= max(0.05 * user_count, 2)


def test_frequent_terms(spark, data_dir):
    counts_by_period = term_counts(data_dir)
    reported = defaultdict(set)
    totals = {period: counts.total() for period, counts in counts_by_period.items()}
    for period, term, estimate, total in collect_sorted(
        estimates.approx_frequent_terms(spark, data_dir)
    ):
        reported[period].add(term)
        assert total == totals[period]
        assert (
            abs(estimate - counts_by_period[period][term])
            <= total / 1000
            <= counts_by_period[period][term]
        )
    for period, counts in counts_by_period.items():
        frequent = {term for term, tf in counts.items() if tf >= totals[period] / 500}
        assert frequent <= reported[period]


def test_period_overlap(spark, data_dir):
    terms_by_period = {
        period: set(counts) for period, counts in term_counts(data_dir).items()
    }
    actual = collect_sorted(estimates.approx_period_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(terms_by_period), 2))
    for first, second, union_size, similarity in actual:
        exact_union_size = len(terms_by_period[first] | terms_by_period[second])
        assert abs(union_size - exact_union_size) <= max(0.1 * exact_union_size, 2)
        assert (
            abs(
                similarity
                - len(terms_by_period[first] & terms_by_period[second])
                / exact_union_size
            )
            <= 0.05
        )


def test_grade_quantiles(spark, data_dir):
    grades_by_course = sorted_grades(data_dir)
    actual = collect_sorted(estimates.approx_grade_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(grades_by_course)
    for course, pct, n, grade in actual:
        min_rank = bisect_left(grades_by_course[course], grade) + 1
        max_rank = bisect_right(grades_by_course[course], grade)
        assert n == len(grades_by_course[course])
        assert min_rank <= max_rank
        assert min_rank - n / 100 - 1 <= pct * n / 100 <= max_rank + n / 100 + 1
    assert all(a[3] <= b[3] for a, b in pairwise(actual) if a[0] == b[0])


def test_course_ranks(spark, data_dir):
    grades_by_course = sorted_grades(data_dir)
    ranks = estimates.approx_course_ranks(spark, data_dir)
    actual = collect_sorted(ranks.select("course", "grade", "approx_rank", "n"))
    assert len(actual) == sum(map(len, grades_by_course.values()))
    for course, grade, rank, n in actual:
        assert 1 <= rank <= n == len(grades_by_course[course])
        assert (
            abs(rank - (n - bisect_right(grades_by_course[course], grade) + 1))
            <= n / 100 + 1
        )
    assert all(a[2] >= b[2] for a, b in pairwise(actual) if a[0] == b[0])
