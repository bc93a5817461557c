"""Test that models outperform simple baselines on held-out data without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from tallymark.learning import (
    dating,
    embeddings,
    grades,
    next_location,
    recommendations,
    segments,
)
from tallymark.operators.neighbours import nearest_neighbours
from tallymark.plans import common_sql
from tallymark.sources.tables import SCHEMAS
from tests.comparison import run_sql
from tests.helpers import make_df, collect_sorted

START = datetime(2023, 1, 1)


def make_sequenced_df(spark, table, rows):
    return make_df(spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS[table])


def get_visited_locations(data_dir, condition):
    visited_by_user = defaultdict(set)
    sql = f"SELECT * FROM {common_sql.TIMED_CHECKINS} WHERE check_in_time {condition}"
    for row in run_sql(sql, data_dir).to_pylist():
        visited_by_user[row["user_id"]].add(row["loc_id"])
    return visited_by_user


def validate_recommendations(rows, visited_by_user, k):
    """Assert that recommendations are complete, unvisited and ranked; return the locations per user."""
    recs_by_user = defaultdict(list)
    all_locations = set().union(*visited_by_user.values())
    for user, *entry in rows:
        recs_by_user[user].append(entry)
    assert set(recs_by_user) <= set(visited_by_user)
    for user, visited in visited_by_user.items():
        ranks, recommended, scores = (
            [entry[i] for entry in recs_by_user[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(k, len(all_locations - visited)) + 1))
        assert len(set(recommended) & (all_locations - visited)) == len(recommended)
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return {
        user: {entry[1] for entry in entries} for user, entries in recs_by_user.items()
    }


def test_recommendations_use_fallback_and_ignore_rows_from_cutoff_onward(spark):
    visited_by_user = {
        "bot": set("abcdefgh"),
        "nearly": set("abcdefg"),
        "": {"a"},
        "hermit": {"z"},
    }
    rows = [
        (user, location, START)
        for user, visited in visited_by_user.items()
        for location in sorted(visited)
    ]
    rows += [
        (None, "y", START),
        ("hermit", "y", None),
        ("hermit", "a", datetime(2023, 2, 1)),
    ]
    rows += [("newcomer", "x", datetime(2023, 2, 1))]
    checkins = make_sequenced_df(spark, "checkins", rows)
    actual = recommendations.recommend_locations(checkins, date(2023, 2, 1), k=3)
    recs_by_user = validate_recommendations(collect_sorted(actual), visited_by_user, 3)
    assert recs_by_user == {
        "bot": {"z"},
        "nearly": {"h", "z"},
        "": set("bcd"),
        "hermit": set("abc"),
    }


def test_recommendation_scores_match_brute_force_including_weak_edges(spark):
    rng = random.Random(0)
    locations = [f"p{n:02d}" for n in range(60)]
    routes = {
        f"u{n}": rng.choices(locations, range(1, 61), k=rng.randrange(1, 9))
        for n in range(300)
    }
    routes |= {
        "busy": [
            stop for location in locations[3:] for stop in (location, locations[-1])
        ]
    }
    rows = [
        (user, location, START) for user, route in routes.items() for location in route
    ]
    edge_weights = defaultdict(Counter)
    for route in routes.values():
        for src, dst in {*pairwise(route), *pairwise(route[::-1])}:
            edge_weights[src][dst] += src != dst
    expected = []
    for user, route in sorted(routes.items()):
        scores = Counter()
        for location, n in Counter(route).items():
            for candidate, user_count in (+edge_weights[location]).items():
                scores[candidate] += math.log1p(n) * (
                    user_count / edge_weights[location].total()
                )
        expected += [
            score for candidate, score in scores.most_common() if candidate not in route
        ][:2]

    actual = recommendations.recommend_locations(
        make_sequenced_df(spark, "checkins", rows), date.max, k=2
    )

    assert [
        row[3] for row in collect_sorted(actual.filter("score > 0"))
    ] == pytest.approx(expected)


def test_next_location_uses_transitions_and_user_history_without_leakage(spark):
    routes = {f"commuter{n}": ["station", "office", "secret"] for n in range(5)}
    routes |= {"visitor": ["hotel", "station", "secret"], "once": ["hotel"]}
    rows = [
        (user, location, START + timedelta(hours=hour))
        for user, route in routes.items()
        for hour, location in enumerate(route)
    ]
    rows += [("once", "hotel", START), ("once", None, START), ("tied", "gym", START)]
    rows += [("tied", "secret", START), ("tied", "gym", START)]
    predictions = next_location.predict_next_location(
        make_sequenced_df(spark, "checkins", rows)
    )
    actual = {row[0]: row[1:] for row in collect_sorted(predictions)}
    assert "once" not in actual
    assert actual["visitor"] == ("secret", "office")
    assert actual["tied"] == ("secret", "gym")
    assert all(predicted != "secret" for _, predicted in actual.values())


def test_segmentation_with_fewer_profiles_than_segments(spark):
    hours = {"lark": 6, "": 6, "owl": 23, None: 12}
    rows = [(user, None, START.replace(hour=hour)) for user, hour in hours.items()] * 3
    checkins = make_sequenced_df(
        spark, "checkins", [*rows, ("owl", "a", None), ("rare", "a", START)]
    )
    actual = segments.segment_users_by_hour(
        checkins, segments=5, min_checkins=3, starts=1
    )
    assert collect_sorted(actual) == [("", 3, 0), ("lark", 3, 0), ("owl", 3, 1)]


def test_held_out_grades_do_not_leak_into_prediction(spark):
    def predict(held_out_grade):
        rows = [
            ("s", "new", held_out_grade),
            ("s", "art", 90.0),
            ("t", "art", 50.0),
            ("s", "new", held_out_grade),
        ]
        rows += [("t", "law", float("nan")), (None, "art", 0.0), ("t", None, 0.0)]
        return collect_sorted(
            grades.predict_last_grades(make_sequenced_df(spark, "grades", rows)).drop(
                "grade"
            )
        )

    [(student, course, predicted)] = predict(0.0)
    assert 70 < predicted < 90
    assert predict(100.0) == [(student, course, predicted)] and course == "new"


def test_predicted_year_depends_only_on_terms(spark):
    train_rows = [
        ("20010101", "fax pager"),
        ("20200124", "mask zoom"),
        ("20200101", None),
    ]
    test_rows = [
        ("20200125", "pager fax"),
        ("2001-01-01", "the fax  fax pager"),
        (None, "zoom"),
    ]
    test_rows += [("19990131", "unheard"), ("", None)]
    headlines = make_sequenced_df(
        spark, "headlines", train_rows + test_rows + train_rows * 9
    )
    actual = dating.predict_headline_year(
        headlines, make_df(spark, [("the",)], "term string"), 25
    )
    assert collect_sorted(actual) == [
        (3, "2020", "2001"),
        (4, None, "2001"),
        (5, None, "2020"),
        (6, "1999", "2020"),
        (7, None, "2020"),
    ]


@pytest.fixture(scope="module")
def themed(spark):
    """Return headlines and stopwords; topics a, b and c prefix their terms, and c is new in 2021."""
    rng, rows = random.Random(0), []
    for year, topics in (("2020", "ab" * 200), ("2021", "abcc" * 100)):
        for topic in topics:
            terms = [f"{topic}{n}" for n in rng.sample(range(15), 5)]
            rows.append((f"{year}0101", " ".join(["the", *terms, f"once{len(rows)}"])))
    rows += [(None, "a1 a2"), ("20220101", None), ("20220101", "the"), ("", "")]
    return make_sequenced_df(spark, "headlines", rows), make_df(
        spark, [("the",)], "term string"
    )


def test_related_terms_share_topic_or_are_null_for_isolated_term(spark, themed):
    headlines, stopwords = themed
    tokenized_headlines = [
        row.headline.split()[1:] for row in headlines.collect() if row.headline
    ]
    topic_by_term = {
        term: terms[0][0] for terms in tokenized_headlines for term in terms
    }
    isolated_term_df = make_df(
        spark, [(-1, "2020", "the hermit")], SCHEMAS["headlines"]
    )

    rows = embeddings.find_related_terms(
        headlines.union(isolated_term_df), stopwords, k=4
    ).collect()

    rows.remove(("hermit", None, None, None))
    assert Counter(row.rank for row in rows) == dict.fromkeys([1, 2, 3, 4], 845)
    assert all(row.term != row.related_term for row in rows)
    assert all(
        topic_by_term[row.term] == topic_by_term[row.related_term] for row in rows
    )


@pytest.mark.parametrize("n_vectors", [600, 6000])
def test_neighbour_search_maintains_recall_as_vector_count_grows(spark, n_vectors):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n_vectors, 12))
    # A third of the vectors form a dense cluster that spans several tiles.
    points[::3] = 1 + 0.1 * points[::3]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    exact_neighbours = [
        np.argpartition(-unit_vectors @ query, 6)[:6] for query in unit_vectors
    ]
    vectors = make_df(
        spark, enumerate(points.tolist()), "id bigint, vector array<double>"
    )

    actual = nearest_neighbours(
        vectors, k=5, recall=0.9, sample_rows=2000, block_rows=160
    ).collect()

    assert (
        sum(row.neighbour in exact_neighbours[row.id] for row in actual)
        >= 0.9 * 5 * n_vectors
    )
    exact_cosines = [
        unit_vectors[row.id] @ unit_vectors[row.neighbour] for row in actual
    ]
    assert [row.cosine for row in actual] == pytest.approx(exact_cosines, abs=1e-6)


def test_identical_vectors_break_neighbour_ties_by_lowest_id(spark):
    rows = [(n, [1.0, 0.0] if n < 3000 else [-1.0, n / 3000]) for n in range(3100)]
    actual = nearest_neighbours(
        make_df(spark, rows, "id bigint, vector array<double>"), k=2
    )
    assert collect_sorted(actual.filter("id < 3000").select("id", "neighbour")) == [
        (n, neighbour) for n in range(3000) for neighbour in sorted({0, 1, 2} - {n})[:2]
    ]
