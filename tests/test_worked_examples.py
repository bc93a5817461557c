"""Test queries against small synthetic tables with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from tallymark.plans.catalog import standard_queries
from tests.helpers import collect_sorted
from tests.odd_tables import write_tables

JANUARY, FEBRUARY, APRIL = (date(2023, month, 1) for month in (1, 2, 4))
CHECKINS = [
    ("u", "cafe", datetime(2023, 1, 5)),
    ("u", "cafe", datetime(2023, 1, 31, 23, 59, 59)),
    ("u", "bar", datetime(2023, 1, 9)),
    ("u", "cafe", datetime(2023, 2, 1)),
    ("u", "gym", datetime(2023, 2, 2)),
    ("u", "bar", datetime(2023, 4, 1)),
    ("v", "cafe", datetime(2023, 2, 7)),
    ("u", "bar", None),
    ("u", "gym", None),
    (None, "cafe", datetime(2023, 1, 5)),
]
# Covers three years; the last contains only a stopword. Only "rain" appears in two years.
HEADLINES = [
    ("20010101", "rain rain fire"),
    ("20010202", "the fire"),
    ("20020101", "rain vote"),
    ("20020202", "rain vote"),
    ("20020303", "rain  the tax"),
    ("20020404", None),
    ("20040101", "the"),
    ("n/a", "rain"),
]
IN_ONE, IN_TWO = 0.477121, 0.176091
GRADES = [
    ("ann", "art", 50.0),
    ("bob", "art", 80.0),
    ("ann", "art", 80.0),
    ("cy", "art", 20.0),
    ("ann", "law", 100.0),
    ("ann", "law", 90.0),
    ("ann", "law", float("nan")),
    (None, "law", 10.0),
]


@pytest.fixture
def assert_rows(spark, tmp_path):
    """Return a helper that adds row IDs to input tables, runs a query and checks its result."""

    def assert_query_result(query_name, expected, **tables):
        tables = {"headlines": HEADLINES, "stopword_lines": [("the of",)]} | tables
        with_ids = {
            key: [(i, *row) for i, row in enumerate(rows)]
            for key, rows in tables.items()
        }
        actual = collect_sorted(
            standard_queries()[query_name](spark, write_tables(tmp_path, **with_ids))
        )
        approx_rows = [
            [pytest.approx(v) if isinstance(v, float) else v for v in row]
            for row in expected
        ]
        assert list(map(list, actual)) == approx_rows

    return assert_query_result


def test_monthly_checkin_probability(assert_rows):
    expected = [
        ("u", "bar", JANUARY, 1, 1 / 3, None),
        ("u", "bar", APRIL, 1, 1.0, None),
        ("u", "cafe", JANUARY, 2, 2 / 3, None),
        ("u", "cafe", FEBRUARY, 1, 0.5, 2 / 3),
        ("u", "gym", FEBRUARY, 1, 0.5, 0.0),
        ("v", "cafe", FEBRUARY, 1, 1.0, None),
    ]
    assert_rows("monthly_checkin_probability", expected, checkins=CHECKINS)


def test_user_visit_profiles(assert_rows):
    entropy = 2 * (3 / 8) * math.log2(8 / 3) + (2 / 8) * 2
    expected = [("u", 8, 3, "bar", 3 / 8, entropy), ("v", 1, 1, "cafe", 1.0, 0.0)]
    assert_rows("user_visit_profiles", expected, checkins=CHECKINS)


def test_returning_visitors(assert_rows):
    expected = [
        ("bar", JANUARY, 1, 1, 0),
        ("bar", APRIL, 1, 0, 0),
        ("cafe", JANUARY, 1, 1, 0),
        ("cafe", FEBRUARY, 2, 1, 1),
        ("gym", FEBRUARY, 1, 1, 0),
    ]
    assert_rows("returning_visitors", expected, checkins=CHECKINS)


def test_rising_terms(assert_rows):
    expected = [
        ("2002", "rain", 3, 1, 0.25, 2),
        ("2002", "tax", 1, 0, 0.25, 3),
        ("2002", "vote", 2, 0, 0.5, 1),
    ]
    assert_rows("rising_terms", expected)


def test_period_similarity(assert_rows):
    norm_product = math.hypot(IN_TWO, 0.954243) * math.hypot(0.528274, 0.954243, IN_ONE)
    expected = [
        ("2001", "2002", 1, 0.25, IN_TWO * 0.528274 / norm_product),
        ("2001", "2004", 0, 0.0, None),
        ("2002", "2004", 0, 0.0, None),
    ]
    assert_rows("period_similarity", expected)


def test_representative_headlines(assert_rows):
    expected = [
        (0, "2001", IN_TWO + 0.954243, 1),
        (1, "2001", 0.954243, 2),
        (2, "2002", 0.528274 + 0.954243, 1),
        (4, "2002", 0.528274 + IN_ONE, 2),
    ]
    assert_rows("representative_headlines", expected)


def test_top_phrases(assert_rows):
    expected = [
        ("2001", "rain fire", IN_ONE, 1),
        ("2001", "rain rain", IN_ONE, 2),
        ("2002", "rain vote", 0.954243, 1),
    ]
    assert_rows("top_phrases", expected)


def test_stopword_audit(assert_rows):
    expected = [("of", "unused", 0), ("rain", "candidate", 4), ("the", "used", 2)]
    assert_rows("stopword_audit", expected, headlines=HEADLINES[:6])


def test_nearest_headlines(assert_rows):
    headlines = [
        (None, text) for text in ("aaab", "aab", "AAB", "ab", "a", None, "aab")
    ]
    expected = [
        (0, 0, 0.948683, 3),
        (0, 1, 1.0, 1),
        (0, 3, 0.707107, 4),
        (0, 6, 1.0, 2),
    ]
    phrases = [("aab",), ("a",)]
    assert_rows(
        "nearest_headlines", expected, headlines=headlines, watch_phrases=phrases
    )


def test_frequent_token_sets(assert_rows):
    records = [(1, ["c", "a", "b", "a"])] * 10 + [(2, ["a", "d", None])] * 9
    records += [(2, ["d"]), (1, None)]
    expected = [
        ("a", None, None, 1, 19),
        ("a", "b", None, 2, 10),
        ("a", "b", "c", 3, 10),
        ("a", "c", None, 2, 10),
        ("b", None, None, 1, 10),
        ("b", "c", None, 2, 10),
        ("c", None, None, 1, 10),
        ("d", None, None, 1, 10),
    ]
    assert_rows("frequent_token_sets", expected, token_sets=records)


def test_jaccard_threshold_profile(assert_rows):
    sets = [
        (1, "abcd"),
        (1, "abcd"),
        (1, "xy"),
        (2, "abcd"),
        (2, "abce"),
        (2, "xz"),
        (2, ""),
    ]
    expected = [(30, 5, 3, 3), (40, 4, 2, 2), (50, 4, 2, 2), (60, 4, 2, 2)]
    expected += [(percent, 2, 2, 1) for percent in (70, 80, 90, 100)]
    records = [(side, list(tokens)) for side, tokens in sets]
    assert_rows("jaccard_threshold_profile", expected, token_sets=records)


def test_student_standing(assert_rows):
    expected = [
        ("ann", 2, 85.0, 75.0, 1, (2 / 3 + 1) / 2),
        ("bob", 1, 80.0, 60.0, 1, 1 / 3),
        ("cy", 1, 20.0, 60.0, 3, 1.0),
    ]
    assert_rows("student_standing", expected, grades=GRADES)


def test_adjusted_course_averages(assert_rows):
    # The gap between courses starts at 30, and each iteration moves it two thirds of the way
    # to Ann's gap of 10. The weighted sum of the averages, 3 * art + law, stays at 270.
    gap = 10 + 20 * (1 / 3) ** 9
    art_avg = (270 - gap) / 4
    expected = [("art", 3, 60.0, art_avg), ("law", 1, 90.0, art_avg + gap)]
    assert_rows("adjusted_course_averages", expected, grades=GRADES)


def test_course_regrades(assert_rows):
    assert_rows(
        "course_regrades",
        [("art", 3, 1, 0, 30.0), ("law", 1, 0, 1, -10.0)],
        grades=GRADES,
    )


def test_reconcile_grades(assert_rows):
    lines = [
        ("ann:art,80.0;art,50;law,90;law,100",),
        ("bob:art,81;art,81;law,7;gym,NA",),
        ("cy",),
    ]
    expected = [
        ("bob", "art", 80.0, "flat", 1, True),
        ("bob", "art", 81.0, "nested", 2, True),
        ("bob", "law", 7.0, "nested", 1, False),
        ("cy", "art", 20.0, "flat", 1, False),
    ]
    assert_rows("reconcile_grades", expected, grades=GRADES, transcript_lines=lines)


def test_top_users_per_location(assert_rows):
    expected = [
        ("bar", "u", 3, 3 / 8, 1),
        ("cafe", "u", 3, 3 / 8, 2),
        ("cafe", "v", 1, 1.0, 1),
    ]
    assert_rows(
        "top_users_per_location",
        [*expected, ("gym", "u", 2, 0.25, 1)],
        checkins=CHECKINS,
    )


def test_location_transitions(assert_rows):
    # Ordered by timestamp, the visits are cafe -> bar -> cafe -> gym.
    visits = [("gym", 4), ("cafe", 1), ("cafe", 3), ("bar", 2)]
    checkins = [
        ("u", location, datetime(2023, 1, 1, 9, minute)) for location, minute in visits
    ]
    expected = [
        ("bar", "cafe", 1, 1.0),
        ("cafe", "bar", 1, 0.5),
        ("cafe", "gym", 1, 0.5),
    ]
    assert_rows("location_transitions", expected, checkins=checkins)


def test_top_terms_by_month(assert_rows):
    headlines = [("20010101", "rain fire"), ("20010131", "fire"), ("20010201", "rain")]
    expected = [
        ("200101", "fire", 0.60206, 1),
        ("200101", "rain", 0, 2),
        ("200102", "rain", 0, 1),
    ]
    assert_rows(
        "top_terms_by_month", expected, headlines=[*headlines, ("20011301", "no month")]
    )


def test_term_cooccurrence(assert_rows):
    rain_pairs = [
        ("rain", "fire", 1, 0.25),
        ("rain", "tax", 1, 0.25),
        ("rain", "vote", 2, 0.5),
    ]
    other_pairs = [
        ("fire", "rain", 1, 1.0),
        ("tax", "rain", 1, 1.0),
        ("vote", "rain", 2, 1.0),
    ]
    assert_rows("term_cooccurrence", sorted(rain_pairs + other_pairs))


def test_term_period_spread(assert_rows):
    expected = [("fire", 1, 3, "2001", "2001", 2), ("rain", 2, 3, "2001", "2002", 4)]
    expected += [("tax", 1, 3, "2002", "2002", 1), ("vote", 1, 3, "2002", "2002", 2)]
    assert_rows("term_period_spread", expected)


def test_similar_headlines(assert_rows):
    texts = ["a b c d", "d c b a the", "a b c d e", "a b c", "a b c x"]
    assert_rows(
        "similar_headlines", [(0, 2, 0.8, 2, 1)], headlines=[(None, t) for t in texts]
    )


def test_course_grade_summary(assert_rows):
    art_summary = ("art", 4, 57.5, math.sqrt(825), 20.0, 42.5, 65.0, 80.0, 80.0)
    law_summary = (
        "law",
        3,
        200 / 3,
        math.sqrt(7300 / 3),
        10.0,
        50.0,
        90.0,
        95.0,
        100.0,
    )
    assert_rows("course_grade_summary", [art_summary, law_summary], grades=GRADES)


def test_top_grades_per_course(assert_rows):
    grades = [(f"s{i}", "art", 50.0) for i in range(11)] + [("best", "art", 51.0)]
    expected = [(i, "art", i + 2, f"s{i}", 50.0) for i in range(9)] + [
        (11, "art", 1, "best", 51.0)
    ]
    assert_rows("top_grades_per_course", expected, grades=grades)


# Tokens in ascending order of frequency: d, z, b, c, a.
RECORDS = [(1, ["a", "b", "c"]), (1, ["z"]), (2, ["d", "c", "b", "a"]), (2, ["a", "a"])]
EXPECTED_RECORD_RESULTS = {
    "token_frequency": [
        ("a", 1, 2, 3, 5),
        ("b", 1, 1, 2, 3),
        ("c", 1, 1, 2, 4),
        ("d", 0, 1, 1, 1),
        ("z", 1, 0, 1, 2),
    ],
    "tokens_rarest_first": [
        *[
            (1, 0, 1, "b", 2, 3),
            (1, 0, 2, "c", 2, 3),
            (1, 0, 3, "a", 3, 3),
            (1, 1, 1, "z", 1, 1),
        ],
        *[
            (2, 2, 1, "d", 1, 4),
            (2, 2, 2, "b", 2, 4),
            (2, 2, 3, "c", 2, 4),
            (2, 2, 4, "a", 3, 4),
        ],
        (2, 3, 1, "a", 3, 1),
    ],
    "prefix_index": [("b", 1, 0, 3, 2), ("b", 2, 2, 4, 2)],
    "candidate_overlaps": [(0, 2, 3, 4, 0.75)],
    "jaccard_best_match": [(0, 2, 0.75, 2), (1, None, None, 0)],
    "similar_record_groups": [
        (1, 0, 1, 0, 2),
        (1, 1, 1, 1, 1),
        (2, 2, 1, 0, 2),
        (2, 3, 2, 3, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RECORD_RESULTS)
def test_token_set_queries(assert_rows, name):
    assert_rows(name, EXPECTED_RECORD_RESULTS[name], token_sets=RECORDS)
