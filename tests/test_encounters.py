"""Test that encounters match brute force and join size stays linear in check-ins at hot locations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tallymark.analyses import encounters
from tallymark.analyses.encounters import find_user_encounters
from tallymark.operators import bands
from tests.helpers import count_join_rows, make_df, collect_sorted

CHECKINS_SCHEMA = "user_id string, loc_id string, check_in_time timestamp_ntz"
HOUR = timedelta(hours=1)
# Daylight saving time starts two hours later in the test time zone.
MIDNIGHT = datetime(2023, 3, 12)


def brute_force_encounters(rows, max_gap, min_locations):
    events_by_pair = defaultdict(list)
    for first, second in combinations(
        sorted({row for row in rows if None not in row}), 2
    ):
        if (
            first[0] != second[0]
            and first[1] == second[1]
            and abs(first[2] - second[2]) <= max_gap
        ):
            events_by_pair[first[0], second[0]].append(
                (min(first[2], second[2]), first[1])
            )
    pairs = [
        (
            *pair,
            len(events),
            len({location for _, location in events}),
            min(events)[0],
            max(events)[0],
        )
        for pair, events in sorted(events_by_pair.items())
    ]
    return [pair for pair in pairs if pair[3] >= min_locations]


@pytest.mark.parametrize("crowd_rows", [1, 100])
def test_handles_window_boundary_midnight_and_equal_timestamps(spark, crowd_rows):
    evening = MIDNIGHT - HOUR / 2
    dst_gap = MIDNIGHT + 2.5 * HOUR
    rows = [
        ("9", "bar", evening),
        ("10", "bar", evening + HOUR),
        ("10", "bar", evening + HOUR),
    ]
    rows += [
        ("9", "club", dst_gap),
        ("10", "club", dst_gap),
        ("10", "club", dst_gap - HOUR / 4),
    ]
    rows += [
        ("late", "bar", evening),
        ("late", "club", dst_gap + HOUR + timedelta(microseconds=1)),
    ]
    rows += [
        (None, "bar", evening),
        (None, "club", dst_gap),
        ("9", None, dst_gap),
        ("late", None, dst_gap),
    ]
    actual = find_user_encounters(
        make_df(spark, rows, CHECKINS_SCHEMA), HOUR, 2, crowd_rows=crowd_rows
    )
    assert collect_sorted(actual) == [("10", "9", 3, 2, evening, dst_gap)]


@pytest.mark.parametrize(
    "minutes, min_locations, crowd_rows",
    [(60, 2, 10_000), (60, 2, 12), (25, 3, 3), (60, 1, 12)],
)
def test_matches_brute_force_with_skewed_users_and_locations(
    spark, minutes, min_locations, crowd_rows
):
    rng = random.Random(crowd_rows)
    max_gap = timedelta(minutes=minutes)
    users = ["bot"] * 75 + ["other bot"] * 20 + [str(n) for n in range(130)]
    locations = (
        ["hub"] * 15 + ["mall"] * 8 + ["park"] * 5 + [f"p{n}" for n in range(17)]
    )
    rows = [
        (
            rng.choice(users),
            rng.choice(locations),
            MIDNIGHT + rng.randrange(-150, 150) * HOUR / 12,
        )
        for _ in range(1200)
    ]
    checkins = make_df(spark, rows, CHECKINS_SCHEMA)
    actual = find_user_encounters(
        checkins, max_gap, min_locations, crowd_rows=crowd_rows
    )
    assert (
        collect_sorted(actual)
        == brute_force_encounters(rows, max_gap, min_locations)
        != []
    )


def test_users_meeting_at_only_one_hot_location_are_not_paired(spark, monkeypatch):
    join_row_counts = count_join_rows(monkeypatch, bands, encounters)
    # Each user shares a day at the station with 199 others and a day at the stadium with 199 more.
    days = [MIDNIGHT + timedelta(days=day) for day in range(200)]
    rows = [(str(n), "station", days[n % 200]) for n in range(40_000)]
    rows += [(str(n), "stadium", days[n // 200]) for n in range(40_000)]
    rows += [("guard", "station", day) for day in days]
    rows += [("friend", "station", days[7]), ("friend", "stadium", days[0] + HOUR)]

    actual = find_user_encounters(make_df(spark, rows, CHECKINS_SCHEMA), HOUR, 2)

    assert collect_sorted(actual) == [("7", "friend", 2, 2, days[0], days[7])]
    assert sum(join_row_counts) < 12 * len(rows)


def test_time_bands_reject_fractional_second_intervals(spark):
    with pytest.raises(ValueError, match="whole seconds"):
        bands.assign_time_bands(
            make_df(spark, [], CHECKINS_SCHEMA),
            "check_in_time",
            timedelta(milliseconds=1500),
        )
