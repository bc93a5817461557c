"""Test that encounters are counted without enumerating pairs and incidental ones do not merge groups."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql.functions import col, lit, make_dt_interval

from tallymark.analyses.companions import (
    count_encounters_per_checkin,
    find_companion_groups,
    count_encounters_per_location,
)
from tests.helpers import make_df, collect_sorted

CHECKINS_SCHEMA = "user_id string, loc_id string, check_in_time timestamp_ntz"
HOUR = timedelta(hours=1)
MOMENT = timedelta(microseconds=1)
# A one-hour DST gap starts two hours later in the test time zone.
MIDNIGHT = datetime(2023, 3, 12)


def test_counts_match_brute_force_at_microsecond_precision(spark):
    rng = random.Random(0)
    users = ["bot"] * 9 + [*"abcdefghij", None]
    locations = ["hub"] * 4 + ["bar", "park", None]
    times = [
        MIDNIGHT + step * HOUR / 3 + n * MOMENT
        for step in range(-9, 15)
        for n in (-1, 0, 1)
    ]
    rows = [
        (rng.choice(users), rng.choice(locations), rng.choice([*times, None]))
        for _ in range(500)
    ]
    distinct_rows = sorted({row for row in rows if None not in row})

    def count_encounters(user, location, time):
        return sum(
            u != user and loc == location and abs(t - time) <= HOUR
            for u, loc, t in distinct_rows
        )

    result = count_encounters_per_checkin(
        make_df(spark, rows + rows[:50], CHECKINS_SCHEMA), HOUR
    )
    assert collect_sorted(result) == [
        (*row, count_encounters(*row)) for row in distinct_rows
    ]


def test_counts_billions_of_encounters_at_one_location(spark):
    n_users = 100_000
    start = lit(str(MIDNIGHT - HOUR / 2)).cast("timestamp_ntz")
    time = start + make_dt_interval(secs=col("id") % 3601)
    hot_location_df = spark.range(n_users).select(
        col("id").cast("string"), lit("stadium"), time
    )
    single_user_df = make_df(
        spark,
        [("1", "bar", MIDNIGHT), ("1", "bar", MIDNIGHT + MOMENT)],
        CHECKINS_SCHEMA,
    )
    assert collect_sorted(
        count_encounters_per_location(single_user_df.union(hot_location_df), HOUR)
    ) == [
        ("bar", 2, 0, 2, 0),
        ("stadium", n_users, n_users * (n_users - 1) // 2, 0, n_users - 1),
    ]


def test_user_at_every_location_is_excluded_from_groups(spark):
    visits = {
        "ab": ["bar", "club"],
        "bc": ["park", "zoo"],
        "xy": ["pool", "gym"],
        "cx": ["mall"],
    }
    rows = [
        (user, location, MIDNIGHT)
        for pair in visits
        for user in pair
        for location in visits[pair]
    ]
    rows += [
        ("bot", location, MIDNIGHT)
        for locations in visits.values()
        for location in locations
    ]
    rows += [("bot", f"elsewhere {n}", MIDNIGHT) for n in range(20)]

    groups = find_companion_groups(
        make_df(spark, rows, CHECKINS_SCHEMA), HOUR, 2, Fraction(1, 2)
    )

    transitive_group = [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)]
    assert collect_sorted(groups) == [
        *transitive_group,
        ("x", "x", 2, 1),
        ("y", "x", 2, 1),
    ]
