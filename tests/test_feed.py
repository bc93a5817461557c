"""Tests for data quality checks on the check-in feed, using hand-computed examples."""

from datetime import datetime, timedelta

from tallymark.analyses import feed
from tallymark.sources.tables import SCHEMAS
from tests.helpers import make_df, collect_sorted

NOON = datetime(2023, 3, 12, 12)


def test_lateness_rounds_up_to_whole_days(spark):
    lags = [0, 0, 1, 86_400, 86_401]
    rows = [
        (seq, "u", "a", NOON - timedelta(seconds=lag)) for seq, lag in enumerate(lags)
    ]
    checkins = make_df(spark, [*rows, (9, "u", "a", None)], SCHEMAS["checkins"])
    assert collect_sorted(feed.compute_checkin_lateness(checkins)) == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_only_users_active_at_all_hours_are_flagged_as_automated(spark):
    active_hours = {
        "bot": range(24),
        "day": range(3, 21),
        "night": [*range(9), *range(15, 24)],
    }
    active_hours["rare"] = range(0, 24, 6)
    rows = [
        (0, user, "a", NOON.replace(hour=hour))
        for user in active_hours
        for hour in active_hours[user]
    ]
    actual = feed.detect_automated_users(
        make_df(spark, rows, SCHEMAS["checkins"]), 10, min_share=0.01
    )
    assert collect_sorted(actual) == [("bot", 24, 0.25)]
