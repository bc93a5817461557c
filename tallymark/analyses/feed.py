"""Data quality checks on the check-in feed, for operators of downstream jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_part, least, lit, pmod

from tallymark.operators.ranking import running_max

_QUIET_WINDOW_HOURS = 6


def compute_checkin_lateness(checkins: DataFrame) -> DataFrame:
    """Return a histogram of late-arriving check-ins as ``days_late, n_checkins``.

    Lateness is the lag behind the maximum event time seen so far, rounded up to whole days, so 0
    means the row arrived in order. The result shows how long daily aggregates keep changing and how
    far back the streaming jobs need to read.
    """
    events = checkins.filter(col("check_in_time").isNotNull()).select(
        "seq", "check_in_time"
    )
    with_max_time = running_max(events, [], ["seq"], "check_in_time", "latest")
    lag = col("latest") - col("check_in_time") + timedelta(days=1, microseconds=-1)
    days_late = date_part(lit("day"), lag).alias("days_late")
    return with_max_time.groupBy(days_late).agg(count("*").alias("n_checkins"))


def detect_automated_users(
    checkins: DataFrame, min_checkins: int, min_share: float
) -> DataFrame:
    """Return ``user_id, n_checkins, quietest_share`` for high-volume users that are likely bots.

    Human users are inactive while asleep, whatever the time of day. A user is flagged if their
    least active six-hour window of the day still contains at least ``min_share`` of their
    check-ins. Uniform activity gives a share of 0.25.
    """
    hour = F.hour("check_in_time")
    window_counts = [
        count_if(pmod(hour - start, 24) < _QUIET_WINDOW_HOURS) for start in range(24)
    ]
    by_user = checkins.dropna(subset=["user_id", "check_in_time"]).groupBy("user_id")
    user_stats = by_user.agg(
        count("*").alias("n_checkins"),
        (least(*window_counts) / count("*")).alias("quietest_share"),
    )
    active_users = user_stats.filter(col("n_checkins") >= min_checkins)
    return active_users.filter(col("quietest_share") >= min_share)
