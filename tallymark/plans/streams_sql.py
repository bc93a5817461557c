"""DuckDB reference queries for :mod:`tallymark.plans.streams`, run as one batch over all input."""

from tallymark.plans import common_sql as common

STREAM_CHECKIN_PROBABILITY = f"""
SELECT user_id, loc_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS prob
FROM {common.DELIVERED_CHECKINS} GROUP BY user_id, loc_id"""

STREAM_CHECKIN_DEDUP = f"""
SELECT min(seq) AS seq, user_id, loc_id, check_in_time FROM {common.TIMED_CHECKINS} GROUP BY ALL"""

STREAM_HOURLY_VISITS = """
SELECT loc_id, date_trunc('hour', check_in_time) AS hour_start,
       count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM checkins WHERE loc_id IS NOT NULL AND check_in_time IS NOT NULL GROUP BY ALL"""

STREAM_USER_OUTINGS = f"""
SELECT user_id, min(check_in_time) AS start_time, max(check_in_time) AS end_time,
       count(*) AS n_checkins, count(DISTINCT loc_id) AS n_locations
FROM (
    SELECT *, count(*) FILTER (check_in_time > time_before + INTERVAL 60 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY check_in_time, seq) AS outing
    FROM (
        SELECT *, lag(check_in_time)
                      OVER (PARTITION BY user_id ORDER BY check_in_time, seq) AS time_before
        FROM {common.TIMED_CHECKINS}))
GROUP BY user_id, outing"""

STREAM_TOP_TERMS = common.top_terms_sql(common.DATED_HEADLINES)

STREAM_JACCARD_JOIN = f"""
SELECT rid1, rid2, sim FROM {common.cross_side_overlaps(common.RECORDS)} WHERE sim >= 0.6"""

STREAM_COURSE_AVERAGES = f"""
SELECT course, count(grade) AS n_grades, avg(grade) AS avg_grade
FROM {common.TRANSCRIPT_ENTRIES} GROUP BY course"""

STREAM_COURSE_LEADERS = f"""
SELECT course, student, grade,
       row_number() OVER (PARTITION BY course ORDER BY grade DESC, seq)::INT AS rank
FROM {common.CURRENT_GRADES} QUALIFY rank <= 10"""
