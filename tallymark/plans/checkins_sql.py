"""DuckDB SQL equivalents of the queries in :mod:`tallymark.plans.checkins`."""

from tallymark.plans.common_sql import TIMED_CHECKINS, VISITS, all_overlaps

_VISIT_PROBABILITIES = (
    f"(SELECT *, n / sum(n) OVER (PARTITION BY user_id) AS prob FROM {VISITS})"
)

MARGINAL_COUNTS = """
SELECT user_id, loc_id, false AS is_total, count(*) AS n FROM checkins GROUP BY user_id, loc_id
UNION ALL
SELECT user_id, NULL, true, count(*) FROM checkins GROUP BY user_id"""

TOP_USERS_PER_LOCATION = f"""
SELECT loc_id, user_id, n, prob,
       row_number() OVER (PARTITION BY loc_id ORDER BY prob DESC, user_id)::INT AS rank
FROM {_VISIT_PROBABILITIES} QUALIFY rank <= 10"""

MONTHLY_CHECKIN_PROBABILITY = f"""
WITH counts AS (
    SELECT user_id, loc_id, date_trunc('month', check_in_time)::DATE AS month_start, count(*) AS n
    FROM {TIMED_CHECKINS} GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY user_id, month_start) AS prob FROM counts),
earlier AS (
    SELECT user_id, loc_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, prob
    FROM shares),
active AS (SELECT DISTINCT user_id, month_start, 0e0 AS prob FROM earlier)
SELECT shares.*, coalesce(earlier.prob, active.prob) AS prev_prob
FROM shares
LEFT JOIN earlier USING (user_id, loc_id, month_start)
LEFT JOIN active USING (user_id, month_start)"""

USER_VISIT_PROFILES = f"""
SELECT user_id, sum(n)::BIGINT AS n_checkins, count(*) AS n_locations,
       first(loc_id ORDER BY n DESC, loc_id) AS top_loc_id, max(prob) AS top_prob,
       sum(prob * log2(1 / prob)) AS entropy
FROM {_VISIT_PROBABILITIES} GROUP BY user_id"""

LOCATION_COVISITS = f"""
WITH visitors AS (SELECT 1 AS side, loc_id AS rid, user_id AS token FROM {VISITS})
SELECT rid1 AS loc1, rid2 AS loc2, n_common, n_union, sim
FROM {all_overlaps("visitors", "a.rid < b.rid")} WHERE n_common >= 3"""

SIMILAR_USERS = f"""
WITH places AS (
    SELECT 1 AS side, user_id AS rid, loc_id AS token FROM {VISITS}
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)
SELECT rid1 AS user1, rid2 AS user2, n_common::INT AS n_common, sim
FROM {all_overlaps("places", "a.rid < b.rid")} WHERE sim >= 0.6"""

USER_ENCOUNTERS = f"""
WITH once AS (SELECT DISTINCT user_id, loc_id, check_in_time AS time FROM {TIMED_CHECKINS})
SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS n_encounters,
       count(DISTINCT a.loc_id) AS n_locations,
       min(least(a.time, b.time)) AS first_time, max(least(a.time, b.time)) AS last_time
FROM once a JOIN once b ON a.loc_id = b.loc_id AND a.user_id < b.user_id
WHERE b.time BETWEEN a.time - INTERVAL 60 MINUTE AND a.time + INTERVAL 60 MINUTE
GROUP BY a.user_id, b.user_id HAVING n_locations >= 2"""

LOCATION_ENCOUNTERS = f"""
WITH once AS (SELECT DISTINCT user_id, loc_id, check_in_time AS time FROM {TIMED_CHECKINS}),
counted AS (
    SELECT a.loc_id, count(*) FILTER (a.user_id <> b.user_id) AS n
    FROM once a JOIN once b ON a.loc_id = b.loc_id
    WHERE b.time BETWEEN a.time - INTERVAL 60 MINUTE AND a.time + INTERVAL 60 MINUTE
    GROUP BY a.loc_id, a.user_id, a.time)
SELECT loc_id, count(*) AS n_checkins, (sum(n) // 2)::BIGINT AS n_encounters,
       count(*) FILTER (n = 0) AS n_alone, max(n) AS most_encounters
FROM counted GROUP BY loc_id"""

COMPANION_GROUPS = f"""
WITH RECURSIVE places AS (
    SELECT user_id, count(DISTINCT loc_id) AS n FROM {TIMED_CHECKINS} GROUP BY user_id),
companions AS MATERIALIZED (
    SELECT user1, user2
    FROM ({USER_ENCOUNTERS}) JOIN places a ON a.user_id = user1 JOIN places b ON b.user_id = user2
    WHERE 10 * n_locations >= greatest(a.n, b.n)),
links AS (
    SELECT user1 AS from_user, user2 AS to_user FROM companions
    UNION ALL SELECT user2, user1 FROM companions),
reached AS (
    SELECT from_user AS user_id, count(*) AS n_companions, from_user FROM links GROUP BY from_user
    UNION
    SELECT user_id, n_companions, to_user FROM reached JOIN links USING (from_user))
SELECT user_id, min(from_user) AS group_id, count(*) AS group_size, n_companions
FROM reached GROUP BY user_id, n_companions"""

CHECKIN_CORE = f"""
WITH RECURSIVE peeled AS (
    SELECT *, false AS settled FROM {VISITS}
    UNION ALL
    SELECT user_id, loc_id, n, all_stay
    FROM (
        SELECT *, bool_and(stays) OVER () AS all_stay
        FROM (
            SELECT *, least(count(*) OVER (PARTITION BY user_id),
                            count(*) OVER (PARTITION BY loc_id)) >= 5 AS stays
            FROM peeled WHERE NOT settled))
    WHERE stays)
SELECT user_id, loc_id, n FROM peeled WHERE settled"""

LOCATION_TRANSITIONS = f"""
SELECT from_loc, loc_id AS to_loc, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY from_loc) AS prob
FROM (
    SELECT *, lag(loc_id) OVER by_time AS from_loc, lag(check_in_time) OVER by_time AS left_at
    FROM {TIMED_CHECKINS} WINDOW by_time AS (PARTITION BY user_id ORDER BY check_in_time, seq))
WHERE from_loc <> loc_id AND check_in_time <= left_at + INTERVAL 24 HOUR
GROUP BY from_loc, loc_id"""

LOCATION_PAGERANK = f"""
WITH RECURSIVE edges AS MATERIALIZED ({LOCATION_TRANSITIONS}),
nodes AS MATERIALIZED (SELECT loc_id, count(*) OVER () AS n FROM {TIMED_CHECKINS} GROUP BY loc_id),
ranks AS (
    SELECT 0 AS step, loc_id, 1e0 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, loc_id,
           0.15e0 / n + 0.85e0 * (
               coalesce(received, 0)
               + sum(if(loc_id IN (SELECT from_loc FROM edges), 0, score)) OVER () / n)
    FROM ranks JOIN nodes USING (loc_id)
    LEFT JOIN (
        SELECT to_loc AS loc_id, sum(score * prob) AS received
        FROM ranks JOIN edges ON loc_id = from_loc GROUP BY to_loc) USING (loc_id)
    WHERE step < 20)
SELECT loc_id, score FROM ranks WHERE step = 20"""

RETURNING_VISITORS = f"""
SELECT loc_id, month_start, count(*) AS n_visitors, count(*) FILTER (came_last IS NULL) AS n_new,
       count(*) FILTER (came_last + INTERVAL 1 MONTH = month_start) AS n_retained
FROM (
    SELECT *, lag(month_start) OVER (PARTITION BY loc_id, user_id ORDER BY month_start) AS came_last
    FROM (
        SELECT DISTINCT loc_id, user_id, date_trunc('month', check_in_time)::DATE AS month_start
        FROM {TIMED_CHECKINS}))
GROUP BY loc_id, month_start"""

CHECKIN_LATENESS = """
SELECT ceil((epoch_us(latest) - epoch_us(check_in_time)) / 86400e6)::INT AS days_late,
       count(*) AS n_checkins
FROM (SELECT check_in_time, max(check_in_time) OVER (ORDER BY seq) AS latest FROM checkins)
WHERE check_in_time IS NOT NULL GROUP BY days_late"""

SLEEPLESS_USERS = """
SELECT user_id, n_checkins, min(in_night) / n_checkins AS quietest_share
FROM (
    SELECT user_id, count(*) AS n_checkins,
           count(*) FILTER ((hour(check_in_time) + shift) % 24 < 6) AS in_night
    FROM checkins, range(24) shifts(shift)
    WHERE user_id IS NOT NULL AND check_in_time IS NOT NULL GROUP BY user_id, shift)
WHERE n_checkins >= 100 GROUP BY user_id, n_checkins HAVING quietest_share >= 0.15"""
