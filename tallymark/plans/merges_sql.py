"""DuckDB SQL equivalents of the queries in :mod:`tallymark.plans.merges`, as full recomputes."""

from tallymark.plans import common_sql as common

MERGE_CHECKIN_COUNTS = f"""
SELECT user_id, loc_id, count(*) FILTER (is_old) AS old_n, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS prob
FROM (
    SELECT user_id, loc_id, true AS is_old FROM checkins
    UNION ALL SELECT user_id, loc_id, false FROM {common.DELIVERED_CHECKINS})
WHERE user_id IS NOT NULL AND loc_id IS NOT NULL GROUP BY user_id, loc_id"""

MERGE_TERM_COUNTS = f"""
WITH everything AS (
    SELECT period, headline FROM {common.DATED_HEADLINES}
    UNION ALL SELECT period, headline FROM {common.DELIVERED_HEADLINES})
SELECT period, term, coalesce(earlier.tf, 0) AS old_tf, merged.tf, merged.weight
FROM {common.tfidf_weights_sql("everything")} merged
LEFT JOIN {common.tfidf_weights_sql(common.DATED_HEADLINES)} earlier USING (period, term)"""

REFRESH_SIMILAR_PAIRS = f"""
WITH upserted AS (
    SELECT * FROM {common.DELIVERED_RECORDS}
    UNION ALL
    SELECT * FROM {common.RECORDS} ANTI JOIN {common.DELIVERED_RECORDS} USING (side, rid)),
earlier AS (SELECT * FROM {common.cross_side_overlaps(common.RECORDS)} WHERE sim >= 0.6),
later AS (SELECT * FROM {common.cross_side_overlaps("upserted")} WHERE sim >= 0.6)
SELECT rid1, rid2, earlier.sim AS old_sim, later.sim AS new_sim
FROM earlier FULL JOIN later USING (rid1, rid2)"""

UPSERT_GRADES = f"""
WITH delivered AS (
    SELECT student, course, arg_max(grade, line_no) AS grade
    FROM {common.DELIVERED_GRADES} WHERE grade IS NOT NULL GROUP BY student, course)
SELECT student, course, earlier.grade AS old_grade,
       coalesce(delivered.grade, earlier.grade) AS grade,
       CASE WHEN earlier.grade IS NULL THEN 'inserted'
            WHEN earlier.grade <> delivered.grade THEN 'updated' ELSE 'unchanged' END AS action
FROM {common.CURRENT_GRADES} earlier FULL JOIN delivered USING (student, course)"""
