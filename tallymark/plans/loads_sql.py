"""DuckDB SQL equivalents of the queries in :mod:`tallymark.plans.loads`."""

from tallymark.plans import common_sql as common

_ISO = "'%Y-%m-%d %H:%M:%S'"
_DAY_FIRST = "'%d/%m/%Y, %H:%M:%S'"

LOAD_CHECKINS = f"""
SELECT line_no,
       CASE WHEN user_id IS NULL THEN 'malformed'
            WHEN exact THEN 'ok' ELSE 'bad_time' END AS status,
       user_id, loc_id, time_text, if(exact, parsed, NULL) AS check_in_time
FROM checkin_lines LEFT JOIN (
    SELECT *, try_strptime(time_text, [{_ISO}, {_DAY_FIRST}]) AS parsed,
           time_text IN (strftime(parsed, {_ISO}), strftime(parsed, {_DAY_FIRST}))
               AND year(parsed) >= 1 AS exact
    FROM {common.DELIVERED_CHECKINS}) USING (line_no)"""

LOAD_HEADLINES = f"""
SELECT line_no, if(period IS NULL, 'malformed', 'ok') AS status, pub_date, period, headline
FROM headline_lines LEFT JOIN {common.DELIVERED_HEADLINES} USING (line_no)"""

LOAD_TOKEN_SETS = f"""
SELECT line_no, side,
       CASE WHEN rid IS NULL THEN 'malformed'
            WHEN is_last THEN 'ok' ELSE 'superseded' END AS status,
       rid, len(tokens)::INT AS n_tokens, array_to_string(tokens, ' ') AS token_text
FROM token_set_lines LEFT JOIN {common.TOKEN_SET_LINES} USING (line_no, side)"""

LOAD_GRADES = f"""
SELECT line_no,
       CASE WHEN course IS NULL THEN 'malformed'
            WHEN grade IS NULL THEN 'no_grade' ELSE 'ok' END AS status,
       student, course, grade
FROM grade_lines LEFT JOIN {common.DELIVERED_GRADES} USING (line_no)"""

LOAD_TRANSCRIPTS = f"""
SELECT line_no, row_number() OVER (PARTITION BY line_no ORDER BY place)::INT AS pos,
       student, course, grade
FROM {common.TRANSCRIPT_ENTRIES}"""
