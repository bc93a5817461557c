"""Shared DuckDB SQL fragments."""

WHITESPACE = r"'[ \t\n\x0B\f\r]+'"
STOPWORDS = f"(SELECT unnest(string_split_regex(raw_line, {WHITESPACE})) term FROM stopword_lines)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator / denominator``, rounded half up to six decimal places."""
    return f"((2000000 * ({numerator})::BIGINT + ({denominator})) // (2 * ({denominator}))) / 1e6"


def plain_decimal(expr: str) -> str:
    """Build SQL that casts a plain decimal string to a double, or yields null for other input."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?') THEN {expr}::DOUBLE END"


def all_overlaps(relation: str, join_condition: str) -> str:
    """Build SQL for the Jaccard similarity of record pairs in ``relation (side, rid, token)``.

    Pairs must share a token and satisfy ``join_condition``. No similarity threshold is applied.
    """
    with_sizes = (
        f"(SELECT *, count(*) OVER (PARTITION BY side, rid) AS n FROM {relation})"
    )
    return f"""(
    SELECT *, {rounded_ratio("n_common", "n_union")} AS sim
    FROM (
        SELECT a.side, a.rid AS rid1, b.rid AS rid2,
               count(*) AS n_common, a.n + b.n - count(*) AS n_union
        FROM {with_sizes} a JOIN {with_sizes} b ON a.token = b.token AND {join_condition}
        GROUP BY a.side, a.rid, b.rid, a.n, b.n))"""


def cross_side_overlaps(relation: str) -> str:
    """Apply :func:`all_overlaps` between sides 1 and 2 of ``relation (side, rid, tokens)``."""
    exploded_tokens = f"(SELECT side, rid, unnest(tokens) AS token FROM {relation})"
    return all_overlaps(exploded_tokens, "a.side = 1 AND b.side = 2")


def terms_sql(relation: str) -> str:
    """Build SQL that explodes each ``headline`` into its distinct terms, excluding stop words."""
    return f"""(
    SELECT * FROM (
        SELECT *, unnest(list_distinct(string_split(headline, ' '))) AS term FROM {relation})
    WHERE term <> '' AND term NOT IN {STOPWORDS})"""


def tfidf_weights_sql(relation: str) -> str:
    """Build SQL for the TF-IDF weights of the terms in ``relation (period, headline)``."""
    return f"""(
    SELECT *, round(tf * log10(n_periods / term_periods), 6) AS weight
    FROM (
        SELECT period, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS term_periods,
               (SELECT count(DISTINCT period) FROM {relation}) AS n_periods
        FROM {terms_sql(relation)} GROUP BY period, term))"""


def top_terms_sql(relation: str) -> str:
    """Build SQL for the top 20 terms per period in ``relation (period, headline)``, by TF-IDF."""
    return f"""
SELECT period, term, weight,
       row_number() OVER (PARTITION BY period ORDER BY weight DESC, term)::INT AS rank
FROM {tfidf_weights_sql(relation)} QUALIFY rank <= 20"""


VISITS = """(
    SELECT user_id, loc_id, count(*) AS n FROM checkins
    WHERE user_id IS NOT NULL AND loc_id IS NOT NULL GROUP BY user_id, loc_id)"""

TIMED_CHECKINS = """(
    SELECT * FROM checkins
    WHERE user_id IS NOT NULL AND loc_id IS NOT NULL AND check_in_time IS NOT NULL)"""

DATED_HEADLINES = """(
    SELECT *, pub_date[1:4] AS period FROM headlines WHERE regexp_matches(pub_date, '^[0-9]{4}'))"""

RECORDS = """(
    SELECT DISTINCT side, rid, list_sort(list_distinct(tokens)) AS tokens FROM token_sets)"""

VALID_GRADES = "(SELECT * FROM grades WHERE course IS NOT NULL AND isfinite(grade))"

CURRENT_GRADES = f"""(
    SELECT * FROM {VALID_GRADES} WHERE student IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY student, course))"""

DELIVERED_CHECKINS = """(
    SELECT line_no, f[1] AS user_id, f[2] AS loc_id, array_to_string(f[3:], ',') AS time_text
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM checkin_lines) WHERE len(f) >= 3)"""

DELIVERED_HEADLINES = """(
    SELECT line_no, split_part(raw_line, ',', 1) AS pub_date, raw_line[1:4] AS period,
           substr(raw_line, strpos(raw_line, ',') + 1) AS headline
    FROM headline_lines WHERE contains(raw_line, ',') AND regexp_matches(raw_line, '^[0-9]{4}'))"""

TOKEN_SET_LINES = f"""(
    SELECT line_no, side, f[1]::BIGINT AS rid, list_sort(list_distinct(f[2:])) AS tokens,
           line_no = max(line_no) OVER (PARTITION BY side, f[1]::BIGINT) AS is_last
    FROM (
        SELECT *, list_filter(string_split_regex(raw_line, {WHITESPACE}), lambda x: x <> '') AS f
        FROM token_set_lines)
    WHERE regexp_full_match(f[1], '[0-9]{{1,18}}'))"""

DELIVERED_RECORDS = f"(SELECT side, rid, tokens FROM {TOKEN_SET_LINES} WHERE is_last)"

DELIVERED_GRADES = f"""(
    SELECT line_no, f[1] AS student, f[2] AS course, {plain_decimal("f[3]")} AS grade
    FROM (SELECT *, string_split(raw_line, ' ') AS f FROM grade_lines)
    WHERE len(f) >= 3 AND f[1] <> '' AND f[2] <> '')"""

TRANSCRIPT_ENTRIES = f"""(
    SELECT line_no, place, student, f[1] AS course, {plain_decimal("f[2]")} AS grade
    FROM (
        SELECT line_no, student, generate_subscripts(entries, 1) AS place,
               string_split(unnest(entries), ',') AS f
        FROM (
            SELECT line_no, split_part(raw_line, ':', 1) AS student,
                   string_split(substr(raw_line, strpos(raw_line, ':') + 1), ';') AS entries
            FROM transcript_lines WHERE contains(raw_line, ':')))
    WHERE f[1] <> '')"""
