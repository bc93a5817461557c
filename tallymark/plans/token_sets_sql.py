"""DuckDB reference queries for :mod:`tallymark.plans.token_sets`.

Matches are computed by joining on all tokens, so they are independent of the prefix filter.
"""

from tallymark.plans.common_sql import RECORDS, all_overlaps, cross_side_overlaps

_MEMBERS = f"(SELECT side, rid, unnest(tokens) AS token FROM {RECORDS})"
_OVERLAPS = cross_side_overlaps(RECORDS)

TOKEN_FREQUENCY = f"""
SELECT token, count(*) FILTER (side = 1) AS freq1, count(*) FILTER (side = 2) AS freq2,
       count(*) AS freq, row_number() OVER (ORDER BY count(*), token) AS token_rank
FROM {_MEMBERS} GROUP BY token"""

TOKENS_RAREST_FIRST = f"""
SELECT side, rid, row_number() OVER (PARTITION BY side, rid ORDER BY freq, token)::INT AS pos,
       token, freq, count(*) OVER (PARTITION BY side, rid)::INT AS n
FROM (SELECT *, count(*) OVER (PARTITION BY token) AS freq FROM {_MEMBERS})"""

_PREFIXES = (
    f"(SELECT * FROM ({TOKENS_RAREST_FIRST}) WHERE pos <= n - ceil(0.599999 * n) + 1)"
)

PREFIX_INDEX = f"""
SELECT token, side, rid, n, count(*) OVER (PARTITION BY token) AS n_postings
FROM {_PREFIXES} QUALIFY n_postings >= 2"""

CANDIDATE_OVERLAPS = f"""
WITH prefixes AS {_PREFIXES},
candidates AS (
    SELECT DISTINCT a.rid AS rid1, b.rid AS rid2
    FROM prefixes a JOIN prefixes b ON a.token = b.token AND a.side = 1 AND b.side = 2
    WHERE least(a.n, b.n) >= 0.599999 * greatest(a.n, b.n))
SELECT rid1, rid2, n_common::INT AS n_common, n_union::INT AS n_union, sim
FROM candidates JOIN {_OVERLAPS} USING (rid1, rid2)"""

JACCARD_SELF_JOIN = f"""
SELECT side, rid1, rid2, sim
FROM {all_overlaps(_MEMBERS, "a.side = b.side AND a.rid < b.rid")} WHERE sim >= 0.6"""

JACCARD_BEST_MATCH = f"""
SELECT r.rid AS rid1, first(rid2 ORDER BY sim DESC, rid2) AS rid2, max(sim) AS sim,
       count(sim) AS n_matches
FROM {RECORDS} r LEFT JOIN (SELECT * FROM {_OVERLAPS} WHERE sim >= 0.3) m ON m.rid1 = r.rid
WHERE r.side = 1 GROUP BY r.rid"""

JACCARD_THRESHOLD_PROFILE = f"""
SELECT pct::INT AS threshold_pct, count(sim) AS n_pairs,
       count(DISTINCT rid1) AS n_matched1, count(DISTINCT rid2) AS n_matched2
FROM range(30, 101, 10) thresholds(pct) LEFT JOIN {_OVERLAPS} ON sim >= pct / 100
GROUP BY pct"""

SIMILAR_RECORD_GROUPS = f"""
WITH RECURSIVE matches AS MATERIALIZED (SELECT * FROM {_OVERLAPS} WHERE sim >= 0.6),
links AS (
    SELECT 1 AS from_side, rid1 AS from_rid, rid2 AS to_rid FROM matches
    UNION ALL SELECT 2, rid2, rid1 FROM matches),
reached AS (
    SELECT side, rid, side AS from_side, rid AS from_rid FROM {RECORDS}
    UNION
    SELECT side, rid, 3 - from_side, to_rid FROM reached JOIN links USING (from_side, from_rid))
SELECT side, rid, min(from_side) AS group_side,
       first(from_rid ORDER BY from_side, from_rid) AS group_rid, count(*) AS group_size
FROM reached GROUP BY side, rid"""

DUPLICATE_RECORD_GROUPS = f"""
WITH RECURSIVE matches AS MATERIALIZED ({JACCARD_SELF_JOIN}),
links AS (
    SELECT side, rid1 AS from_rid, rid2 AS to_rid FROM matches
    UNION ALL SELECT side, rid2, rid1 FROM matches),
reached AS (
    SELECT side, rid, rid AS from_rid FROM {RECORDS}
    UNION
    SELECT side, rid, to_rid FROM reached JOIN links USING (side, from_rid))
SELECT side, rid, min(from_rid) AS group_rid, count(*) AS group_size
FROM reached GROUP BY side, rid"""

RECORD_GROUP_PROFILES = f"""
WITH votes AS MATERIALIZED (
    SELECT *, 2 * count(*) OVER (PARTITION BY group_side, group_rid, token) > group_size AS in_core
    FROM ({SIMILAR_RECORD_GROUPS}) JOIN {_MEMBERS} USING (side, rid) WHERE group_size > 1),
cores AS (
    SELECT group_side, group_rid, count(DISTINCT token) FILTER (in_core) AS n_core
    FROM votes GROUP BY ALL),
compared AS (
    SELECT group_side, group_rid, group_size, n_core, side, rid,
           list(token ORDER BY token) AS tokens, count(*) FILTER (in_core) AS n_common,
           n_core + count(*) FILTER (NOT in_core) AS n_union
    FROM votes JOIN cores USING (group_side, group_rid)
    GROUP BY group_side, group_rid, group_size, n_core, side, rid)
SELECT group_side, group_rid, group_size, count(DISTINCT tokens) AS n_sets, n_core,
       first(side ORDER BY sim DESC, side, rid) AS centre_side,
       first(rid ORDER BY sim DESC, side, rid) AS centre_rid,
       max(sim) AS centre_sim, min(sim) AS least_sim
FROM (SELECT *, ((2000000 * n_common + n_union) // (2 * n_union)) / 1e6 AS sim FROM compared)
GROUP BY group_side, group_rid, group_size, n_core"""

FREQUENT_TOKEN_SETS = f"""
WITH bar AS (SELECT greatest(10, count(*) / 500) FROM {RECORDS}),
singles AS MATERIALIZED (
    SELECT * FROM {_MEMBERS} QUALIFY count(*) OVER (PARTITION BY token) >= (FROM bar)),
doubles AS MATERIALIZED (
    SELECT side, rid, a.token AS token1, b.token AS token2
    FROM singles a JOIN singles b USING (side, rid) WHERE a.token < b.token
    QUALIFY count(*) OVER (PARTITION BY a.token, b.token) >= (FROM bar))
SELECT token1, token2, token AS token3, 3 AS n_tokens, count(*) AS support
FROM doubles JOIN singles USING (side, rid) WHERE token2 < token
GROUP BY token1, token2, token HAVING count(*) >= (FROM bar)
UNION ALL SELECT token1, token2, NULL, 2, count(*) FROM doubles GROUP BY token1, token2
UNION ALL SELECT token, NULL, NULL, 1, count(*) FROM singles GROUP BY token"""
