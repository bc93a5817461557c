"""DuckDB SQL equivalents of the queries in :mod:`tallymark.plans.shingles`."""


def _shingle_bags_sql(table: str, id_col: str, text_col: str) -> str:
    return f"""(
    SELECT id, substr(text, start, 2) AS shingle, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY id) AS total,
           sum(count(*) * count(*)) OVER (PARTITION BY id) AS own_overlap
    FROM (
        SELECT {id_col} AS id, {text_col} AS text, unnest(range(1, length({text_col}))) AS start FROM {table})
    GROUP BY id, shingle)"""


_HEADLINE_BAGS = _shingle_bags_sql("headlines", "headline_id", "headline")
_PHRASE_BAGS = _shingle_bags_sql("watch_phrases", "phrase_id", "phrase")

CHAR_SHINGLES = f"SELECT id AS headline_id, shingle, n FROM {_HEADLINE_BAGS}"

SHINGLE_MATCH_PAIRS = f"""
WITH bags AS {_HEADLINE_BAGS}
SELECT pair_id, id1, id2,
       coalesce(sum(a.n * b.n) FILTER (a.shingle = b.shingle), 0)::BIGINT AS same,
       coalesce(sum(a.n * b.n) FILTER (a.shingle <> b.shingle), 0)::BIGINT AS nosame
FROM headline_pairs LEFT JOIN bags a ON a.id = id1 LEFT JOIN bags b ON b.id = id2
GROUP BY pair_id, id1, id2"""

SHINGLE_MATCH_PHRASES = f"""
SELECT h.id AS headline_id, p.id AS phrase_id, sum(h.n * p.n)::BIGINT AS same,
       (h.total * p.total - same)::BIGINT AS nosame
FROM {_HEADLINE_BAGS} h JOIN {_PHRASE_BAGS} p USING (shingle)
GROUP BY h.id, p.id, h.total, p.total"""

NEAREST_HEADLINES = f"""
SELECT *, row_number() OVER (PARTITION BY phrase_id ORDER BY score DESC, headline_id)::INT AS rank
FROM (
    SELECT p.id AS phrase_id, h.id AS headline_id,
           round(sum(h.n * p.n) / sqrt(h.own_overlap * p.own_overlap), 6) AS score
    FROM {_HEADLINE_BAGS} h JOIN {_PHRASE_BAGS} p USING (shingle)
    GROUP BY p.id, h.id, h.own_overlap, p.own_overlap)
QUALIFY rank <= 10"""
