"""DuckDB equivalents of the :mod:`tallymark.llm.queries` queries that can be expressed in SQL."""

_WORDS_SQL = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT DISTINCT item_id, words[first:first + 9] AS words
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0)),
stretches AS (
    SELECT doc_id, first, words[first:first + size - 1] AS words
    FROM (
        SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS first
        FROM texts, (SELECT DISTINCT len(words) AS size FROM windows))),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + len(words))) AS place
        FROM stretches JOIN windows USING (words))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""
