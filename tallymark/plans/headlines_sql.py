"""DuckDB SQL equivalents of the queries in :mod:`tallymark.plans.headlines`."""

from tallymark.plans.common_sql import (
    DATED_HEADLINES,
    STOPWORDS,
    all_overlaps,
    terms_sql,
    top_terms_sql,
    tfidf_weights_sql,
)

HEADLINE_TERMS = f"""
SELECT headline_id, term, nullif(regexp_extract(pub_date, '^[0-9]{{4}}'), '') AS period
FROM {terms_sql("headlines")}"""

TERM_PERIOD_SPREAD = f"""
SELECT term, count(DISTINCT period) AS term_periods,
       (SELECT count(DISTINCT period) FROM {DATED_HEADLINES}) AS n_periods,
       min(period) AS first_period, max(period) AS last_period, count(*) AS n_headlines
FROM {terms_sql(DATED_HEADLINES)} GROUP BY term"""

TFIDF_WEIGHTS = f"SELECT * FROM {tfidf_weights_sql(DATED_HEADLINES)}"

TOP_TERMS_BY_MONTH = top_terms_sql(
    """(
    SELECT pub_date[1:6] AS period, headline FROM headlines
    WHERE regexp_full_match(pub_date, '[0-9]{8}') AND pub_date[5:6] BETWEEN '01' AND '12')"""
)

TERM_COOCCURRENCE = f"""
WITH terms AS {terms_sql("headlines")}
SELECT a.term, b.term AS other_term, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY a.term) AS prob
FROM terms a JOIN terms b ON a.headline_id = b.headline_id AND a.term <> b.term
GROUP BY a.term, b.term"""

REPRESENTATIVE_HEADLINES = f"""
WITH firsts AS (
    SELECT * FROM {DATED_HEADLINES}
    QUALIFY headline_id = min(headline_id) OVER (PARTITION BY period, headline)),
scores AS (
    SELECT headline_id, period, sum(weight::DECIMAL(18, 6)) AS exact
    FROM {terms_sql("firsts")} JOIN {tfidf_weights_sql(DATED_HEADLINES)} USING (period, term)
    GROUP BY headline_id, period)
SELECT headline_id, period, exact::DOUBLE AS score,
       row_number() OVER (PARTITION BY period ORDER BY exact DESC, headline_id)::INT AS rank
FROM scores QUALIFY rank <= 10"""

SIMILAR_HEADLINES = f"""
WITH stories AS (
    SELECT min(headline_id) AS rid, count(*) AS n, terms
    FROM (
        SELECT headline_id, list(term ORDER BY term) AS terms
        FROM {terms_sql("headlines")} GROUP BY headline_id HAVING count(*) >= 4)
    GROUP BY terms),
members AS (SELECT 1 AS side, rid, unnest(terms) AS token FROM stories)
SELECT rid1 AS id1, rid2 AS id2, sim, s1.n AS n_headlines1, s2.n AS n_headlines2
FROM {all_overlaps("members", "a.rid < b.rid")}
JOIN stories s1 ON s1.rid = rid1 JOIN stories s2 ON s2.rid = rid2
WHERE sim >= 0.8"""

RISING_TERMS = f"""
WITH counts AS (SELECT period, term, count(*) AS tf FROM {terms_sql(DATED_HEADLINES)} GROUP BY ALL),
volumes AS (SELECT period, count(*) AS total FROM {DATED_HEADLINES} GROUP BY period),
gains AS (
    SELECT c.period, c.term, c.tf, coalesce(p.tf, 0) AS prev_tf,
           c.tf / v.total - prev_tf / pv.total AS gain,
           c.tf::HUGEINT * pv.total - prev_tf::HUGEINT * v.total AS numerator
    FROM counts c
    JOIN volumes v ON v.period = c.period
    JOIN volumes pv ON pv.period::INT = c.period::INT - 1
    LEFT JOIN counts p ON p.period = pv.period AND p.term = c.term)
SELECT period, term, tf, prev_tf, gain,
       row_number() OVER (PARTITION BY period ORDER BY numerator DESC, term)::INT AS rank
FROM gains WHERE numerator > 0 QUALIFY rank <= 20"""

PERIOD_SIMILARITY = f"""
WITH weights AS {tfidf_weights_sql(DATED_HEADLINES)},
years AS (
    SELECT period, count(term) AS size, sqrt(coalesce(sum(weight * weight), 0)) AS norm
    FROM (SELECT DISTINCT period FROM {DATED_HEADLINES}) LEFT JOIN weights USING (period)
    GROUP BY period),
shared AS (
    SELECT a.period AS period1, b.period AS period2, count(*) AS n, sum(a.weight * b.weight) AS dot
    FROM weights a JOIN weights b USING (term) GROUP BY ALL)
SELECT a.period AS period1, b.period AS period2, coalesce(n, 0) AS n_common,
       n_common / nullif(a.size + b.size - n_common, 0) AS jaccard,
       coalesce(dot, 0) / nullif(a.norm * b.norm, 0) AS cosine
FROM years a JOIN years b ON a.period < b.period
LEFT JOIN shared ON shared.period1 = a.period AND shared.period2 = b.period"""

_WORDS = f"""(
    SELECT headline_id, period, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM (
        SELECT *, list_filter(string_split(headline, ' '), lambda x: x <> '') AS words
        FROM {DATED_HEADLINES}))"""
_N_PERIODS = f"(SELECT count(DISTINCT period) FROM {DATED_HEADLINES})"

TOP_PHRASES = f"""
WITH counts AS (
    SELECT period, word || ' ' || next_word AS phrase, count(DISTINCT headline_id) AS tf
    FROM {_WORDS}
    WHERE next_word IS NOT NULL AND word NOT IN {STOPWORDS} AND next_word NOT IN {STOPWORDS}
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY period ORDER BY weight DESC, phrase)::INT AS rank
FROM (
    SELECT period, phrase,
           round(tf * log10({_N_PERIODS} / count(*) OVER (PARTITION BY phrase)), 6) AS weight
    FROM counts)
QUALIFY rank <= 20"""

STOPWORD_AUDIT = f"""
WITH counts AS (
    SELECT word AS term, count(DISTINCT headline_id) AS n, count(DISTINCT period) AS n_years
    FROM {_WORDS} GROUP BY word)
SELECT DISTINCT term, if(n IS NULL, 'unused', 'used') AS status, coalesce(n, 0) AS n_headlines
FROM {STOPWORDS} LEFT JOIN counts USING (term) WHERE term <> ''
UNION ALL
SELECT term, 'candidate', n FROM counts
WHERE term NOT IN {STOPWORDS} AND n_years = {_N_PERIODS}
    AND n * 100 >= (SELECT count(*) FROM {DATED_HEADLINES})"""

TERM_SPELLING_VARIANTS = f"""
WITH held AS {terms_sql("headlines")},
counts AS (SELECT term, count(*) AS n FROM held GROUP BY term),
cut AS (
    SELECT term, place, left(term, place - 1) || substr(term, place + 1) AS rest
    FROM (SELECT term, unnest(generate_series(1, length(term))) AS place FROM counts)),
near AS (
    SELECT a.term, b.term AS other FROM cut a JOIN cut b USING (place, rest)
    UNION SELECT term, rest FROM cut
    UNION SELECT rest, term FROM cut),
chosen AS (
    SELECT own.term, first(other ORDER BY theirs.n DESC, other) AS standard_term
    FROM near JOIN counts own USING (term) JOIN counts theirs ON theirs.term = other
    WHERE length(own.term) >= 5 AND theirs.n >= 10 * own.n GROUP BY own.term),
mapped AS (
    SELECT term, n, coalesce(standard_term, term) AS standard_term
    FROM counts LEFT JOIN chosen USING (term)),
merged AS (
    SELECT standard_term, count(DISTINCT headline_id) AS merged_n
    FROM held JOIN mapped USING (term) GROUP BY standard_term)
SELECT term, n, standard_term, merged_n FROM mapped JOIN merged USING (standard_term)"""
