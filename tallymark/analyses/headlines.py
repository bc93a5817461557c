"""TF-IDF weighting, term co-occurrence and near-duplicate detection for headlines.

Headlines have the columns ``pub_date, headline``, plus a unique ``headline_id`` for analyses that
identify individual headlines. A headline's terms are its distinct words, excluding ``stopwords``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from tallymark.functions.dates import year_period
from tallymark.operators import similarity, terms
from tallymark.operators.graphs import symmetrize_edges
from tallymark.operators.grouped import add_group_share, sum_by_key
from tallymark.operators.joins import join_lookup, tiled_join
from tallymark.operators.ranking import top_k_per_group
from tallymark.runtime.scratch import materialize

PeriodExtractor = Callable[[Column], Column]


def build_dated_corpus(
    headlines: DataFrame, period_of: PeriodExtractor = year_period
) -> DataFrame:
    """Add ``period`` and ``tokens`` to the headlines, dropping rows with a null period."""
    corpus = terms.tokenize_by_period(headlines, period_of(col("pub_date")), "headline")
    return corpus.filter(col("period").isNotNull())


def extract_headline_terms(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``headline_id, term, period``; ``period`` is null if a headline has no valid year."""
    corpus = terms.tokenize_by_period(
        headlines, year_period(col("pub_date")), "headline"
    )
    term_index = terms.explode_distinct_terms(corpus).select(
        "headline_id", "term", "period"
    )
    return terms.remove_stopwords(term_index, stopwords)


def compute_term_weights(
    headlines: DataFrame, stopwords: DataFrame, period_of: PeriodExtractor = year_period
) -> DataFrame:
    """Compute TF-IDF weights as ``period, term, tf, term_periods, n_periods, weight``."""
    counts, periods = terms.term_counts(
        build_dated_corpus(headlines, period_of), stopwords
    )
    return terms.tfidf_weights(counts, periods)


def top_terms(
    headlines: DataFrame,
    stopwords: DataFrame,
    k: int,
    period_of: PeriodExtractor = year_period,
) -> DataFrame:
    """Return ``period, term, weight, rank`` for the top ``k`` terms per period by TF-IDF."""
    return terms.select_top_weighted_terms(
        compute_term_weights(headlines, stopwords, period_of), k
    )


def top_phrases(headlines: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """Return ``period, phrase, weight, rank``, like :func:`top_terms` but for bigrams.

    Bigrams capture names whose individual words are not distinctive. Bigrams that contain a stop
    word are excluded.
    """
    corpus = build_dated_corpus(headlines)
    token_pairs = arrays_zip("tokens", F.slice("tokens", 2, array_size("tokens")))
    bigrams = corpus.select(
        "period", inline(array_distinct(token_pairs)).alias("word", "next")
    )
    bigrams = bigrams.filter(col("next").isNotNull())
    for word_col in ("word", "next"):
        bigrams = bigrams.join(stopwords, col(word_col) == col("term"), "left_anti")
    counts = terms.term_frequency(
        bigrams.withColumn("term", concat_ws(" ", "word", "next"))
    )
    top_k = terms.select_top_weighted_terms(terms.tfidf_weights(counts, corpus), k)
    return top_k.withColumnRenamed("term", "phrase")


def term_count_maps(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``period, counts``, with one map per year from each term to its headline count.

    A year without terms gets an empty map. Counting is distributed, but each map is a single row,
    and Spark fails on rows over 2 GB. :func:`compute_term_weights` has the same counts in long
    format.
    """
    counts, periods = terms.term_counts(build_dated_corpus(headlines), stopwords)
    entries = counts.select("period", struct("term", "tf").alias("entry"))
    by_period = entries.unionByName(
        periods.select("period"), allowMissingColumns=True
    ).groupBy("period")
    return by_period.agg(
        map_from_entries(sort_array(collect_list("entry"))).alias("counts")
    )


def term_period_spread(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return the number of years and headlines containing each term, and its first and last year."""
    counts, periods = terms.term_counts(build_dated_corpus(headlines), stopwords)
    term_stats = terms.attach_period_count(terms.period_frequency(counts), periods)
    return term_stats.withColumnRenamed("tf", "n_headlines").select(
        "term",
        "term_periods",
        "n_periods",
        "first_period",
        "last_period",
        "n_headlines",
    )


def stopword_audit(
    headlines: DataFrame, stopwords: DataFrame, one_in: int
) -> DataFrame:
    """Audit the stop-word list against dated headlines, returning ``term, status, n_headlines``.

    Listed words are marked ``used`` or ``unused``. An unlisted word is a ``candidate`` if it occurs
    in every year and in at least ``1 / one_in`` of the headlines.
    """
    counts, periods = terms.term_counts(build_dated_corpus(headlines), stopwords=None)
    term_stats = terms.period_frequency(counts)
    stopword_flags = stopwords.select("term", lit(True).alias("listed")).distinct()
    in_all_periods = col("term_periods") == terms.count_periods(periods).scalar()
    is_frequent = col("tf") * one_in >= periods.agg(F.sum("n_texts")).scalar()
    status = (
        when(col("tf").isNull(), "unused")
        .when(col("listed"), "used")
        .when(in_all_periods & is_frequent, "candidate")
    )
    audit = term_stats.join(stopword_flags, "term", "full").select(
        "term", status.alias("status"), coalesce("tf", lit(0)).alias("n_headlines")
    )
    return audit.filter(col("status").isNotNull())


def count_term_pairs(term_index: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return ``term, other_term, n``, where ``n`` sums ``weight`` over headlines with both terms.

    ``term_index`` is a materialized table of ``headline_id, term``. A tiled self-join handles the
    skew from very long texts.
    """
    # Count each pair in one direction to halve the shuffle, then add the reverse direction.
    return symmetrize_edges(
        count_ascending_term_pairs(term_index, weight), "term", "other_term"
    )


def count_ascending_term_pairs(
    term_index: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Return the rows of :func:`count_term_pairs` where ``term < other_term``."""
    weighted_terms = term_index.select("headline_id", "term", lit(weight).alias("n"))
    other_terms = term_index.select("headline_id", col("term").alias("other_term"))
    pairs = tiled_join(weighted_terms, other_terms, ["headline_id"]).drop("headline_id")
    ascending_pairs = pairs.filter(col("term") < col("other_term"))
    return sum_by_key([ascending_pairs], ["term", "other_term"])


def term_cooccurrence(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``term, other_term, n, prob``: co-occurrence counts and their share per ``term``."""
    counts = count_term_pairs(
        materialize(extract_headline_terms(headlines, stopwords).drop("period"))
    )
    return add_group_share(counts, ["term"], "n", "prob")


def representative_headlines(
    headlines: DataFrame, stopwords: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` distinct headlines per year by total term weight.

    Duplicate texts within a year are represented by their smallest ``headline_id``.
    """
    dated = build_dated_corpus(headlines)
    deduped = dated.groupBy("period", "headline").agg(
        F.min("headline_id").alias("headline_id")
    )
    corpus = terms.tokenize_by_period(deduped, col("period"), "headline").drop(
        "headline"
    )
    # Decimal sums are exact, so ties do not depend on summation order.
    decimal_weight = col("weight").cast("decimal(20,6)").alias("weight")
    weights = compute_term_weights(headlines, stopwords).select(
        "period", "term", decimal_weight
    )
    weighted_terms = join_lookup(
        terms.explode_distinct_terms(corpus), weights, ["period", "term"]
    )
    scores = weighted_terms.groupBy("headline_id", "period").agg(
        F.sum("weight").alias("score")
    )
    valid_scores = scores.filter(col("score").isNotNull())
    top_k = top_k_per_group(valid_scores, ["period"], [desc("score"), "headline_id"], k)
    return top_k.withColumn("score", col("score").cast("double"))


def build_distinct_term_sets(
    headlines: DataFrame, stopwords: DataFrame, min_terms: int
) -> DataFrame:
    """Return the distinct sets of at least ``min_terms`` terms as ``side, tokens, rid, copies``.

    ``rid`` is the id of the first headline with exactly these terms, and ``copies`` is the number
    of such headlines.
    """
    by_headline = extract_headline_terms(headlines, stopwords).groupBy(
        col("headline_id").alias("rid")
    )
    records = by_headline.agg(collect_list("term").alias("tokens")).withColumn(
        "side", lit(1)
    )
    return similarity.materialize_distinct_sets(
        records.filter(size("tokens") >= min_terms)
    )


def similar_headlines(
    headlines: DataFrame, stopwords: DataFrame, threshold: float, min_terms: int
) -> DataFrame:
    """Find near-duplicate pairs in :func:`build_distinct_term_sets`, with their headline counts."""
    pairs = similarity.find_similar_sets_within(
        build_distinct_term_sets(headlines, stopwords, min_terms), threshold
    )
    return pairs.select("rid1", "rid2", "sim", "copies1", "copies2").toDF(
        "id1", "id2", "sim", "n_headlines1", "n_headlines2"
    )
