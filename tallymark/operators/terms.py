"""Term counts and TF-IDF weights for dated texts, treating each period as a document.

A *corpus* has one row per text, with ``period`` and ``tokens``. A table of *counts* has one row
per ``period`` and ``term``, with ``tf``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    log10,
)

from tallymark.functions.sets import coalesce_to_empty_array
from tallymark.functions.text import words
from tallymark.operators.ranking import top_k_per_group
from tallymark.runtime.scratch import materialize


def tokenize_by_period(df: DataFrame, period: Column, text_col: str) -> DataFrame:
    """Build a corpus by adding ``period`` and the ``tokens`` of ``text_col``."""
    return df.withColumns({"period": period, "tokens": words(col(text_col))})


def with_null_term(corpus: DataFrame) -> DataFrame:
    """Append a null sentinel token to every text, so that its count is the number of texts."""
    return corpus.withColumn(
        "tokens", array_append(coalesce_to_empty_array("tokens"), None)
    )


def explode_distinct_terms(corpus: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` in each text."""
    return corpus.withColumn("term", explode(array_distinct("tokens"))).drop("tokens")


def remove_stopwords(terms: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` is a stop word. Spark auto-broadcasts a small stop word list."""
    return terms.join(stopwords.select("term"), "term", "left_anti").select(
        terms.columns
    )


def term_frequency(terms: DataFrame) -> DataFrame:
    """Count the rows per period and term as ``tf``."""
    return terms.groupBy("period", "term").agg(count("*").alias("tf"))


def term_counts(
    corpus: DataFrame, stopwords: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the term counts, excluding stop words, and ``period, n_texts`` for every period.

    Both are computed in one pass over the corpus, using a null sentinel term to count texts.
    A period whose texts have no terms appears only in the second DataFrame.
    """
    counts = term_frequency(explode_distinct_terms(with_null_term(corpus)))
    counts = materialize(
        counts if stopwords is None else remove_stopwords(counts, stopwords)
    )
    periods = counts.filter(col("term").isNull()).select(
        "period", col("tf").alias("n_texts")
    )
    return counts.filter(col("term").isNotNull()), periods


def count_periods(periods: DataFrame) -> DataFrame:
    """Return a single row with ``n_periods``, the number of distinct ``period`` values."""
    return periods.agg(count_distinct("period").alias("n_periods"))


def period_frequency(counts: DataFrame) -> DataFrame:
    """Return each term's number of periods, first and last period, and total ``tf``."""
    return counts.groupBy("term").agg(
        count("*").alias("term_periods"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.sum("tf").alias("tf"),
    )


def attach_period_frequency(counts: DataFrame) -> DataFrame:
    """Add ``term_periods``. The window has at most one row per period, even for frequent terms."""
    return counts.withColumn(
        "term_periods", count("*").over(Window.partitionBy("term"))
    )


def attach_period_count(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``n_periods`` from ``periods``, since ``counts`` omits periods that have no terms."""
    return counts.withColumn("n_periods", count_periods(periods).scalar())


def tfidf_weights(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``weight = tf * log10(n_periods / term_periods)``, to six decimals, and its inputs."""
    term_stats = attach_period_count(attach_period_frequency(counts), periods)
    return term_stats.withColumn("weight", tfidf(col("n_periods")))


def tfidf(n_periods: Column) -> Column:
    """Compute the TF-IDF weight from the ``tf`` and ``term_periods`` columns."""
    return F.round(col("tf") * log10(n_periods / col("term_periods")), 6)


def select_top_weighted_terms(weights: DataFrame, k: int) -> DataFrame:
    """Return ``period, term, weight, rank`` for each period's top ``k``, breaking ties by term."""
    candidates = weights.select("period", "term", "weight")
    return top_k_per_group(candidates, ["period"], [desc("weight"), "term"], k)
