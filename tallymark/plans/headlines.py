"""Term queries over the ``headlines`` table, excluding the stop words in ``stopword_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.analyses import headlines, trends, vocabulary
from tallymark.functions.dates import month_period
from tallymark.sources.readers import read_stopwords
from tallymark.sources.tables import read_table, table_path


def read_headlines_and_stopwords(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the headlines and stop words used by every term analysis."""
    stopwords_df = read_stopwords(spark, table_path(data_dir, "stopword_lines"))
    return read_table(spark, data_dir, "headlines"), stopwords_df


def headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term index, with one row per headline and term, including the year."""
    return headlines.extract_headline_terms(
        *read_headlines_and_stopwords(spark, data_dir)
    )


def term_period_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of years in which each term occurs, with its first and last year."""
    return headlines.term_period_spread(*read_headlines_and_stopwords(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly counts and TF-IDF weights for all terms."""
    return headlines.compute_term_weights(
        *read_headlines_and_stopwords(spark, data_dir)
    )


def top_terms_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per month by TF-IDF, treating each month as a document."""
    inputs = read_headlines_and_stopwords(spark, data_dir)
    return headlines.top_terms(*inputs, k=20, period_of=month_period)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's relative co-occurrence frequencies within headlines."""
    return headlines.term_cooccurrence(*read_headlines_and_stopwords(spark, data_dir))


def representative_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 headlines per year by the sum of their TF-IDF term weights."""
    return headlines.representative_headlines(
        *read_headlines_and_stopwords(spark, data_dir), k=10
    )


def similar_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate headlines with at least four terms (Jaccard similarity >= 0.8)."""
    inputs = read_headlines_and_stopwords(spark, data_dir)
    return headlines.similar_headlines(*inputs, threshold=0.8, min_terms=4)


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per year by year-over-year increase in share of headlines."""
    return trends.rising_terms(*read_headlines_and_stopwords(spark, data_dir), k=20)


def period_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of years by vocabulary (Jaccard) and term weights (cosine)."""
    return trends.period_similarity(*read_headlines_and_stopwords(spark, data_dir))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 word bigrams per year by TF-IDF, treating each year as a document."""
    return headlines.top_phrases(*read_headlines_and_stopwords(spark, data_dir), k=20)


def stopword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used, unused and candidate stop words.

    Candidates are unlisted words that occur in every year and in at least 1% of headlines.
    """
    return headlines.stopword_audit(
        *read_headlines_and_stopwords(spark, data_dir), one_in=100
    )


def term_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's canonical spelling and merged count.

    A variant maps to a spelling that is one edit away and at least 10 times as frequent.
    """
    inputs = read_headlines_and_stopwords(spark, data_dir)
    return vocabulary.find_spelling_variants(*inputs, min_length=5, dominance=10)
