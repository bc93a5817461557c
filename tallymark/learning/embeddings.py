"""Term embeddings learned from term co-occurrence in headlines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, log, size, struct

from tallymark.analyses.headlines import (
    count_ascending_term_pairs,
    extract_headline_terms,
    build_distinct_term_sets,
)
from tallymark.operators.graphs import symmetrize_edges
from tallymark.operators.joins import join_lookup
from tallymark.operators.neighbours import nearest_neighbours
from tallymark.operators.vectors import compute_spectral_embeddings
from tallymark.runtime.scratch import materialize_with_metric


def train_term_embeddings(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``id, vector`` for every term that co-occurs with another in a headline.

    The vectors factorise the positive pointwise mutual information (PMI) matrix, which is what
    word2vec approximates (Levy and Goldberg, 2014), without holding a model in one process.
    Headlines are deduplicated, and pairs are weighted so that long and short texts contribute
    equally per term.
    """
    occurrences = build_distinct_term_sets(headlines, stopwords, min_terms=2).select(
        col("rid").alias("headline_id"),
        (1 / (size("tokens") - 1)).alias("weight"),
        explode("tokens").alias("term"),
    )
    # A term's pair weights sum to one in each text, so its total can be computed before the pairs
    # are generated, which avoids joining the totals to the pairs.
    totals = occurrences.groupBy("term").agg(count("*").alias("total"))
    with_totals = join_lookup(occurrences, totals, ["term"]).withColumn(
        "term", struct("term", "total")
    )
    with_totals, n_occurrences = materialize_with_metric(with_totals, count("*"))
    pairs = count_ascending_term_pairs(with_totals, col("weight")).select(
        "term.*", "other_term.*", "n"
    )
    pairs = pairs.toDF("id", "total", "other", "other_total", "n")
    expected_count = (
        col("total").cast("double") * col("other_total") / max(n_occurrences, 1)
    )
    pmi = pairs.select("id", "other", log(col("n") / expected_count).alias("value"))
    return compute_spectral_embeddings(
        symmetrize_edges(pmi.filter(col("value") > 0), "id", "other")
    )


def find_related_terms(
    headlines: DataFrame, stopwords: DataFrame, k: int, recall: float = 0.9
) -> DataFrame:
    """Return ``term, related_term, cosine, rank`` for each term's ``k`` nearest neighbours.

    The search finds at least a fraction ``recall`` of the true nearest neighbours. A term that
    never co-occurs with another has no vector and gets one row with nulls in the other columns.
    """
    neighbours = nearest_neighbours(
        train_term_embeddings(headlines, stopwords), k, recall
    )
    terms = extract_headline_terms(headlines, stopwords).select("term").distinct()
    return terms.join(
        neighbours.toDF("term", "related_term", "cosine", "rank"), "term", "left"
    )
