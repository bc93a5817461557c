"""Incremental maintenance of each period's top-k TF-IDF terms using a shortlist of candidates.

Weights can rise or fall: a term that appears in another period loses weight everywhere, and a new
period changes all weights. However, within a *bucket* (terms with the same ``period`` and
``term_periods``), weight increases with ``tf``. A *shortlist* therefore stores each bucket's top
terms plus one *upper bound* row (``is_bar``) that ranks at least as high as any pruned term. As
long as no upper bound ranks in a period's top k, that top k is exact.

*Counts* have columns ``period, term, tf, term_periods``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, min_by, struct, when

from tallymark.operators.ranking import top_k_per_group
from tallymark.operators.terms import tfidf

# Terms that occur in every period have zero weight and rank alphabetically, so an upper bound row
# also stores the alphabetically first pruned term in ``least_term``.
SCHEMA = "period string, term string, tf bigint, term_periods int, least_term string, is_bar boolean"
# Extra terms retained per bucket beyond the top k, so the shortlist rarely runs out of candidates.
RESERVE = 30

_CLASS = ["period", "term_periods"]
_KEY = ["period", "term"]


def updated(
    shortlist: DataFrame, changed_counts: DataFrame, n_periods: int, k: int
) -> DataFrame:
    """Upsert ``changed_counts`` into the shortlist, then prune it and update the upper bounds.

    ``changed_counts`` must cover all periods of each term it contains.
    """
    updates = changed_counts.withColumns(
        {"least_term": col("term"), "is_bar": lit(False)}
    )
    terms = (
        shortlist.filter("NOT is_bar")
        .join(changed_counts, _KEY, "left_anti")
        .unionByName(updates)
    )
    top_by_tf = top_k_per_group(terms, _CLASS, [desc("tf"), "term"], k + RESERVE)
    zero_weight_terms = terms.filter(col("term_periods") == n_periods)
    top_by_name = top_k_per_group(zero_weight_terms, _CLASS, ["term"], k)
    retained = top_by_tf.union(top_by_name).drop("rank").distinct()

    pruned = terms.join(retained, _KEY, "left_anti").unionByName(
        shortlist.filter("is_bar")
    )
    upper_bounds = pruned.groupBy(_CLASS).agg(
        min_by("term", struct(-col("tf"), "term")).alias("term"),
        F.max("tf").alias("tf"),
        F.min("least_term").alias("least_term"),
    )
    return retained.unionByName(upper_bounds.withColumn("is_bar", lit(True)))


def rank_top_terms(shortlist: DataFrame, n_periods: int, k: int) -> DataFrame:
    """Return the top ``k`` rows of each period, with ``weight`` and ``rank``."""
    tiebreaker = when(col("weight") > 0, col("term")).otherwise(col("least_term"))
    weighted = shortlist.withColumn("weight", tfidf(lit(n_periods)))
    return top_k_per_group(
        weighted, ["period"], [desc("weight"), tiebreaker, "is_bar"], k
    )


def find_incomplete_periods(shortlist: DataFrame, n_periods: int, k: int) -> list[str]:
    """Return the periods in which a pruned term may belong in the top ``k``."""
    return (
        rank_top_terms(shortlist, n_periods, k)
        .filter("is_bar")
        .agg(collect_set("period"))
        .first()[0]
    )
