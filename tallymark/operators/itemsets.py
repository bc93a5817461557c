"""Apriori mining of frequent itemsets with up to three tokens (Agrawal and Srikant, 1994).

FP-growth is unsuitable here: it cannot stop at three tokens, and a cluster of near-duplicates makes
every subset of a long record frequent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
)

from tallymark.operators.joins import join_lookup, explode_pairs, repartition_by_keys
from tallymark.runtime.scratch import materialize


def find_frequent_itemsets(sets: DataFrame, min_support: int) -> DataFrame:
    """Find the itemsets that occur in at least ``min_support`` records.

    ``sets`` has columns ``side, rid, tokens, copies``. Only frequent tokens are paired. With a
    minimum support of a fraction ``s`` of the records, at most (mean set size) / ``s`` tokens are
    frequent regardless of the record count, which bounds the size of every array built here.

    Returns ``token1, token2, token3, n_tokens, support``.
    """

    def count_frequent(df: DataFrame, *token_cols: str) -> DataFrame:
        support_df = df.groupBy(*token_cols).agg(F.sum("copies").alias("support"))
        frequent_df = support_df.filter(col("support") >= min_support)
        return frequent_df.withColumn("n_tokens", lit(len(token_cols)))

    items = sets.select("side", "rid", "copies", explode("tokens").alias("token1"))
    frequent_items = materialize(count_frequent(items, "token1"))
    baskets = materialize(
        repartition_by_keys(
            items.join(frequent_items, "token1", "left_semi"), "side", "rid"
        )
        .groupBy("side", "rid", "copies")
        .agg(sort_array(collect_list("token1")).alias("items"))
        .select("items", "copies")
    )

    pairs = explode_pairs(baskets, "items")
    pairs = pairs.withColumnsRenamed({"first": "token1", "second": "token2"})
    frequent_pairs = materialize(count_frequent(pairs, "token1", "token2"))

    # Apriori pruning: count a triple only if all three of its pairs are frequent.
    extensions = frequent_pairs.groupBy("token1").agg(
        collect_list("token2").alias("followers")
    )
    prefixes = baskets.withColumn("token1", explode("items"))
    suffix = sort_array(array_intersect("items", "followers"))
    suffixes = join_lookup(prefixes, extensions, ["token1"], "inner").withColumn(
        "tail", suffix
    )
    candidates = (
        explode_pairs(suffixes, "tail")
        .withColumnsRenamed({"first": "token2", "second": "token3"})
        .join(
            frequent_pairs.select("token1", "token2").toDF("token2", "token3"),
            ["token2", "token3"],
            "left_semi",
        )
    )
    frequent_triples = count_frequent(candidates, "token1", "token2", "token3")

    combined = frequent_triples.unionByName(frequent_pairs, allowMissingColumns=True)
    combined = combined.unionByName(frequent_items, allowMissingColumns=True)
    return combined.select("token1", "token2", "token3", "n_tokens", "support")
