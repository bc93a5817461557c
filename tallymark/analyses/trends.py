"""Year-over-year trends in headline vocabulary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lag,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallymark.analyses.headlines import build_dated_corpus
from tallymark.operators.joins import join_lookup, explode_pairs, add_column_suffix
from tallymark.operators.ranking import top_k_per_group
from tallymark.operators.terms import term_counts, tfidf_weights
from tallymark.runtime.scratch import materialize


def rising_terms(headlines: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """Return each year's top ``k`` terms by year-over-year increase in share of headlines."""
    counts, periods = term_counts(build_dated_corpus(headlines), stopwords)
    year = col("period").try_cast("int")

    prev_totals = periods.select(year + 1, "n_texts").toDF("year", "prev_total")
    totals = (
        periods.select(year, "n_texts").toDF("year", "total").join(prev_totals, "year")
    )

    # Each window partition has at most one row per year, so frequent terms cause no skew.
    term_window = Window.partitionBy("term").orderBy("year")
    is_consecutive = lag("year").over(term_window) == col("year") - 1
    counts = counts.withColumn("year", year)
    counts = counts.withColumn(
        "prev_tf", when(is_consecutive, lag("tf").over(term_window)).otherwise(0)
    )

    def multiply_exact(count_col: str, total_col: str) -> Column:
        return col(count_col).cast("decimal(18,0)") * col(total_col).cast(
            "decimal(18,0)"
        )

    # Gains within a year share a denominator, so they can be ranked by their exact numerators.
    gains = join_lookup(counts, totals, ["year"]).select(
        "period",
        "term",
        "tf",
        "prev_tf",
        (col("tf") / col("total") - col("prev_tf") / col("prev_total")).alias("gain"),
        (multiply_exact("tf", "prev_total") - multiply_exact("prev_tf", "total")).alias(
            "numerator"
        ),
    )
    rising = gains.filter(col("numerator") > 0)
    return top_k_per_group(rising, ["period"], [desc("numerator"), "term"], k).drop(
        "numerator"
    )


def build_period_pairs(df: DataFrame) -> DataFrame:
    """Return ``period1, period2`` for each pair of years in ``df`` (at most 10,000 years)."""
    years = df.agg(sort_array(collect_set("period")).alias("periods"))
    return (
        explode_pairs(years, "periods")
        .select("first", "second")
        .toDF("period1", "period2")
    )


def period_similarity(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute the shared term count, Jaccard and cosine similarity for each pair of years."""
    counts, periods = term_counts(build_dated_corpus(headlines), stopwords)
    # Each term has at most one weight per year. Summing their pairwise products gives the dot
    # product of every pair of years; the diagonal gives a year's vocabulary size and squared norm.
    by_term = tfidf_weights(counts, periods).groupBy("term")
    term_weights = by_term.agg(
        sort_array(collect_list(struct("period", "weight"))).alias("years")
    )
    dot_products = materialize(
        explode_pairs(term_weights, "years", with_self=True)
        .groupBy(
            col("first.period").alias("period1"), col("second.period").alias("period2")
        )
        .agg(
            count("*").alias("n_common"),
            F.sum(col("first.weight") * col("second.weight")).alias("dot"),
        )
    )
    diagonal = dot_products.filter(col("period1") == col("period2"))
    year_stats = diagonal.select("period1", "n_common", sqrt("dot")).toDF(
        "period", "size", "norm"
    )

    pairs = join_lookup(
        build_period_pairs(periods), dot_products, ["period1", "period2"]
    )
    for suffix in (1, 2):
        pairs = join_lookup(
            pairs, add_column_suffix(year_stats, suffix), [f"period{suffix}"]
        )
    n_union = col("size1") + col("size2") - col("n_common")
    return pairs.fillna(0).select(
        "period1",
        "period2",
        "n_common",
        try_divide("n_common", n_union).alias("jaccard"),
        try_divide("dot", col("norm1") * col("norm2")).alias("cosine"),
    )
