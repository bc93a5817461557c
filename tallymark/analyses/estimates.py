"""Approximate aggregations using mergeable sketches, to avoid a full shuffle or sort.

Each task builds sketches of its partition in bounded memory, and only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    col,
    count,
    element_at,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tallymark.analyses.grades import filter_valid_grades
from tallymark.analyses.headlines import build_dated_corpus
from tallymark.analyses.trends import build_period_pairs
from tallymark.analyses.visits import filter_valid_checkins
from tallymark.functions.numbers import ceil_div
from tallymark.operators.joins import join_lookup, add_column_suffix
from tallymark.operators.terms import explode_distinct_terms, remove_stopwords
from tallymark.runtime.scratch import materialize

# Distinct-count sketches keep 2 ** 13 entries, for a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Ranks are estimated from 2 ** 8 - 1 evenly spaced quantiles.
_QUANTILE_PRECISION_BITS = 8
# With this many counters, the error in a term's count is at most 0.022% of the total.
_MAX_TRACKED_TERMS = 10_000
# Minimum share of a year's term occurrences for a term to be reported as frequent.
_MIN_FREQUENT_TERM_SHARE = 0.0015


def estimate_location_visitors(checkins: DataFrame) -> DataFrame:
    """Count check-ins and approximate distinct users per location, by year and for ``all`` time."""
    year = F.year("check_in_time").alias("year")
    # Hash the ids because the HLL sketch ignores empty strings, which are valid ids here.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K)
    yearly = filter_valid_checkins(checkins).groupBy("loc_id", year)
    yearly = yearly.agg(count("*").alias("n"), user_sketch.alias("users"))
    periods = explode(array(format_string("%04d", "year"), lit("all")))
    by_period = yearly.withColumn("period", periods).groupBy("loc_id", "period")
    return by_period.agg(
        F.sum("n").alias("n_checkins"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_frequent_terms(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each year's most frequent terms with approximate counts and the exact yearly total.

    Terms with at least 1/500 of the year's occurrences are always reported, and terms with less
    than 1/1000 never are.
    """
    k = lit(int(2 / _MIN_FREQUENT_TERM_SHARE))
    top_k = call_function("approx_top_k", col("term"), k, lit(_MAX_TRACKED_TERMS))
    by_year = _extract_yearly_terms(headlines, stopwords).groupBy("period")
    summaries = by_year.agg(top_k.alias("top"), count("*").alias("total_tf"))
    counts = summaries.select(
        "period", inline("top").alias("term", "approx_tf"), "total_tf"
    )
    return counts.filter(col("approx_tf") >= col("total_tf") * _MIN_FREQUENT_TERM_SHARE)


def estimate_vocabulary_overlap(
    headlines: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Estimate the vocabulary union size and Jaccard similarity for each pair of years."""
    by_year = _extract_yearly_terms(headlines, stopwords).groupBy("period")
    sketches = materialize(
        by_year.agg(theta_sketch_agg("term", _HLL_LG_CONFIG_K).alias("terms"))
    )
    pairs = build_period_pairs(sketches)
    for suffix in (1, 2):
        pairs = join_lookup(
            pairs, add_column_suffix(sketches, suffix), [f"period{suffix}"]
        )
    union_size = theta_sketch_estimate(
        theta_union("terms1", "terms2", _HLL_LG_CONFIG_K + 2)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("terms1", "terms2"))
    jaccard = least(intersection_size / union_size, lit(1.0))
    return pairs.select(
        "period1",
        "period2",
        union_size.alias("approx_union"),
        jaccard.alias("approx_sim"),
    )


def estimate_grade_quantiles(
    grades: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles per course as ``course, pct, n, approx_grade``.

    Each ``approx_grade`` is an actual grade from the course, not an interpolated value.
    """
    course_quantiles = _compute_approx_quantiles(
        grades, [pct / 100 for pct in percentiles]
    )
    percentile_cols = inline(arrays_zip(lit(list(percentiles)), "cuts")).alias(
        "pct", "approx_grade"
    )
    return course_quantiles.select("course", "n", percentile_cols).select(
        "course", "pct", "n", "approx_grade"
    )


def course_ranks(grades: DataFrame) -> DataFrame:
    """Add the course size ``n`` and an ``approx_rank`` with a maximum error of about n / 200."""
    n_quantiles = 2**_QUANTILE_PRECISION_BITS - 1
    course_quantiles = _compute_approx_quantiles(
        grades, [i / n_quantiles for i in range(1, n_quantiles + 1)]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        should_advance = element_at("cuts", index + step) <= col("grade")
        return when(should_advance, index + step).otherwise(index)

    # Use binary search to count the quantiles at or below the grade.
    steps = lit([2**bit for bit in reversed(range(_QUANTILE_PRECISION_BITS))])
    n_at_or_below = ceil_div(
        aggregate(steps, lit(0), binary_search_step) * col("n"), n_quantiles
    )
    rank = least(col("n") - n_at_or_below + 1, "n")
    with_quantiles = join_lookup(
        filter_valid_grades(grades), course_quantiles, ["course"]
    )
    return with_quantiles.withColumn("approx_rank", rank).drop("cuts")


def _extract_yearly_terms(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    return remove_stopwords(
        explode_distinct_terms(build_dated_corpus(headlines)), stopwords
    )


def _compute_approx_quantiles(
    grades: DataFrame, probabilities: list[float]
) -> DataFrame:
    quantiles = percentile_approx("grade", probabilities, _QUANTILE_ACCURACY)
    return (
        filter_valid_grades(grades)
        .groupBy("course")
        .agg(count("*").alias("n"), quantiles.alias("cuts"))
    )
