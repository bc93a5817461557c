"""Headline vocabulary cleanup: mapping spelling variants to their standard terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    overlay,
    sequence,
    struct,
    when,
)

from tallymark.analyses.headlines import extract_headline_terms
from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import materialize
from tallymark.validation import require_positive_int

# Edit type codes. A substitution is encoded as the 1-based position of the code point instead.
_DELETED, _INSERTED = 0, -1


def find_spelling_variants(
    headlines: DataFrame, stopwords: DataFrame, min_length: int, dominance: int
) -> DataFrame:
    """Return ``term, n, standard_term, merged_n`` per term, mapped by :func:`standardize_terms`.

    ``n`` counts the headlines containing the term, and ``merged_n`` those containing any term with
    the same standard term. Only terms that share their standard term with another are recounted.
    """
    headline_terms = extract_headline_terms(headlines, stopwords).drop("period")
    counts = materialize(headline_terms.groupBy("term").agg(count("*").alias("n")))
    terms = materialize(standardize_terms(counts, min_length, dominance))

    variant_groups = terms.groupBy("standard_term").count().filter(col("count") > 1)
    grouped_terms = join_lookup(terms, variant_groups, ["standard_term"], "left_semi")
    mentions = (
        headline_terms.join(grouped_terms, "term")
        .select("headline_id", "standard_term")
        .distinct()
    )
    merged_counts = mentions.groupBy("standard_term").agg(count("*").alias("merged_n"))
    recounted = join_lookup(terms, merged_counts, ["standard_term"])
    return recounted.withColumn("merged_n", coalesce("merged_n", "n"))


def standardize_terms(counts: DataFrame, min_length: int, dominance: int) -> DataFrame:
    """Add ``standard_term`` to a materialized DataFrame of ``term, n``.

    A term of at least ``min_length`` code points maps to the most frequent term at edit distance 1,
    provided that term is at least ``dominance`` times as frequent. Ties go to the term that sorts
    first. All other terms map to themselves.

    Terms at edit distance 1 share an *edit pattern*, which serves as the join key: the edit code
    and the text without the edited code point. Only the top-ranked term per pattern is kept, which
    avoids enumerating all pairs of terms.
    """
    if require_positive_int("dominance", dominance) < 2:
        raise ValueError(
            "a standard term must be at least twice as common as its variants"
        )
    standards = counts.filter(col("n") >= dominance)
    sort_key = struct((-col("n")).alias("rarity"), "term")
    standard_patterns = _explode_edit_patterns(
        standards, shortened=_DELETED, whole=_INSERTED
    )
    best_per_pattern = standard_patterns.groupBy("edit", "text").agg(
        F.min(sort_key).alias("best")
    )

    candidates = _filter_variant_candidates(
        counts.filter(F.length("term") >= min_length), standards, dominance
    )
    matches = _explode_edit_patterns(
        candidates, shortened=_INSERTED, whole=_DELETED
    ).join(best_per_pattern, ["edit", "text"])
    dominated = matches.filter(-col("best.rarity") >= dominance * col("n"))
    corrections = dominated.groupBy("term").agg(
        F.min("best")["term"].alias("standard_term")
    )
    mapped = counts.join(corrections, "term", "left")
    return mapped.withColumn("standard_term", coalesce("standard_term", "term"))


def _filter_variant_candidates(
    terms: DataFrame, standards: DataFrame, dominance: int
) -> DataFrame:
    """Keep terms whose length is within 1 of a term at least ``dominance`` times as frequent.

    The total size of a term's edit patterns is quadratic in its length, so this filter avoids
    generating them for very long outliers.
    """
    length = F.length("term")
    nearby_lengths = standards.select(
        "n", explode(sequence(length - 1, length + 1)).alias("length")
    )
    max_counts = nearby_lengths.groupBy("length").agg(F.max("n").alias("peak"))
    joined = join_lookup(
        terms.withColumn("length", length), max_counts, ["length"], "inner"
    )
    return joined.filter(col("peak") >= dominance * col("n")).select(terms.columns)


def _explode_edit_patterns(
    terms: DataFrame, *, shortened: int, whole: int
) -> DataFrame:
    """Explode each term into one row per ``edit, text`` pattern.

    ``shortened`` is the edit code for the term with one code point removed, and ``whole`` is the
    edit code for the unmodified term.
    """

    def build_pattern(edit: Column | int, text: Column) -> Column:
        return struct(lit(edit).alias("edit"), text.alias("text"))

    position = col("place")
    shortened_text = overlay("term", lit(""), position, 1)
    position_patterns = array(
        build_pattern(position, shortened_text),
        build_pattern(shortened, shortened_text),
    )
    patterns = when(position > 0, position_patterns).otherwise(
        array(build_pattern(whole, col("term")))
    )
    term_positions = terms.withColumn(
        "place", explode(sequence(lit(0), F.length("term")))
    )
    return term_positions.select(*terms.columns, inline(patterns))
