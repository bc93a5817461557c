"""Group misspelt words under much more frequent words at edit distance 1.

Two words are *neighbours* if they differ by inserting, deleting or replacing one code point, so
they share the prefix before the edit and the suffix after it. The positions of the longer word are
therefore split into two *windows*, and words that match outside a window form a candidate *group*.
The window of an oversized group is halved repeatedly, so a prefix or suffix shared by a third of
all words costs a few extra groups per word instead of an all-pairs comparison.

Words within a group are compared blockwise by :mod:`tallymark.llm.edit_tiles`. A pair is counted
only in the window where its words first differ, so it is found exactly once. Tasks emit only a
neighbour count and the best neighbour per word, so the pairs are never shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    overlay,
    posexplode,
    regexp_extract_all,
    shiftright,
    sort_array,
    stack,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.llm.arrays import bounds_to_row_indices, find_run_bounds
from tallymark.llm.documents import select_id_and_text, row_key
from tallymark.llm.edit_tiles import find_single_edit_pairs
from tallymark.llm.rewriting import apply_edits, word_edit
from tallymark.llm.tasks import Columns, map_small_groups
from tallymark.llm.words import ascii_lower, ascii_upper
from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)
from tallymark.validation import require_positive_int

LATIN_WORD = r"[A-Za-z\u00c0-\u00ff]+"
# Groups with more words are split. A single-position window cannot be split, but its group size is
# bounded by the alphabet size.
GROUP_WORDS = 256


def group_spelling_variants(
    docs: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    pattern: str = LATIN_WORD,
) -> DataFrame:
    """Count the words in ``docs`` and group them with :func:`group_counted_words`.

    Words are matches of ``pattern``, ASCII-lowercased, with at least ``min_length`` code points and
    at least ``min_count`` occurrences. Null and empty texts contribute no words, and duplicate rows
    are all counted. Very long texts are only tokenized and counted.
    """
    matches = regexp_extract_all(col("text").cast("string"), lit(pattern), 0)
    words = docs.select(explode(matches).alias("word")).filter(
        F.length("word") >= min_length
    )
    counts = words.groupBy(ascii_lower("word").alias("word")).agg(count("*").alias("n"))
    return group_counted_words(counts.filter(col("n") >= min_count), dominance)


def group_counted_words(
    counts: DataFrame, dominance: int = 10, *, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct ``word`` with count ``n``.

    ``form`` is the word's most frequent neighbour, with ties broken by ascending code point order,
    provided its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the last word in the chain of forms. Null words and counts below 1 are dropped.
    """
    if require_positive_int("dominance", dominance) < 2:
        raise ValueError(
            "a form must be at least twice as common, or forms could go in circles"
        )
    require_positive_int("group_words", group_words)
    words = materialize(
        counts.select("word", col("n").cast("long")).dropna().filter("n > 0")
    )
    schema = "word string, n_near long, near string, near_n long"
    neighbours = map_small_groups(
        _assign_candidate_groups(words, group_words), "group", _find_near_words, schema
    )
    best_neighbours = neighbours.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        min_by("near", struct(-col("near_n"), "near")).alias("near"),
        F.max("near_n").alias("near_n"),
    )
    is_variant = col("near_n") >= dominance * col("n")
    with_forms = words.join(best_neighbours, "word", "left").select(
        "word",
        when(is_variant, col("near")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_variant, col("near_n")).alias("form_n"),
    )
    return _resolve_roots(materialize(with_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def correct_spelling(
    docs: DataFrame, groups: DataFrame, pattern: str = LATIN_WORD
) -> DataFrame:
    """Return ``docs`` with every ``word`` in ``groups`` replaced by its ``root``.

    ``groups`` must come from :func:`group_spelling_variants` with the same ``pattern``, and may be
    filtered first. Replacements preserve ASCII leading capitals and all-caps. Null and empty texts
    are unchanged, duplicate rows are each corrected, and ``n_chars`` is updated. The words of the
    longest text must fit in a task's memory.
    """
    variants = groups.filter(col("word") != col("root")).select("word", "root")
    variants, min_length = materialize_with_metric(variants, F.min(F.length("word")))
    tokens = regexp_extract_all("text", lit(pattern), 0)
    matches = posexplode(tokens).alias("place", "written")
    words = select_id_and_text(docs, row_key()).select("doc_id", "row_key", matches)
    words = words.filter(F.length("written") >= min_length).withColumn(
        "word", ascii_lower("written")
    )

    original, root = col("written"), col("root")
    capitalised = overlay(root, ascii_upper(substring(root, 1, 1)), 1, 1)
    replacement = when(original.rlike("[a-z]"), capitalised).otherwise(
        ascii_upper(root)
    )
    replacement = when(original.rlike("^[A-Z]"), replacement).otherwise(root)
    edits = sort_array(collect_set(word_edit(col("place"), lit(1), replacement))).alias(
        "edits"
    )
    doc_edits = (
        join_lookup(words, variants, ["word"], "inner")
        .groupBy("doc_id", "row_key")
        .agg(edits)
    )
    return apply_edits(docs, materialize(doc_edits), pattern)


def _assign_candidate_groups(words: DataFrame, group_words: int) -> DataFrame:
    """Return ``group, length, start, end, word, n`` with one row per word and candidate group.

    Each word is included both as the longer word of a pair and as the shorter word, which has
    ``length - 1`` code points.
    """
    word_length = F.length("word")
    rows = words.withColumn("length", explode(array(word_length, word_length + 1)))
    rows = rows.withColumns({"start": lit(0), "end": col("length")})
    completed = []
    while True:
        rows = _split_windows(rows)
        group_sizes = (
            rows.filter(col("end") - col("start") > 1).groupBy("group").count()
        )
        oversized = group_sizes.filter(col("count") > group_words).select("group")
        oversized, n_oversized = materialize_with_metric(oversized, count("*"))
        if not n_oversized:
            return reduce(DataFrame.unionByName, completed, rows)
        completed.append(rows.join(oversized, "group", "left_anti"))
        rows = materialize(rows.join(oversized, "group", "left_semi").drop("group"))


def _split_windows(rows: DataFrame) -> DataFrame:
    """Emit one row per window half, with a ``group`` key shared by words that match outside it."""
    midpoint = shiftright(col("start") + col("end"), 1)
    halves = stack(lit(2), "start", midpoint, midpoint, "end").alias("start", "end")
    split_rows = rows.select("word", "n", "length", halves).filter(
        col("start") < col("end")
    )
    prefix = F.left("word", "start")
    suffix = F.right("word", col("length") - col("end"))
    return split_rows.withColumn(
        "group", xxhash64("length", "start", "end", prefix, suffix)
    )


def _find_near_words(rows: pa.Table) -> Columns:
    """Return each word's neighbour count and best neighbour within a batch of complete groups."""
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    keys = [rows[name].to_numpy() for name in ("group", "start", "end", "length")]
    _, starts, ends, lengths = keys
    order = np.lexsort(keys)
    bounds = find_run_bounds(*(key[order] for key in keys))
    has_candidates = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    order, groups = order[has_candidates], bounds_to_row_indices(bounds)[has_candidates]

    n_near = np.zeros(len(rows), np.int64)
    best_indices = np.full(len(rows), len(rows))
    length_bounds = find_run_bounds(lengths[order])
    for indices, group_ids in zip(
        np.split(order, length_bounds)[1:-1], np.split(groups, length_bounds)[1:-1]
    ):
        words = rows["word"].take(indices)
        length = int(lengths[indices[0]])
        for left, right, edit_pos in find_single_edit_pairs(words, group_ids, length):
            in_window = (starts[indices[left]] <= edit_pos) & (
                edit_pos < ends[indices[left]]
            )
            pairs = indices[np.stack([left[in_window], right[in_window]])]
            np.add.at(n_near, pairs.ravel(), 1)
            np.minimum.at(best_indices, pairs.ravel(), pairs[::-1].ravel())
    matched = np.flatnonzero(n_near)
    neighbours = rows.take(best_indices[matched])
    word_columns = {"word": rows["word"].take(matched), "n_near": n_near[matched]}
    return word_columns | {"near": neighbours["word"], "near_n": neighbours["n"]}


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping.

    Few iterations are needed: counts at least double along a chain, and each iteration doubles the
    distance covered.
    """
    roots = words.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    checkpoints = IterationCheckpoints()
    changed = True
    while changed:
        next_hops = roots.join(roots.toDF("root", "further"), "root", "left")
        next_hops, changed = checkpoints.store_measured(next_hops, count("further"))
        roots = next_hops.select("word", coalesce("further", "root").alias("root"))
    return words.join(roots, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
