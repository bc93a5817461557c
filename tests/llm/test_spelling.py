"""Test that spelling groups link exactly the words at edit distance 1, even with skewed prefixes."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit

from tallymark.llm import spelling
from tallymark.llm.spelling import (
    correct_spelling,
    group_counted_words,
    group_spelling_variants,
)
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
)

COUNTS_SCHEMA = "word string, n bigint"
ROOTS_SCHEMA = "word string, root string"


def test_variants_ties_and_chains_match_hand_computed_groups(spark):
    counts = {
        "colour": 1000,
        "color": 100,
        "colon": 100,
        "colo": 10,
        "col": 1,
        "colony": 11,
    }
    assert collect_sorted(
        group_counted_words(make_df(spark, counts.items(), COUNTS_SCHEMA))
    ) == [
        ("col", "colo", "colon", 1, 1, 10),
        ("colo", "colon", "colon", 10, 3, 100),
        ("colon", None, "colon", 100, 3, None),
        ("colony", None, "colony", 11, 1, None),
        ("color", "colour", "colour", 100, 3, 1000),
        ("colour", None, "colour", 1000, 1, None),
    ]


@pytest.mark.parametrize("group_words", [3, 10_000])
def test_dense_vocabulary_matches_brute_force(spark, group_words):
    rng = random.Random(group_words)
    # The last two characters sort differently in code point order and UTF-16 order.
    words = [
        "".join(chars)
        for n in range(8)
        for chars in product("a\uff21\U0001f3c6", repeat=n)
    ]
    counts = {
        word: 3 ** rng.randrange(12) for word in words if rng.random() < 0.8 or not word
    }
    result = group_counted_words(
        make_df(spark, counts.items(), COUNTS_SCHEMA), 3, group_words=group_words
    )
    assert collect_sorted(result) == list(plain.spelling_groups(counts, 3))


def test_long_words_and_long_chain_match_brute_force(spark):
    counts = {"x" * (3000 + n): 2**n for n in range(20)} | {
        "x" * 1500 + "y" + "x" * 1500: 1
    }
    result = group_counted_words(
        make_df(spark, [*counts.items(), (None, 5), ("z", None)], COUNTS_SCHEMA), 2
    )
    assert collect_sorted(result) == list(plain.spelling_groups(counts, 2))


def test_shared_prefix_and_suffix_do_not_skew_candidate_groups(spark):
    word = format_string("internationalis%05dations", "id").alias("word")
    candidates = spelling._assign_candidate_groups(
        spark.range(20_000).select(word, lit(2).alias("n")), 50
    )
    max_group_size, total_rows = (
        candidates.groupBy("group").count().agg(F.max("count"), F.sum("count")).first()
    )
    assert max_group_size <= 50 and total_rows < 20 * 20_000


def test_edge_case_documents_match_brute_force(spark):
    words_per_doc = (
        re.findall("[a-z\u00c0-\u00ff]+", plain.lower(text))
        for _, text in make_edge_case_rows()
    )
    counts = Counter(
        word for words in words_per_doc for word in words if len(word) >= 5
    )
    result = group_spelling_variants(
        make_edge_case_df(spark), min_length=5, min_count=1
    )
    assert collect_sorted(result) == list(plain.spelling_groups(dict(counts)))


def test_corrections_preserve_case_and_punctuation_and_update_length(spark):
    groups = make_df(
        spark,
        [("color", "colour"), ("colour", "colour"), ("cafe", "café")],
        ROOTS_SCHEMA,
    )
    rows = [(1, "Color, COLOR; colors\tcoLoUr (cafe)9color", 40), (2, "colour ", -1)]
    docs = make_df(spark, rows, f"{TEXTS_SCHEMA}, n_chars int")
    text = "Colour, COLOUR; colors\tcoLoUr"
    assert collect_sorted(correct_spelling(docs, groups)) == [
        (1, f"{text} (café)9colour", 43),
        rows[1],
    ]
    assert collect_sorted(correct_spelling(docs, groups.limit(0))) == rows
    assert correct_spelling(docs.limit(0), groups).collect() == []


def test_edge_case_corrections_match_regex_substitution(spark):
    roots = {"th": "the", "anth": "an", "ha": "aha", "é" * 400: "e"}
    replacements = roots | {word.upper(): root.upper() for word, root in roots.items()}

    def apply_replacements(text):
        return text and re.sub(
            spelling.LATIN_WORD,
            lambda match: replacements.get(match[0], match[0]),
            text,
        )

    docs = make_edge_case_df(spark)
    result = correct_spelling(docs, make_df(spark, roots.items(), ROOTS_SCHEMA))
    extra_values = ["other"] * (len(docs.columns) - 2)
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result) == sort_rows(
        (doc_id, apply_replacements(text), *extra_values)
        for doc_id, text in make_edge_case_rows()
    )


def test_handles_empty_table_and_rejects_dominance_that_allows_cycles(spark):
    docs = make_df(spark, [], TEXTS_SCHEMA)
    assert group_spelling_variants(docs).collect() == []
    with pytest.raises(ValueError, match="circles"):
        group_spelling_variants(docs, dominance=1)
