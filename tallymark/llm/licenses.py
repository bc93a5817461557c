"""Detect exact and reworded license notices using n-gram diagonal voting.

Each word trigram in a document is hashed and joined to its occurrences in the templates. Each hit
votes for the *diagonal* ``document position - template position``. An exact copy of a template puts
all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent
one (Pearson and Lipman, 1988). Nearby diagonals are therefore merged, and each span with enough
votes is verified by aligning its words with the template.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
import re
from collections.abc import Sequence
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallymark.functions.sets import coalesce_to_empty_array
from tallymark.llm.documents import select_id_and_text
from tallymark.llm.license_templates import TEMPLATES, Template
from tallymark.llm.tasks import arrow_fields, checkpoint_and_free_shuffles
from tallymark.llm.words import ALPHANUMERIC_WORD, ascii_lower
from tallymark.runtime.workers import add_package_to_worker_path

NGRAM_WORDS = 3
# Maximum gap between diagonals that are merged into one span.
MAX_DRIFT = 8
# The templates are broadcast, so their size is limited.
MAX_TEMPLATE_WORDS = 1_000_000

# Context words kept on each side of a hit, so that spans can be verified without the full document.
_DRIFT_MARGIN = MAX_DRIFT // 2
_MATCH_SCHEMA = (
    "label string, template int, first_word long, n_words long, score double"
)
_TEMPLATE_GROUP_KEY = ("row", "template", "drift", "min_votes")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan documents for license notices and return ``doc_id, n_words, matches`` for every row.

    Each match has a ``label``, a ``template`` index, a zero-based ``first_word``, ``n_words`` and a
    ``score``: the number of aligned words divided by the length of the template or the span,
    whichever is longer. Exact-match templates are reported at every occurrence, including
    overlapping ones. A null text has no words and no matches, and duplicate rows are scanned
    separately. Each text, however long, is held in memory as a single array of words.
    """
    lengths = [len(_split_words(template.text)) for template in templates]
    if min(lengths, default=0) < NGRAM_WORDS or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need {NGRAM_WORDS} words each and at most {MAX_TEMPLATE_WORDS} together"
        )
    hits = checkpoint_and_free_shuffles(
        _find_ngram_hits(docs, _build_template_ngrams(docs.sparkSession, templates))
    )
    # Repartition by document once so that the following aggregations need no further shuffle.
    spans = _merge_diagonals(
        _count_diagonal_votes(hits.dropna(subset="template").repartition("row"))
    )
    candidates = spans.filter(col("votes") >= col("min_votes"))
    match = _make_verify_udf(docs.sparkSession, templates)(
        "template", "contexts"
    ).alias("match")
    by_row = candidates.select("row", match).groupBy("row")
    matches = by_row.agg(sort_array(collect_list("match")).alias("matches"))
    scanned = hits.select("row", "doc_id", "n_words").repartition("row").distinct()
    return (
        scanned.join(matches, "row", "left")
        .withColumn("matches", coalesce_to_empty_array("matches"))
        .drop("row")
    )


def _split_words(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, text.encode().lower().decode())


def _hash_ngram_at(position: Column) -> Column:
    return xxhash64(
        *[get("words", position + offset) for offset in range(NGRAM_WORDS)]
    ).alias("gram")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return ``gram, template, template_place, drift, min_votes`` for every template n-gram."""
    rows = []
    for template_index, template in enumerate(templates):
        words = _split_words(template.text)
        max_edits = math.floor(len(words) / template.min_score + 1e-9) - len(words)
        # Each edit invalidates at most ``NGRAM_WORDS`` n-grams.
        min_votes = max(len(words) - NGRAM_WORDS + 1 - max_edits * NGRAM_WORDS, 1)
        thresholds = {"drift": min(max_edits, MAX_DRIFT), "min_votes": min_votes}
        rows.append({"template": template_index, "words": words} | thresholds)
    positions = explode(sequence(lit(0), size("words") - NGRAM_WORDS))
    ngrams = spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "template_place", positions
    )
    return ngrams.withColumn("gram", _hash_ngram_at(col("template_place"))).drop(
        "words"
    )


def _find_ngram_hits(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return one row per n-gram hit, always keeping position 0 so that no document is dropped."""
    lowercased = ascii_lower(coalesce("text", lit("")))
    tokenized = select_id_and_text(docs).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        regexp_extract_all(lowercased, lit(ALPHANUMERIC_WORD), 0).alias("words"),
    )
    last_position = greatest(size("words") - NGRAM_WORDS, lit(0))
    position = col("place")
    ngrams = tokenized.withColumn("place", explode(sequence(lit(0), last_position)))
    ngrams = ngrams.withColumn("gram", _hash_ngram_at(position))
    joined = ngrams.join(broadcast(template_ngrams), "gram", "left")
    context_start = greatest(position - _DRIFT_MARGIN, lit(0))
    context_words = F.slice(
        "words",
        context_start + 1,
        position - context_start + NGRAM_WORDS + _DRIFT_MARGIN,
    )
    return joined.filter(col("template").isNotNull() | (position == 0)).select(
        "row",
        "doc_id",
        size("words").cast("long").alias("n_words"),
        "template",
        "drift",
        "min_votes",
        (position - col("template_place")).alias("diagonal"),
        struct(context_start.alias("first"), context_words.alias("words")).alias(
            "context"
        ),
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    contexts = collect_list(col("context").withField("diagonal", col("diagonal")))
    by_diagonal = hits.groupBy(*_TEMPLATE_GROUP_KEY, "diagonal")
    return by_diagonal.agg(count("*").alias("votes"), contexts.alias("contexts"))


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    starts_new_span = col("diagonal") - lag("diagonal").over(window) > col("drift")
    spans = diagonals.withColumn("apart", starts_new_span)
    spans = spans.withColumn("span", count_if("apart").over(window))
    return spans.groupBy(*_TEMPLATE_GROUP_KEY, "span").agg(
        F.sum("votes").alias("votes"),
        flatten(collect_list("contexts")).alias("contexts"),
    )


def _make_verify_udf(spark: SparkSession, templates: Sequence[Template]):
    """Create an Arrow UDF that maps a template index and a span's contexts to a match or null."""

    def verify(template_indices: pa.Array, contexts: pa.Array) -> pa.Array:
        matches = [
            (
                None
                if index is None
                else _align_to_template(index, templates[index], span.as_py())
            )
            for index, span in zip(template_indices.to_pylist(), contexts)
        ]
        return pa.array(matches, match_type)

    match_type = pa.struct(arrow_fields(_MATCH_SCHEMA))
    add_package_to_worker_path(spark)
    return arrow_udf(verify, _MATCH_SCHEMA)


def _align_to_template(
    template_index: int, template: Template, contexts: list[dict]
) -> dict | None:
    """Align a candidate span's words with the template and return the match, or None."""
    template_words = _split_words(template.text)
    word_by_position = {
        position: word
        for context in contexts
        for position, word in enumerate(context["words"], context["first"])
    }
    diagonals = [context["diagonal"] for context in contexts]
    start = max(min(diagonals), 0)
    doc_words = [
        word_by_position.get(position, "")
        for position in range(start, max(diagonals) + len(template_words))
    ]
    blocks = SequenceMatcher(
        None, doc_words, template_words, autojunk=False
    ).get_matching_blocks()[:-1]

    # Isolated matches at either end can lower the score by lengthening the span, so try every
    # contiguous range of blocks.
    best = 0.0, 0, 0
    for i, first_block in enumerate(blocks):
        n_aligned = 0
        for last_block in blocks[i:]:
            n_aligned = n_aligned + last_block.size
            length = last_block.a + last_block.size - first_block.a
            best = max(
                best,
                (n_aligned / max(length, len(template_words)), first_block.a, length),
            )
    score, offset, length = best
    span_text = f" {' '.join(doc_words[offset : offset + length])} "
    key_phrases = (
        f" {' '.join(_split_words(phrase))} " for phrase in template.key_phrases
    )
    if score < template.min_score or not all(
        phrase in span_text for phrase in key_phrases
    ):
        return None
    location = {"first_word": start + offset, "n_words": length}
    return {
        "label": template.label,
        "template": template_index,
        "score": score,
    } | location
