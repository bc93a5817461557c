"""Filter low-quality text with heuristic rules, calibrated on labels under a risk guarantee.

Words are split on ASCII whitespace and compared exactly. A fixed *base* rule rejects texts that are
too short or too repetitive. The remaining texts are checked against each entry of ``RULES``, with
cutoffs that :mod:`tallymark.llm.risk_control` calibrates for each stratum.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count_if,
    greatest,
    lit,
    size,
    when,
    zeroifnull,
)

from tallymark.functions.numbers import ceil_div
from tallymark.llm.arrays import (
    flatten_bytes,
    find_key_indices,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
)
from tallymark.llm.documents import select_id_and_text
from tallymark.llm.risk_control import RiskGuarantee, calibrate
from tallymark.llm.tasks import (
    Columns,
    to_columns,
    map_slices,
    checkpoint_and_free_shuffles,
)
from tallymark.llm.words import (
    WHITESPACE,
    WordSpans,
    byte_membership_mask,
    ngram_hashes,
    split_words,
)
from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import materialize_with_metric

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's signal is the first count as a percentage of the second.
RULES = {
    "symbols": ("n_symbol_words", "n_words"),
    "shouting": ("n_shouted_words", "n_words"),
    "letterless": ("n_letterless_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_symbol_words", "n_shouted_words", "n_letterless_words")

_REPEAT_WINDOW = 3
_LINE_SPLIT_TABLE = bytes(byte != ord("\n") for byte in range(256))
_SYMBOL, _UPPER, _LOWER, _NOT_ASCII = 1, 2, 4, 8
_BYTE_FLAGS_TABLE = bytes(
    _SYMBOL * (byte in SYMBOLS)
    + _UPPER * (chr(byte) in string.ascii_uppercase)
    + _LOWER * (chr(byte) in string.ascii_lowercase)
    + _NOT_ASCII * (byte > 0x7F)
    for byte in range(256)
)
# Excludes whitespace and UTF-8 continuation bytes, so each remaining code point counts once.
_WORD_CHARACTERS = bytes(
    b for b in range(256) if b not in WHITESPACE and not 0x80 <= b < 0xC0
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Calibrate the quality rules for each stratum and apply them to every document.

    Returns ``doc_id``, the ``BASE_COUNTS``, ``base_failed, kept, failed_rules`` and the calibration
    columns.

    ``labels`` has ``doc_id, is_good`` for a random sample of the documents. Null labels are
    ignored, and a document with conflicting labels counts as bad. The guarantee covers good
    documents that pass the base rule, and a stratum only gets cutoffs that its own labels certify.

    The calibration columns describe the row's stratum: ``n_good_labels``, ``certified`` (whether it
    has enough labels), the resulting ``risk_bound`` and the ``cutoffs``. An uncertified stratum has
    null ``risk_bound`` and ``cutoffs`` and is filtered by the base rule only. To pool small strata,
    pass a coarser column as ``stratum``.

    A null stratum is treated like any other. A null text has no words and fails the base rule.
    Duplicate rows each get a result but count once in the holdout set. Task memory is tens of bytes
    per byte of the longest text.
    """
    metrics = _compute_quality_metrics(docs, stratum)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("is_good").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_and("is_good").alias("is_good")
    )
    candidates = metrics.filter(~col("base_failed")).select(
        "doc_id", "stratum", "signals"
    )
    holdout = checkpoint_and_free_shuffles(
        candidates.join(doc_labels, "doc_id").distinct()
    )

    label_counts = holdout.groupBy("stratum").agg(
        count_if("is_good").alias("n_good_labels")
    )
    # A stratum with too few labels to pass even if tested alone uses none of the error budget.
    is_testable = col("n_good_labels") >= guarantee.least_labels(1, len(RULES))
    label_counts, n_strata = materialize_with_metric(
        label_counts, count_if(is_testable)
    )
    is_certified = zeroifnull("n_good_labels") >= guarantee.least_labels(
        n_strata, len(RULES)
    )
    calibration_set = join_lookup(
        holdout, label_counts.filter(is_certified), ["stratum"], "left_semi"
    )
    cutoffs = calibrate(calibration_set, guarantee, n_strata, len(RULES))
    strata = checkpoint_and_free_shuffles(
        join_lookup(label_counts, cutoffs, ["stratum"])
    )

    rule_checks = [
        when(col("signals")[i] > col("cutoffs")[i], rule)
        for i, rule in enumerate(RULES)
    ]
    failed_rules = array_compact(array(*rule_checks))
    passes_rules = ~col("base_failed") & (size(failed_rules) == 0)
    return join_lookup(metrics, strata, ["stratum"]).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        passes_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
        zeroifnull("n_good_labels").alias("n_good_labels"),
        is_certified.alias("certified"),
        when(is_certified, guarantee.max_rejection).alias("risk_bound"),
        "cutoffs",
    )


def _compute_quality_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        return to_columns(batch.drop_columns("text")) | count_features(batch["text"])

    counts_schema = ", ".join(f"{name} long" for name in BASE_COUNTS + EXTRA_COUNTS)
    texts = select_id_and_text(docs, col(stratum).cast("string").alias("stratum"))
    feature_counts = map_slices(
        texts, count_batch, f"doc_id long, stratum string, {counts_schema}"
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    signals = [
        ceil_div(100 * col(numerator), greatest(denominator, lit(1))).cast("int")
        for numerator, denominator in RULES.values()
    ]
    derived_cols = {
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        "signals": array(*signals),
    }
    return checkpoint_and_free_shuffles(
        feature_counts.withColumns(derived_cols).drop(*EXTRA_COUNTS)
    )


def count_features(texts: pa.Array) -> Columns:
    """Compute the ``BASE_COUNTS`` and ``EXTRA_COUNTS`` for each text."""
    words = split_words(texts, lower=False)
    byte_bounds = flatten_bytes(texts)[1]
    byte_flags = np.frombuffer(words.raw.translate(_BYTE_FLAGS_TABLE), np.uint8)
    word_flags = np.bitwise_or.reduceat(byte_flags, words.starts)
    n_lines, n_dup_lines = _count_lines(
        split_words(texts, _LINE_SPLIT_TABLE, lower=False), words
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(
            byte_membership_mask(words.raw, _WORD_CHARACTERS), byte_bounds
        ),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(byte_flags == _SYMBOL), byte_bounds)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
        "n_symbol_words": row_sums(word_flags & _SYMBOL != 0, words.bounds),
        "n_shouted_words": row_sums(
            word_flags & (_UPPER | _LOWER) == _UPPER, words.bounds
        ),
        "n_letterless_words": row_sums(
            word_flags & (_UPPER | _LOWER | _NOT_ASCII) == 0, words.bounds
        ),
    }


def _salt_hashes_by_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt hashes with their text's index so that they only match within the same text."""
    return hashes + np.repeat(
        mix64(np.arange(len(bounds) - 1, dtype=np.uint64)), np.diff(bounds)
    )


def _count_lines(lines: WordSpans, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    words_before = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    has_word = words_before[1] > words_before[0]
    _, first_indices = np.unique(
        _salt_hashes_by_text(lines.hashes(), lines.bounds)[has_word], return_index=True
    )
    n_lines = row_sums(has_word, lines.bounds)
    n_distinct = np.bincount(
        bounds_to_row_indices(lines.bounds)[has_word][first_indices],
        minlength=len(n_lines),
    )
    return n_lines, n_lines - n_distinct


def _count_repeat_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in it."""
    ngrams, bounds = ngram_hashes(words.hashes(), words.bounds, _REPEAT_WINDOW)
    ngrams = _salt_hashes_by_text(ngrams, bounds)
    sorted_ngrams = np.sort(ngrams)
    is_repeated = (
        find_key_indices(
            np.unique(sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]),
            ngrams,
        )
        >= 0
    )
    repeat_starts = concat_ranges(words.bounds[:-1], np.diff(bounds))[is_repeated]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(is_covered, words.bounds)
