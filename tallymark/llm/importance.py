"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models are fitted, one to *target* documents labelled as good and one to the
whole *raw* corpus. A document's weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and keeping the top ``k`` samples without replacement in proportion to
weight (Xie et al., "Data selection for language models via importance resampling", 2023). This
rejects any text that is out of distribution for the targets, even if no similar text was labelled.

Toxic text is usually fluent and scores well on that ratio. A second ratio, of the target model to a
model of the non-target labelled documents, moves it to the bottom of the ranking.

Each duplicate cluster counts as one text in every model; otherwise its size alone would make it
score as low quality. Labelled documents are scored leave-one-out, without the counts their own label
contributed, so thresholds tuned on them also apply to unlabelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    desc_nulls_last,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tallymark.llm import crowding
from tallymark.llm.documents import select_id_and_text, row_key, semi_join_documents
from tallymark.llm.ngram_ratios import (
    NUM_BUCKETS,
    RAW,
    TARGET,
    UNWANTED,
    NgramBags,
    LikelihoodRatioScorer,
    add_counts,
    build_ngram_bags,
    split_tokens,
)
from tallymark.llm.tasks import Columns, Slices, map_slices, shipped, sum_vectors
from tallymark.operators.ranking import add_row_number
from tallymark.runtime.scratch import materialize
from tallymark.validation import require_positive_int

# Weights are normalized to a passage of this many n-grams to avoid favouring long texts.
PASSAGE_NGRAMS = 1024
# A text is an outlier if it scores more than twice as far below the target median as this quantile.
TARGET_TAIL_FRACTION = 0.01

# Step size for the threshold search.
_HISTOGRAM_BIN_WIDTH = 0.125


@dataclass(frozen=True)
class _ScoringContext:
    """State broadcast to each task: duplicate-cluster weights and a bounded sample of ``labels``."""

    slot_weights: np.ndarray
    labels: pa.Table

    def describe(
        self, batch: pa.RecordBatch
    ) -> tuple[NgramBags, np.ndarray, np.ndarray]:
        """Return each text's n-grams, its sample weight, and the model index for its label."""
        words, hashes = split_tokens(batch["text"])
        weights = self.slot_weights[
            crowding.compute_signature_slots(hashes, words.bounds)
        ].min(axis=0)
        label_indices = pc.index_in(batch["doc_id"], value_set=self.labels["doc_id"])
        model_indices = pc.if_else(
            self.labels["is_target"].take(label_indices), TARGET, UNWANTED
        ).fill_null(RAW)
        return build_ngram_bags(words, hashes), weights, model_indices.to_numpy()


def resample_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int | None = None,
    rejection_cost: float = 5,
    max_targets: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, row_key, log_weight, log_safety, rank, kept`` for every document row.

    ``log_weight`` and ``log_safety`` are the two log-likelihood ratios, and ``kept`` flags the top
    ``k`` rows. ``labels`` has columns ``doc_id, is_target``; null labels are ignored, and a document
    with conflicting labels is a non-target. The raw model is fitted to all documents, and each other
    model to a random sample of at most ``max_targets``. By default, ``k`` is chosen to exclude
    outliers from the target distribution, and reduced further if that lowers the misclassification
    cost over all labelled documents. Rejecting a target costs ``rejection_cost`` times as much as
    keeping a non-target.

    A text without tokens has a null weight, ranks last and is never kept. If there are no targets,
    all weights are equal and every text with tokens is kept by default. Duplicate rows get the same
    noise. Task memory is tens of bytes per byte of the longest text.
    """
    require_positive_int("max_targets", max_targets)
    if k is not None:
        require_positive_int("k", k)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("is_target").cast("boolean")
    ).dropna()
    resolved_labels = materialize(
        valid_labels.groupBy("doc_id").agg(bool_and("is_target").alias("is_target"))
    )
    targets, non_targets = (
        resolved_labels.where(condition)
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_targets)
        for condition in ("is_target", "NOT is_target")
    )
    texts = select_id_and_text(docs, row_key())
    label_sample = targets.union(non_targets).toArrow()
    weighted = _compute_importance_weights(
        texts, _ScoringContext(_compute_slot_weights(texts), label_sample)
    )
    weighted = weighted.withColumn("key", col("log_weight") + _gumbel_noise(seed))

    labelled = materialize(weighted.join(resolved_labels.hint("merge"), "doc_id"))
    is_safe = col("log_safety") >= _find_min_cost_threshold(
        _build_score_histogram(labelled, "log_safety"), rejection_cost
    )
    if k is None:
        key_histogram = _build_score_histogram(labelled.where(is_safe), "key")
        key_threshold = max(
            _find_min_cost_threshold(key_histogram, rejection_cost),
            _find_outlier_threshold(key_histogram),
        )
        k = weighted.where(is_safe & (col("key") >= key_threshold)).count()
    sort_order = [desc_nulls_last("is_safe"), desc_nulls_last("key"), "row_key"]
    ranked = add_row_number(
        weighted.withColumn("is_safe", is_safe), [], sort_order, "rank"
    )
    is_kept = ((col("rank") <= k) & col("key").isNotNull()).alias("kept")
    return ranked.select(
        "doc_id", "row_key", "log_weight", "log_safety", "rank", is_kept
    )


def filter_resampled(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`resample_documents`, including duplicates."""
    return semi_join_documents(
        docs, resample_documents(docs, labels, **options).where("kept")
    )


def _compute_slot_weights(texts: DataFrame) -> np.ndarray:
    def count_slots(batches: Slices) -> np.ndarray:
        slot_counts = np.zeros(crowding.NUM_SLOTS, np.int64)
        for batch in batches:
            words, hashes = split_tokens(batch["text"])
            np.add.at(
                slot_counts,
                crowding.compute_signature_slots(hashes, words.bounds).ravel(),
                1,
            )
        return slot_counts

    slot_counts = sum_vectors(
        texts.select("text"), count_slots, crowding.NUM_SLOTS, np.uint32, np.float32
    )
    return crowding.slot_weights(slot_counts)


def _compute_importance_weights(
    texts: DataFrame, context: _ScoringContext
) -> DataFrame:
    """Fit the models in one pass, and score every text in a second."""

    def count_ngrams(batches: Slices) -> np.ndarray:
        model_counts = np.zeros((3, NUM_BUCKETS))
        for batch in batches:
            add_counts(model_counts, *broadcast_context.value.describe(batch))
        return model_counts

    def score_batch(batch: pa.RecordBatch) -> Columns:
        bags, *scorer_args = broadcast_context.value.describe(batch)
        log_ratios = zip(
            ("log_weight", "log_safety"),
            broadcast_scorer.value.mean_logs(bags, *scorer_args),
        )
        return {"doc_id": batch["doc_id"], "row_key": batch["row_key"]} | {
            name: pa.array(PASSAGE_NGRAMS * mean, mask=np.diff(bags.bounds) == 0)
            for name, mean in log_ratios
        }

    with shipped(texts, context) as broadcast_context:
        model_counts = sum_vectors(
            texts.drop("row_key"), count_ngrams, 3 * NUM_BUCKETS, np.float32, np.float32
        )
        with shipped(
            texts, LikelihoodRatioScorer(model_counts.reshape(3, NUM_BUCKETS))
        ) as broadcast_scorer:
            schema = "doc_id long, row_key long, log_weight double, log_safety double"
            return materialize(map_slices(texts, score_batch, schema))


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the row key, so it is deterministic across task retries."""
    uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _build_score_histogram(labelled: DataFrame, score_col: str) -> pd.DataFrame:
    """Count ``targets`` and ``others`` per score bin, keyed by the bin's lower ``edge``.

    Scores are a fixed multiple of a mean of log counts, which bounds the number of bins.
    """
    edge = (floor(col(score_col) / _HISTOGRAM_BIN_WIDTH) * _HISTOGRAM_BIN_WIDTH).alias(
        "edge"
    )
    counts = count_if("is_target").alias("targets"), count_if("is_other").alias(
        "others"
    )
    scored = labelled.dropna(subset=[score_col]).withColumn(
        "is_other", ~col("is_target")
    )
    return scored.groupBy(edge).agg(*counts).toArrow().sort_by("edge").to_pandas()


def _find_min_cost_threshold(histogram: pd.DataFrame, rejection_cost: float) -> float:
    """Return the minimum score to keep that minimizes misclassification cost on labelled data."""
    gains = (
        (histogram["others"] - rejection_cost * histogram["targets"])
        .to_numpy()
        .cumsum()
    )
    if gains.max(initial=0) <= 0 or not histogram["targets"].any():
        return -np.inf
    edges = histogram["edge"].to_numpy()[gains.argmax() :]
    return float(max(edges[:2].mean(), edges[0] + _HISTOGRAM_BIN_WIDTH))


def _find_outlier_threshold(histogram: pd.DataFrame) -> float:
    """Return the score below which a text is an outlier from the target distribution."""
    if not histogram["targets"].any():
        return -np.inf
    cumulative_counts = histogram["targets"].to_numpy().cumsum()
    tail, median = histogram["edge"][
        np.searchsorted(
            cumulative_counts,
            cumulative_counts[-1] * np.array([TARGET_TAIL_FRACTION, 0.5]),
        )
    ]
    return tail - (median - tail)
