"""Score documents with a log-bilinear language model trained on the corpus itself.

Tokens are lowercased words split on ASCII whitespace, followed by one end token. Every word maps to
a leaf in a :mod:`tallymark.llm.word_tree`, which determines its input and output embeddings:

    P(token | previous tokens) = P(its leaf | their leaves) * P(token | its leaf)

The first factor is the neural model. The second is 1 for a word with a dedicated leaf. Rarer words
are hashed into shared leaves and split each leaf's probability in proportion to their counts. Shared
leaves also hold out-of-vocabulary words, which get as much mass as words seen once (Good, 1953).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    zeroifnull,
)

from tallymark.llm import word_tree
from tallymark.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    find_key_indices,
    row_sums,
)
from tallymark.llm.documents import select_id_and_text, row_key
from tallymark.llm.log_bilinear import BOUNDARY_TOKEN, LogBilinear, Trainer
from tallymark.llm.tasks import (
    Columns,
    Slices,
    select_most_frequent,
    map_partitions,
    map_slices,
    checkpoint_and_free_shuffles,
    shipped,
    sum_vectors,
)
from tallymark.llm.words import split_words
from tallymark.validation import require_positive_int

SMOOTHING = 0.1
LEARNING_RATE = 0.25

# Sentinel hash and shape of the end token. The shape sorts before all others.
_END, _END_SHAPE = 0, -1
# Each task trains on one chunk at a time, in mini-batches of _TOKENS_PER_STEP tokens. Batches shrink
# if a chunk would otherwise take fewer than _MIN_STEPS steps.
_TOKENS_PER_CHUNK = 2**21
_TOKENS_PER_STEP = 4096
_MIN_STEPS = 128


@dataclass(frozen=True)
class _Vocabulary:
    """Training token ``counts``; ``own`` has ``token, shape, n`` for those with dedicated leaves."""

    counts: DataFrame
    own: pa.Table
    n_tokens: int
    n_distinct: int
    unknown_mass: float


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    epochs: int = 1,
    seed: int = 0,
    own_leaves: int = 48_000,
    shard_tokens: int = 2_000_000,
    common_words: int = 2**18,
) -> DataFrame:
    """Train on all documents that are not ``held_out`` and score every document.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``score`` is
    the log10 probability of the text, and ``base_score`` is the same under a smoothed unigram model.

    ``own_leaves`` limits the number of dedicated leaves and so the model size, at about 180 bytes
    each. Training rows are hash-partitioned into shards of ``shard_tokens`` tokens whose models are
    averaged, so scores do not depend on the input partitioning. Counts for at most ``common_words``
    words are broadcast and the rest are joined; this setting does not affect the results.

    A null or empty text consists of just the end token, and a null ``held_out`` is treated as true.
    Without training rows, every token is out of vocabulary. Each task needs tens of bytes of memory
    per byte of the longest text.
    """
    size_params = {
        "own_leaves": own_leaves,
        "shard_tokens": shard_tokens,
        "common_words": common_words,
    }
    for name, value in (size_params | {"epochs": epochs}).items():
        require_positive_int(name, value)
    texts = select_id_and_text(
        docs, row_key(), coalesce(held_out, lit(True)).alias("held_out")
    )
    vocabulary = _build_vocabulary(texts.where(~col("held_out")), own_leaves)
    masses = _compute_leaf_masses(vocabulary)
    encoded = _encode_documents(texts, vocabulary, common_words)
    training = encoded.where(~col("held_out"))
    weights = _train(training, masses, vocabulary.n_tokens, shard_tokens, epochs, seed)
    leaf_scores = _score_leaves(encoded.drop("rare", "row_key"), weights, masses)

    scored = leaf_scores.join(
        _score_rare_tokens(encoded, vocabulary.counts), "row", "left"
    )
    n_tokens = col("n_tokens")
    n_known = col("common_known") + zeroifnull("rare_known")
    log_counts = (
        col("common_gain") + zeroifnull("rare_gain") + n_tokens * math.log10(SMOOTHING)
    )
    total_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    # Without training rows the end token is also out of vocabulary, but keeps its dedicated leaf.
    n_unknown = n_tokens - greatest(n_known, lit(1))
    unknown_gain = n_unknown * math.log10(vocabulary.unknown_mass / SMOOTHING)
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens,
        n_known.alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(total_mass)).alias("base_score"),
        (log_counts + unknown_gain + col("leaf_score")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, the token shapes and the token offsets of each text.

    A word's shape encodes whether it ends a sentence, followed by its first two bytes.
    """
    words = split_words(texts)
    data = np.frombuffer(words.raw, np.uint8)
    starts = words.starts
    ends_sentence = np.isin(data[starts + words.lengths - 1], list(b".!?")).astype(
        np.int32
    )
    shapes = (ends_sentence << 8 | data[starts]) << 8 | data[
        starts + (words.lengths > 1)
    ]
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END),
        np.insert(shapes, words.bounds[1:], _END_SHAPE),
        words.bounds + np.arange(len(words.bounds)),
    )


def _build_vocabulary(training: DataFrame, own_leaves: int) -> _Vocabulary:
    def count_tokens(batch: pa.RecordBatch) -> Columns:
        hashes, shapes, _ = _tokenize(batch["text"])
        distinct = pa.array(hashes).dictionary_encode()
        codes = distinct.indices.to_numpy()
        shape_by_code = np.zeros(len(distinct.dictionary), np.int32)
        shape_by_code[codes] = shapes
        return {
            "token": distinct.dictionary,
            "shape": shape_by_code,
            "n": np.bincount(codes),
        }

    partial_counts = map_slices(
        training.select("text"), count_tokens, "token long, shape int, n long"
    )
    totals = partial_counts.groupBy("token").agg(
        F.min("shape").alias("shape"), F.sum("n").alias("n")
    )
    counts = checkpoint_and_free_shuffles(totals)
    n = col("n")
    is_end = col("token") == _END
    summary = counts.agg(F.sum(n), count("*"), count_if(n == 1), F.sum(when(is_end, n)))
    n_tokens, n_distinct, n_singletons, n_texts = summary.fillna(0).first()

    top_words = (
        counts.where(~is_end & (n > 1)).orderBy(desc(n), "token").limit(own_leaves - 1)
    )
    top_words = top_words.toArrow().sort_by(
        [("shape", "ascending"), ("token", "ascending")]
    )
    end_row = pa.table([[_END], [_END_SHAPE], [n_texts]], schema=top_words.schema)
    n_parents = word_tree.count_leaves(1 + len(top_words)) // word_tree.BRANCHING_FACTOR
    unknown_mass = max(n_singletons, SMOOTHING) / (n_parents * word_tree.SHARED_LEAVES)
    return _Vocabulary(
        counts,
        pa.concat_tables([end_row, top_words]),
        n_tokens,
        n_distinct,
        unknown_mass,
    )


def _map_words_to_leaves(
    dedicated_words: pa.Table, words: pa.Table | pa.RecordBatch
) -> np.ndarray:
    hashes, shapes = (words[name].to_numpy() for name in ("token", "shape"))
    indices = find_key_indices(dedicated_words["token"].to_numpy(), hashes)
    shared_leaves = word_tree.assign_shared_leaves(
        dedicated_words["shape"].to_numpy(), hashes, shapes
    )
    return np.where(
        indices < 0, shared_leaves, word_tree.own_leaves(len(dedicated_words))[indices]
    )


def _compute_leaf_masses(vocabulary: _Vocabulary) -> np.ndarray:
    """Return the total smoothed word count of each leaf, including out-of-vocabulary mass."""
    dedicated_words = vocabulary.own
    n_leaves = word_tree.count_leaves(len(vocabulary.own))

    def count_by_leaf(batches: Slices) -> np.ndarray:
        sums = np.zeros((2, n_leaves))
        for batch in batches:
            leaves = _map_words_to_leaves(dedicated_words, batch)
            sums += np.bincount(leaves, batch["n"], n_leaves), np.bincount(
                leaves, None, n_leaves
            )
        return sums

    token_counts, word_counts = sum_vectors(
        vocabulary.counts, count_by_leaf, 2 * n_leaves
    ).reshape(2, -1)
    is_shared = (
        np.arange(n_leaves) % word_tree.BRANCHING_FACTOR >= word_tree.DEDICATED_LEAVES
    )
    word_counts[BOUNDARY_TOKEN] = 1
    return token_counts + SMOOTHING * word_counts + vocabulary.unknown_mass * is_shared


def _encode_documents(
    texts: DataFrame, vocabulary: _Vocabulary, common_words: int
) -> DataFrame:
    """Encode each document as its ``leaves``, total common-token gain and ``rare`` token hashes.

    A token's *gain* is the log10 ratio of its smoothed count to that of an unknown token.
    """
    common = pa.concat_tables(
        [vocabulary.own, select_most_frequent(vocabulary.counts, common_words)]
    )
    common = common.append_column(
        "leaf", [_map_words_to_leaves(vocabulary.own, common)]
    )
    dedicated_shapes = vocabulary.own["shape"].to_numpy()
    leaf_dtype = np.min_scalar_type(word_tree.count_leaves(len(dedicated_shapes)))

    def encode(batches: Slices) -> Iterator[Columns]:
        token_index = pd.Index(broadcast_vocab.value["token"])
        # Append a default value for lookup misses, which have index -1.
        gains = np.append(np.log10(1 + broadcast_vocab.value["n"] / SMOOTHING), 0)
        common_leaves = np.append(broadcast_vocab.value["leaf"], 0).astype(leaf_dtype)
        for batch in batches:
            hashes, shapes, bounds = _tokenize(batch["text"])
            indices = token_index.get_indexer(hashes)
            leaves = common_leaves[indices]
            is_rare = indices < 0
            leaves[is_rare] = word_tree.assign_shared_leaves(
                dedicated_shapes, hashes[is_rare], shapes[is_rare]
            )
            yield {name: batch[name] for name in ("doc_id", "row_key", "held_out")} | {
                "n_tokens": np.diff(bounds),
                "common_known": row_sums(gains[indices] > 0, bounds),
                "common_gain": row_sums(gains[indices], bounds),
                "leaves": to_binary_array(leaves, bounds),
                "rare": to_list_array(
                    hashes[is_rare], lengths_to_bounds(row_sums(is_rare, bounds))
                ),
            }

    schema = """doc_id long, row_key long, held_out boolean, n_tokens long, common_known long,
        common_gain double, leaves binary, rare array<long>"""
    with shipped(texts, common.to_pandas().drop_duplicates("token")) as broadcast_vocab:
        encoded = map_partitions(texts, encode, schema)
        return checkpoint_and_free_shuffles(
            encoded.withColumn("row", monotonically_increasing_id())
        )


def _unpack_leaves(batch: pa.RecordBatch, n_leaves: int) -> np.ndarray:
    return flatten_bytes(batch["leaves"])[0].view(np.min_scalar_type(n_leaves))


def _score_rare_tokens(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``row, rare_known, rare_gain`` by joining non-broadcast tokens to their counts."""
    matched = encoded.select("row", explode("rare").alias("token")).join(
        counts, "token"
    )
    gain = F.sum(log10(1 + col("n") / SMOOTHING))
    return matched.groupBy("row").agg(
        count("*").alias("rare_known"), gain.alias("rare_gain")
    )


def _train(
    training: DataFrame,
    masses: np.ndarray,
    n_tokens: int,
    shard_tokens: int,
    epochs: int,
    seed: int,
) -> np.ndarray:
    """Train one model replica per shard and average the weight deltas after each epoch.

    Deltas are sent as float16. Their sums are exact in float64, so summation order does not matter.
    """
    n_shards = max(math.ceil(n_tokens / shard_tokens), 1)
    shard_id = pmod("row_key", lit(n_shards)).cast("int")
    shards = training.select("row_key", "leaves").repartitionById(n_shards, shard_id)
    shards = shards.sortWithinPartitions("row_key")

    def compute_shard_delta(batches: Slices) -> np.ndarray:
        model = LogBilinear(broadcast_weights.value, word_tree.WordTree(masses))
        n_seen = 0
        rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
        trainer = Trainer(model, LEARNING_RATE / (1 + epoch), rng)
        for leaves in _rechunk(_unpack_leaves(batch, len(masses)) for batch in batches):
            contexts = model.contexts(leaves)
            n_seen = n_seen + len(leaves)
            n_steps = min(max(len(leaves) // _TOKENS_PER_STEP, _MIN_STEPS), len(leaves))
            for step in range(n_steps):
                trainer.step(contexts[:, step::n_steps], leaves[step::n_steps])
        return (model.vector - broadcast_weights.value) * (
            n_seen * n_shards / max(n_tokens, 1)
        )

    weights = LogBilinear.untrained(word_tree.WordTree(masses), seed).vector
    for epoch in range(epochs):
        with shipped(training, weights) as broadcast_weights:
            delta_sum = sum_vectors(
                shards, compute_shard_delta, len(weights), np.float16
            )
        weights = (weights + delta_sum / n_shards).astype(np.float32)
    return weights


def _rechunk(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup the values into chunks of exactly ``_TOKENS_PER_CHUNK``, followed by any remainder."""
    pending = []
    for array in arrays:
        pending.append(array)
        while sum(map(len, pending)) > _TOKENS_PER_CHUNK:
            chunk, *pending = np.split(np.concatenate(pending), [_TOKENS_PER_CHUNK])
            yield chunk
    if pending:
        yield np.concatenate(pending)


def _score_leaves(
    encoded: DataFrame, weights: np.ndarray, masses: np.ndarray
) -> DataFrame:
    """Add ``leaf_score``, the sum of log10(leaf probability / leaf mass) over a document's tokens."""
    passthrough_schema = encoded.drop("leaves").schema

    def score(batches: Slices) -> Iterator[Columns]:
        model = LogBilinear(broadcast_weights.value, word_tree.WordTree(masses))
        for batch in batches:
            leaves = _unpack_leaves(batch, len(masses))
            log_ratios = model.log_probabilities(
                model.contexts(leaves), leaves
            ) - np.log(masses[leaves])
            doc_scores = row_sums(
                log_ratios, lengths_to_bounds(batch["n_tokens"].to_numpy())
            ) / np.log(10)
            yield {name: batch[name] for name in passthrough_schema.names} | {
                "leaf_score": doc_scores
            }

    with shipped(encoded, weights) as broadcast_weights:
        return checkpoint_and_free_shuffles(
            map_partitions(
                encoded, score, f"{passthrough_schema.toDDL()}, leaf_score double"
            )
        )
