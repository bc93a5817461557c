"""Pack documents into training sequences using sum-of-squares bin packing.

With ``N(g)`` open sequences that have room for exactly ``g`` more tokens, each piece is placed to
minimize the sum of all ``N(g)²`` (Csirik et al., "On the sum-of-squares algorithm for bin
packing", 2006). This keeps gaps of every size available, so most sequences end up exactly full.

The published algorithm assumes an unbounded stream and opens sequences in advance. A corpus is
finite, so this version places the longest pieces first and opens a sequence only when a piece fits
in no open one.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallymark.llm.arrays import lengths_to_bounds, to_list_array, bounds_to_row_indices
from tallymark.llm.documents import select_id_and_text
from tallymark.llm.tasks import Columns, map_groups, map_slices
from tallymark.llm.tokens import load_encoder, resolve_vocabulary_path
from tallymark.operators.joins import repartition_by_keys
from tallymark.runtime.scratch import materialize_with_metric
from tallymark.validation import require_positive_int

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    *,
    tokenizer_path: str | None = None,
    lot_pieces: int = 100_000,
) -> DataFrame:
    """Assign each piece from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` within it.

    Pieces are hash-partitioned into buckets of about ``lot_pieces`` pieces, which are packed in
    parallel. Every bucket has the same length distribution as the corpus, so partitioning wastes
    almost no space. Only lengths are shuffled unless the caller selects ``ids``.

    A null or empty text yields one piece containing ``end_id``. Duplicate rows are each packed.
    """
    require_positive_int("lot_pieces", lot_pieces)
    pieces = chunk_documents(docs, capacity, end_id, tokenizer_path=tokenizer_path)
    numbered = pieces.withColumn("serial", monotonically_increasing_id())
    materialized, n_pieces = materialize_with_metric(numbered, F.count("*"))
    n_buckets = max(math.ceil(n_pieces / lot_pieces), 1)

    def pack_bucket(bucket: pa.Table) -> Columns:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "piece", "ids_crc32", "serial")
        ]
        bucket = bucket.sort_by([("length", "descending"), *tiebreakers])
        sequences, offsets = pack_sum_of_squares(bucket["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_buckets + bucket["lot"].to_numpy()
        return {
            "serial": bucket["serial"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }

    bucketed = materialized.drop("ids", "start").withColumn(
        "lot", pmod(xxhash64("serial"), n_buckets)
    )
    schema = "serial long, sequence_id long, offset long"
    assignments = map_groups(
        repartition_by_keys(bucketed, "lot"), "lot", pack_bucket, schema
    )
    return materialized.join(assignments, "serial").drop("serial")


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``doc_id, piece, start, length, ids_crc32, ids``. Only documents with more than
    ``capacity`` ids are split; the first piece may be shorter and the rest are full. ``ids_crc32``
    is a checksum of the ids as little-endian 32-bit integers.
    """
    require_positive_int("capacity", capacity)
    vocabulary_path = resolve_vocabulary_path(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = load_encoder(vocabulary_path).encode(batch["text"], end_id)
        ids, doc_lengths = ids.astype("<i4"), np.diff(bounds)
        first_pieces = lengths_to_bounds((doc_lengths - 1) // capacity + 1)
        row_indices = bounds_to_row_indices(first_pieces)
        lengths = np.full(len(row_indices), capacity)
        lengths[first_pieces[:-1]] = (doc_lengths - 1) % capacity + 1
        piece_bounds = lengths_to_bounds(lengths)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": np.arange(len(row_indices)) - first_pieces[row_indices],
            "start": piece_bounds[:-1] - bounds[row_indices],
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in zip(piece_bounds, piece_bounds[1:])
            ],
            "ids": to_list_array(ids, piece_bounds),
        }

    return map_slices(select_id_and_text(docs), chunk_batch, _PIECES_SCHEMA)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows of ``sequence_id, ids, doc_ids, offsets`` from :func:`pack_documents`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return their sequences and offsets. Ties go to the tightest fit."""
    open_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a sequence is removed from or added to a gap's count. Full
    # sequences are not counted, and opening a new sequence costs more than using any open one.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 2 * len(lengths) + 2, 0

    def update_costs(gap: int) -> None:
        count = len(open_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    sequences, offsets = np.empty((2, len(lengths)), int)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = open_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            open_by_gap[new_gap].append(sequence)
            update_costs(new_gap)
        sequences[i], offsets[i] = sequence, capacity - gap
    return sequences, offsets
