"""Exact substring deduplication using a partitioned suffix array.

A *window* is a fixed-length byte string within one document. It is a repeat if the same string
starts earlier, either in a document with a smaller id or at a lower offset in the same document.
Windows are compared against the original input, so the first occurrence is always retained.

Suffixes are partitioned so that identical windows are always co-located:

1. Each window selects a shorter substring as its *anchor* (a minimizer), based only on its content.
   Adjacent windows usually select the same anchor (Roberts et al., 2004).
2. Anchors are counted. A window whose anchor occurs once is the only one in its suffix bucket and
   can be skipped. This applies to most text.
3. The remaining windows are shuffled as text segments, using a key (``route``) derived from their
   anchor. Their suffixes are then sorted by bucket-pointer refinement to find the repeated windows.
4. A *hot* anchor (``crowded``) is too frequent for one group. Its segments are salted across many
   groups, each of which emits every distinct window once for a second sort keyed by window hash.
5. The positions of all repeats are joined back to the documents.

Hashes are used only for partitioning. Window equality is always checked on the bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64
from pyspark.sql.types import StructType

from tallymark.functions.numbers import ceil_div
from tallymark.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    view_byte_8grams,
    flatten_bytes,
    find_key_indices,
    mix64,
    concat_ranges,
    positions_to_rows,
    row_sums,
    find_run_bounds,
    to_span_array,
    find_true_runs,
)
from tallymark.llm.documents import BLOCK_BYTES, partition_into_blocks
from tallymark.llm.suffix_array import GRAM_BYTES, gram_offsets, find_repeated_windows
from tallymark.llm.tasks import (
    Columns,
    to_columns,
    map_group_pairs,
    map_groups,
    map_small_groups,
)
from tallymark.operators.joins import join_lookup

WIDEST_WINDOW = 2**15
# Anchors with at most this many occurrences are keyed by the neighbourhood of one occurrence, so
# that a duplicated passage is shuffled as a single segment.
FEW_OCCURRENCES = 64
# Anchors with more occurrences than this are hot keys and get salted, which bounds the group size.
MANY_OCCURRENCES = 1000
# Above this many blocks, one anchor has too many partial counts for a single task to read.
FEW_BLOCKS = 2**14

# Text is split into neighbourhoods of at most this size, which bounds both the segment length and
# the data routed to one neighbourhood.
_NEIGHBOURHOOD_BYTES = 2**14
# Segment schema. An empty text marks a segment whose windows are all confirmed repeats.
_STRETCHES = """route long, crowded boolean, doc_id long, row_key long, block int, start long,
    n_windows long, text binary"""
_RESULT = "doc_id long, n_bytes long, spans array<struct<start long, length long>>, kept binary"


def find_repeats(
    docs: DataFrame, width: int = 100, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` for every row, treating text as UTF-8 bytes.

    ``spans`` lists the maximal byte ranges covered by repeated windows of ``width`` bytes, and
    ``kept`` concatenates the remaining bytes. Null texts and texts shorter than a window have
    nothing removed. Null ids sort last, and rows with the same id are ordered by text hash.
    Documents are never split, so a task needs tens of bytes of memory per byte of the longest one.
    """
    return _cut_repeats(docs, [], width, block_bytes, whole_characters=False).drop(
        "carried"
    )


def remove_repeats(
    docs: DataFrame, width: int = 100, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_repeats` removed.

    A character is removed if any of its bytes is, so the text remains valid UTF-8. ``n_chars`` is
    updated if present. Documents whose entire text is removed are dropped, and documents without
    repeats are unchanged.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    deduped = _cut_repeats(
        docs, passthrough_cols, width, block_bytes, whole_characters=True
    )
    is_unchanged = F.size("spans") == 0
    text = col("kept").cast("string")
    columns = {name: col("carried")[f"c{i}"] for i, name in enumerate(passthrough_cols)}
    columns["text"] = when(col("carried.has_text"), text)
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(length)
    retained = deduped.filter(is_unchanged | (F.length("kept") > 0))
    return retained.select(*[columns[name].alias(name) for name in docs.columns])


def _cut_repeats(
    docs: DataFrame,
    passthrough_cols: list[str],
    width: int,
    block_bytes: int,
    *,
    whole_characters: bool,
) -> DataFrame:
    """Build the full deduplication plan. Its three passes over the blocks reuse one shuffle."""
    if not GRAM_BYTES <= width <= WIDEST_WINDOW:
        raise ValueError(
            f"a window has {GRAM_BYTES} to {WIDEST_WINDOW} bytes, not {width!r}"
        )
    quoted = [col("`{}`".format(name.replace("`", "``"))) for name in passthrough_cols]
    fields = [column.alias(f"c{i}") for i, column in enumerate(quoted)]
    payload = struct(col("text").isNotNull().alias("has_text"), *fields).alias(
        "carried"
    )
    blocks, n_blocks = partition_into_blocks(docs, payload, block_bytes=block_bytes)

    anchor_schema = "anchor long, block int, neighbourhood int, n long"
    anchors = map_groups(blocks, "block", partial(_count_anchors, width), anchor_schema)
    routes = _assign_anchor_routes(anchors, n_blocks)
    build_segments = partial(_build_segments, width)
    segments = map_group_pairs(blocks, routes, "block", build_segments, _STRETCHES)
    # The first pass emits confirmed repeats, plus single windows of hot anchors for the second.
    for _ in range(2):
        segments = map_small_groups(
            segments, "route", partial(_classify_segments, width), _STRETCHES
        )
    repeats = segments.select("block", "start", "n_windows")
    result_schema = StructType([*StructType.fromDDL(_RESULT), blocks.schema["carried"]])
    remove_spans = partial(_remove_repeated_spans, width, whole_characters)
    return map_group_pairs(blocks, repeats, "block", remove_spans, result_schema)


def _sort_in_corpus_order(rows: pa.Table, *tiebreakers: str) -> pa.Table:
    """Sort rows in corpus order, which defines the byte offsets within a block."""
    return rows.sort_by(
        [(name, "ascending") for name in ("doc_id", "row_key", *tiebreakers)]
    )


def _find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window offset, window count and hash of each anchor occurrence."""
    anchor_bytes = max(GRAM_BYTES, width * 2 // 5)
    n_candidates = width - anchor_bytes + 1
    grams = view_byte_8grams(data)
    offsets = np.arange(2 * WIDEST_WINDOW, dtype=np.uint32)
    anchor_starts = np.empty(len(data), np.int32)
    for start in range(0, len(data) - width + 1, WIDEST_WINDOW):
        # A rank packs the content hash into the high 16 bits and the offset into the low 16 bits.
        hashes = mix64(
            grams[start : start + WIDEST_WINDOW + n_candidates - 1].astype(np.uint64)
        )
        ranks = hashes.astype(np.uint32) << 16 | offsets[: len(hashes)]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        anchor_starts[start : start + len(ranks)] = (ranks & 0xFFFF) + start
    tail_lengths = np.minimum(np.diff(bounds), width - 1)
    anchor_starts[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = -1
    run_bounds = find_run_bounds(anchor_starts)
    is_valid = anchor_starts[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_valid]
    return (
        starts,
        np.diff(run_bounds)[is_valid],
        _hash_windows(grams, anchor_starts[starts], anchor_bytes),
    )


def _hash_windows(grams: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in gram_offsets(width):
        hashes = mix64(hashes + grams[starts + offset])
    return hashes.view(np.int64)


def _count_anchors(width: int, block: pa.Table) -> Columns:
    data, bounds = flatten_bytes(_sort_in_corpus_order(block)["text"])
    starts, _, hashes = _find_anchor_runs(data, bounds, width)
    anchors, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    neighbourhoods = positions_to_rows(starts, bounds) + starts // _NEIGHBOURHOOD_BYTES
    return {
        "anchor": anchors,
        "block": pa.repeat(block["block"][0], len(anchors)),
        "neighbourhood": neighbourhoods[first_indices],
        "n": counts,
    }


def _assign_anchor_routes(anchors: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``block, anchor, route, places`` for anchors that occur more than once.

    ``route`` is the shuffle key and ``places`` is the number of salts. The input has at most one
    row per anchor and block. With few blocks, a window function computes the totals in one shuffle.
    With many, the totals are aggregated and joined back so that a hot anchor can be split.
    """
    aggs = {"n": F.sum("n"), "home": F.min(xxhash64("block", "neighbourhood"))}
    if n_blocks <= FEW_BLOCKS:
        anchor_window = Window.partitionBy("anchor")
        with_totals = anchors.withColumns(
            {name: aggs[name].over(anchor_window) for name in aggs}
        )
    else:
        totals = anchors.groupBy("anchor").agg(*aggs.values()).toDF("anchor", *aggs)
        with_totals = join_lookup(
            anchors.drop("n"), totals.filter("n > 1"), ["anchor"], "inner"
        )
    n = col("n")
    route = (
        when(n <= FEW_OCCURRENCES, col("home")).otherwise(col("anchor")).alias("route")
    )
    n_salts = ceil_div(n, MANY_OCCURRENCES).alias("places")
    return with_totals.filter(n > 1).select("block", "anchor", route, n_salts)


def _build_segments(width: int, block: pa.Table, shared: pa.Table) -> Columns:
    """Build one segment for each run of consecutive windows in a block with the same route."""
    block = _sort_in_corpus_order(block)
    data, bounds = flatten_bytes(block["text"])
    starts, counts, anchors = _find_anchor_runs(data, bounds, width)
    indices = find_key_indices(shared["anchor"].to_numpy(), anchors)
    starts = starts[indices >= 0]
    cum_counts = lengths_to_bounds(counts[indices >= 0])
    indices = indices[indices >= 0]
    routes = shared["route"].to_numpy()[indices]
    run_bounds = find_run_bounds(
        starts - cum_counts[:-1], routes, starts // _NEIGHBOURHOOD_BYTES
    )
    starts = starts[run_bounds[:-1]]
    counts = np.diff(cum_counts[run_bounds])
    routes = routes[run_bounds[:-1]]
    doc_keys = block.select(["doc_id", "row_key", "block"]).take(
        positions_to_rows(starts, bounds)
    )

    # Salt hot anchors so that identical segments are spread over the same small set of keys.
    n_salts = shared["places"].to_numpy()[indices[run_bounds[:-1]]]
    is_hot = n_salts > 1
    salts = (doc_keys["row_key"].to_numpy() ^ starts) % n_salts
    routes[is_hot] = (
        _hash_windows(view_byte_8grams(data), starts[is_hot], width) ^ salts[is_hot]
    )
    return to_columns(doc_keys) | {
        "route": routes,
        "crowded": is_hot,
        "start": starts,
        "n_windows": counts,
        "text": _extract_byte_ranges(data, starts, counts + width - 1),
    }


def _classify_segments(width: int, stretches: pa.Table) -> Columns:
    """Return the repeats among co-located segments, plus hot-anchor windows still unresolved."""
    stretches = _sort_in_corpus_order(stretches, "block", "start")
    is_confirmed = pc.equal(pc.binary_length(stretches["text"]), 0)
    repeats = stretches.filter(is_confirmed)
    stretches = stretches.filter(pc.invert(is_confirmed))
    data, bounds = flatten_bytes(stretches["text"])
    is_window = _span_coverage_mask(
        len(data), bounds[:-1], stretches["n_windows"].to_numpy()
    )
    is_repeated = find_repeated_windows(data, is_window, width)
    is_hot = np.repeat(stretches["crowded"].to_numpy(), np.diff(bounds))
    unresolved = np.flatnonzero(is_window & is_hot & ~is_repeated)
    run_starts, run_lengths = find_true_runs(is_repeated, bounds)

    positions = np.concatenate([unresolved, run_starts])
    is_unresolved = np.arange(len(positions)) < len(unresolved)
    rows = positions_to_rows(positions, bounds)
    doc_keys = stretches.select(["doc_id", "row_key", "block"]).take(rows)
    starts = stretches["start"].to_numpy()[rows] + positions - bounds[rows]
    # Confirmed repeats do not need to be co-located, so spread them across partitions.
    routes = doc_keys["row_key"].to_numpy() ^ starts
    routes[is_unresolved] = _hash_windows(view_byte_8grams(data), unresolved, width)
    new_segments = to_columns(doc_keys) | {
        "route": routes,
        "crowded": np.zeros(len(positions), bool),
        "start": starts,
        "n_windows": np.concatenate([np.ones_like(unresolved), run_lengths]),
        "text": _extract_byte_ranges(data, positions, width * is_unresolved),
    }
    return to_columns(
        pa.concat_tables([repeats, pa.table(new_segments, repeats.schema)])
    )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract byte ranges into a binary array without allocating a per-byte index."""
    raw = data.tobytes()
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array(
        (raw[start:end] for start, end in spans), pa.binary(), size=len(starts)
    )


def _span_coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, starts + lengths, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_repeated_spans(
    width: int, whole_characters: bool, block: pa.Table, repeats: pa.Table
) -> Columns:
    block = _sort_in_corpus_order(block)
    data, bounds = flatten_bytes(block["text"])
    starts = repeats["start"].to_numpy()
    ends = starts + repeats["n_windows"].to_numpy() + width - 1
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    is_removed = _span_coverage_mask(len(data), starts, ends - starts)
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(bounds),
        "spans": to_span_array(*find_true_runs(is_removed, bounds), bounds),
        "kept": to_binary_array(
            data[~is_removed], lengths_to_bounds(row_sums(~is_removed, bounds))
        ),
        "carried": block["carried"],
    }
