"""Merkle trees for text diffing: equal roots mean equal texts, and differing subtrees locate edits.

The leaves are sentences. A paragraph is a line plus its trailing newlines. A section ends at a blank
line or at a content-defined boundary chosen by a paragraph's digest, so an edit only moves adjacent
boundaries. Each digest is a hash of its children's digests. A tree stores no text, is about a fifth
of the text's size, and can be persisted and compared later. The hashes are not cryptographic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, min_by

from tallymark.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    find_key_indices,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    positions_to_rows,
    row_sums,
    find_run_bounds,
    to_span_array,
    find_true_runs,
)
from tallymark.llm.documents import select_id_and_text
from tallymark.llm.tasks import slice_batches
from tallymark.llm.words import hash_strings, byte_membership_mask
from tallymark.runtime.workers import add_package_to_worker_path

LEVELS = ("sections", "paragraphs", "sentences")
SECTION_PARAGRAPHS = 4

_NODES_SCHEMA = "array<struct<digest long, size int>>"
_TREE_SCHEMA = ", ".join(
    ["root string", *[f"{name} {_NODES_SCHEMA}" for name in LEVELS]]
)
_SPANS_SCHEMA = "array<struct<start long, length long>>"
_COMPARISON_SCHEMA = f"likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}"
_TREES_PER_BATCH = 512


def build_merkle_tree(text: Column | str) -> Column:
    """Return a struct of the hex ``root`` and the node digests and byte sizes for each of ``LEVELS``.

    Null and empty texts have the same root and no nodes.
    """

    def build(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([_build_tree_batch(batch["text"]) for batch in batches])

    add_package_to_worker_path(SparkSession.active())
    return arrow_udf(build, _TREE_SCHEMA)(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees into a struct of ``likeness`` and the ``removed`` and ``added`` byte spans.

    Working top-down, subtrees with equal digests are matched one-to-one regardless of position, and
    only unmatched ones are expanded. ``likeness`` is the fraction of both texts' bytes that match:
    1 for equal texts, including empty ones, and 0 if they share no sentence. A null tree is treated
    as an empty text.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        batches = [
            slice(start, start + _TREES_PER_BATCH)
            for start in range(0, len(old_trees), _TREES_PER_BATCH)
        ]
        return pa.concat_arrays(
            [
                _compare_tree_batch(old_trees[batch], new_trees[batch])
                for batch in batches
            ]
        )

    add_package_to_worker_path(SparkSession.active())
    return arrow_udf(compare, _COMPARISON_SCHEMA)(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Build a Merkle tree for every row and return ``doc_id, tree``."""
    return select_id_and_text(docs).select(
        "doc_id", build_merkle_tree("text").alias("tree")
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two fingerprint tables and return ``doc_id, likeness, removed, added`` for each change.

    Documents with equal roots are omitted, and a document found in only one table is reported as
    entirely removed or added. Rows with a null id are ignored, and rows with the same id are
    deduplicated by keeping the smallest root.
    """

    def deduplicate_by_id(fingerprints: DataFrame, alias: str) -> DataFrame:
        with_id = fingerprints.filter(col("doc_id").isNotNull())
        return with_id.groupBy("doc_id").agg(min_by("tree", "tree.root").alias(alias))

    joined = deduplicate_by_id(old, "old").join(
        deduplicate_by_id(new, "new"), "doc_id", "full"
    )
    changed = joined.filter(~col("old.root").eqNullSafe(col("new.root")))
    return changed.select("doc_id", compare_trees("old", "new").alias("edit")).select(
        "doc_id", "edit.*"
    )


def _build_tree_batch(texts: pa.Array) -> pa.Array:
    data, text_bounds = flatten_bytes(texts)
    raw = data.tobytes()
    # The mask is padded, so index i + 2 indicates whether byte i is a newline.
    is_newline = np.concatenate([[False, False], data == ord("\n"), [False]])
    paragraph_bounds = np.union1d(
        np.flatnonzero(is_newline[1:-1] & ~is_newline[2:]), text_bounds
    )
    is_sentence_end = byte_membership_mask(raw, b".!?")[:-1] & (data[1:] == ord(" "))
    sentence_ends = np.flatnonzero(is_sentence_end) + 1
    sentence_bounds = np.union1d(sentence_ends, paragraph_bounds)

    def hash_children(
        child_digests: np.ndarray, child_bounds: np.ndarray, bounds: np.ndarray
    ):
        byte_offsets = np.searchsorted(child_bounds, bounds) * child_digests.itemsize
        return hash_strings(
            child_digests.tobytes(), byte_offsets[:-1], np.diff(byte_offsets)
        )

    sentence_digests = hash_strings(raw, sentence_bounds[:-1], np.diff(sentence_bounds))
    paragraph_digests = hash_children(
        sentence_digests, sentence_bounds, paragraph_bounds
    )
    paragraph_ends = paragraph_bounds[1:]
    has_blank_line = (
        is_newline[paragraph_ends]
        & is_newline[paragraph_ends + 1]
        & (np.diff(paragraph_bounds) > 1)
    )
    is_hash_boundary = paragraph_digests % SECTION_PARAGRAPHS == 0
    section_bounds = np.union1d(
        paragraph_ends[has_blank_line | is_hash_boundary], text_bounds
    )
    section_digests = hash_children(paragraph_digests, paragraph_bounds, section_bounds)
    offsets = np.searchsorted(section_bounds, text_bounds).tolist()
    roots = [
        xxhash.xxh3_128_hexdigest(section_digests[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]

    def to_node_lists(digests: np.ndarray, bounds: np.ndarray) -> pa.Array:
        fields = [digests.view(np.int64), np.diff(bounds).astype(np.int32)]
        flat_nodes = pa.StructArray.from_arrays(fields, ["digest", "size"])
        return to_list_array(flat_nodes, np.searchsorted(bounds, text_bounds))

    levels = [
        to_node_lists(section_digests, section_bounds),
        to_node_lists(paragraph_digests, paragraph_bounds),
        to_node_lists(sentence_digests, sentence_bounds),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(roots, pa.string()), *levels], ["root", *LEVELS]
    )


class _TreeLevel(NamedTuple):
    """The nodes at one level of a batch of trees, with byte offsets into the concatenated texts."""

    digests: np.ndarray
    byte_bounds: np.ndarray
    tree_bounds: np.ndarray


def _iter_levels(trees: pa.Array) -> Iterator[_TreeLevel]:
    for name in LEVELS:
        node_lists = pc.struct_field(trees, name)
        digests, sizes = (field.to_numpy() for field in node_lists.flatten().flatten())
        counts = node_lists.value_lengths().fill_null(0).to_numpy()
        yield _TreeLevel(
            digests.view(np.uint64), lengths_to_bounds(sizes), lengths_to_bounds(counts)
        )


def _compare_tree_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
    # For each side (old, new): the parent level's byte bounds and a mask of its changed nodes.
    parents = [(np.zeros(1, int), np.ones(1, bool))] * 2
    for level_pair in zip(_iter_levels(old_trees), _iter_levels(new_trees)):
        changed_masks = [
            is_changed[positions_to_rows(level.byte_bounds[:-1], bounds)]
            for level, (bounds, is_changed) in zip(level_pair, parents)
        ]
        keys = [
            _compute_occurrence_keys(level, mask)
            for level, mask in zip(level_pair, changed_masks)
        ]
        for mask, side_keys, other_keys in zip(changed_masks, keys, reversed(keys)):
            mask[np.flatnonzero(mask)] = find_key_indices(other_keys, side_keys) < 0
        parents = [
            (level.byte_bounds, mask) for level, mask in zip(level_pair, changed_masks)
        ]

    edits, changed_bytes, total_bytes = [], 0, 0
    for (_, byte_bounds, tree_bounds), is_changed in zip(level_pair, changed_masks):
        run_starts, run_lengths = find_true_runs(is_changed, tree_bounds)
        byte_starts = byte_bounds[run_starts]
        text_bounds = byte_bounds[tree_bounds]
        edits.append(
            to_span_array(
                byte_starts,
                byte_bounds[run_starts + run_lengths] - byte_starts,
                text_bounds,
            )
        )
        changed_bytes += row_sums(np.diff(byte_bounds) * is_changed, tree_bounds)
        total_bytes += np.diff(text_bounds)
    similarity = 1 - changed_bytes / np.maximum(total_bytes, 1)
    return pa.StructArray.from_arrays(
        [similarity, *edits], ["likeness", "removed", "added"]
    )


def _compute_occurrence_keys(level: _TreeLevel, mask: np.ndarray) -> np.ndarray:
    """Return a key for each selected node from its tree, digest and index among its duplicates."""
    keys = mix64(
        level.digests[mask]
        + bounds_to_row_indices(level.tree_bounds)[mask].astype(np.uint64)
    )
    order = np.argsort(keys, kind="stable")
    run_lengths = np.diff(find_run_bounds(keys[order]))
    keys[order] += concat_ranges(np.zeros_like(run_lengths), run_lengths).astype(
        np.uint64
    )
    return keys
