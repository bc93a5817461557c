"""Align two tokenizers over a corpus to transfer embeddings or logits between them.

A is a byte-level BPE vocabulary and B a SentencePiece model. Both encode each text with a leading
space and treat special-token strings as plain text. Two tokens whose bytes overlap are *linked*,
and the token boundaries shared by both tokenizers split a text into *groups*.

Most groups are one A token and its *exact match*, the B token with the same bytes. The A id alone
identifies such a link, so each task counts them in a dense, vocabulary-sized vector. The most
frequent tokens are all exact matches and never become shuffle keys; only the remaining *irregular*
links are shuffled as pairs.

Null and empty texts have no tokens. Neither do texts that fail to round-trip byte for byte, such as
those containing U+2581, which B treats as a space. Duplicate rows are counted separately. A task
needs about 100 bytes of memory per byte of the longest text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallymark.functions.numbers import floor_div
from tallymark.llm.aligner import load_aligner
from tallymark.llm.arrays import (
    flatten_bytes,
    to_list_array,
    row_sums,
    tally,
    count_keys_per_row,
)
from tallymark.llm.documents import select_id_and_text
from tallymark.llm.pieces import DEFAULT_MODEL
from tallymark.llm.tasks import (
    Columns,
    Slices,
    select_most_frequent,
    map_partitions,
    merge_counts,
    shipped,
    sum_vectors,
)
from tallymark.llm.tokens import resolve_vocabulary_path
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.validation import require_positive_int

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass(frozen=True)
class _LinkCounts:
    """Document frequency of each link.

    ``twins`` holds the exact matches, indexed by A id. ``irregular`` holds all other links as
    ``pair, a_id, n``.
    """

    twins: np.ndarray
    irregular: DataFrame


def parse_groups(written: Column) -> Column:
    """Parse groups serialized as ``a1,a2|b1;a3|b2,b3`` into an array of ``a_ids, b_ids``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (split(split(group, r"\|")[side], ",") for side in (0, 1))
        return struct(a_ids, b_ids).cast("struct<a_ids array<int>, b_ids array<int>>")

    return transform(array_remove(split(written, ";"), ""), parse_group)


def count_links(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Return ``a_id, b_id, n_docs``: the number of documents in which each id pair is linked.

    The B id with the highest count is the best substitute for an A id.
    """
    paths = resolve_vocabulary_path(a_path), resolve_vocabulary_path(
        b_path, DEFAULT_MODEL
    )
    aligner = load_aligner(*paths)
    counts = _compute_link_counts(select_id_and_text(docs), paths)
    seen_ids = np.flatnonzero(counts.twins)
    exact_links = pa.table(
        {
            "a_id": seen_ids,
            "b_id": aligner.twins[seen_ids],
            "n_docs": counts.twins[seen_ids],
        }
    )
    irregular_links = counts.irregular.select("a_id", col("pair") % aligner.n_b, "n")
    links = docs.sparkSession.createDataFrame(exact_links).union(irregular_links)
    return links.select(col("a_id").cast("int"), col("b_id").cast("int"), "n_docs")


def compute_transfer_weights(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Return ``a_id, b_id, n_docs, weight, rank``: a sparse matrix mapping B embeddings to A.

    Each A id's weights are its :func:`count_links` counts, normalized to sum to 1. Rank 1 is the
    largest weight, with ties broken by lowest B id. An A id absent from the corpus maps to its
    exact match, or has no row if there is none. Window partitions are bounded by B's vocabulary
    size.
    """
    paths = resolve_vocabulary_path(a_path), resolve_vocabulary_path(
        b_path, DEFAULT_MODEL
    )
    links = count_links(docs, *paths)
    exact_matches = load_aligner(*paths).twins
    matched_ids = np.flatnonzero(exact_matches >= 0).astype(np.int32)
    defaults = docs.sparkSession.createDataFrame(
        pa.table({"a_id": matched_ids, "b_id": exact_matches[matched_ids]})
    )
    a_id_window = Window.partitionBy("a_id")
    rows = links.union(defaults.withColumn("n_docs", lit(0)))
    rows = rows.withColumn("total", F.sum("n_docs").over(a_id_window)).where(
        "n_docs > 0 OR total = 0"
    )
    return rows.select(
        *links.columns,
        coalesce(try_divide("n_docs", "total"), lit(1.0)).alias("weight"),
        row_number().over(a_id_window.orderBy(desc("n_docs"), "b_id")).alias("rank"),
    )


def align_documents(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    *,
    groups_as: Callable[[Column], Column] = parse_groups,
    common_pairs: int = 2**20,
) -> DataFrame:
    """Return ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every row.

    ``count_sum`` is the sum of the :func:`count_links` counts over a document's links. ``n_best``
    is the number of links that have the highest count for their A id, including ties.

    The groups are several times larger than the text. ``groups_as`` receives them serialized as
    ``a1,a2|b1;a3|b2,b3`` and returns the column to keep. Counts for at most ``common_pairs``
    irregular links are broadcast and the rest are joined; this limit does not affect the result.
    """
    require_positive_int("common_pairs", common_pairs)
    paths = resolve_vocabulary_path(a_path), resolve_vocabulary_path(
        b_path, DEFAULT_MODEL
    )
    texts = select_id_and_text(docs)
    counts = _compute_link_counts(texts, paths)

    max_counts = counts.twins.copy()
    irregular_max = (
        counts.irregular.groupBy("a_id").agg(F.max("n").alias("n")).toArrow()
    )
    np.maximum.at(
        max_counts, irregular_max["a_id"].to_numpy(), irregular_max["n"].to_numpy()
    )
    common_links = select_most_frequent(counts.irregular.drop("a_id"), common_pairs)

    long_fields = ", ".join(
        f"{name} long" for name in ("doc_id", *_SIZE_COLUMNS, "n_best", "count_sum")
    )
    schema = f"{long_fields}, groups string, rare array<struct<pair long, times long>>"
    with shipped(texts, (counts.twins, max_counts, common_links)) as lookups:
        scored = map_partitions(
            texts,
            lambda batches: _score_batches(batches, paths, *lookups.value),
            schema,
        )
        derived_cols = {
            "groups": groups_as(col("groups")),
            "row": monotonically_increasing_id(),
        }
        scored, n_rare = materialize_with_metric(
            scored.withColumns(derived_cols), F.sum(size("rare"))
        )
    if n_rare:
        scored = _add_rare_links(scored, counts.irregular, max_counts)
    return scored.select("doc_id", *_SIZE_COLUMNS, "n_best", "count_sum", "groups")


def _compute_link_counts(texts: DataFrame, paths: tuple[str, str]) -> _LinkCounts:
    """Count links in one pass. Each task emits its irregular pairs, then one exact-match vector."""

    def count_partition(batches: Slices) -> Iterator[Columns]:
        aligner = load_aligner(*paths)
        vector = np.zeros(n_a, np.int64)

        def count_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                exact_links, pairs = aligner.links(aligner.align(batch["text"]))
                vector[:] += np.bincount(
                    count_keys_per_row(*exact_links, n_a)[0], minlength=n_a
                )
                yield tally(count_keys_per_row(*pairs, n_a * n_b)[0])

        for pairs in merge_counts(count_batches()):
            yield pairs | {"vector": pa.nulls(len(pairs["key"]), pa.binary())}
        yield {"key": [None], "n": [None], "vector": [vector.tobytes()]}

    def sum_partition(batches: Slices) -> np.ndarray:
        vectors = (
            flatten_bytes(batch["vector"])[0].view(np.int64) for batch in batches
        )
        return sum(
            (flat.reshape(-1, n_a).sum(axis=0) for flat in vectors), np.zeros(n_a)
        )

    n_a = load_aligner(*paths).n_a
    n_b = load_aligner(*paths).n_b
    partial_counts = map_partitions(
        texts.select("text"), count_partition, "key long, n long, vector binary"
    )
    partial_counts = materialize(partial_counts)
    exact_counts = sum_vectors(
        partial_counts.select("vector").dropna(), sum_partition, n_a
    ).astype(np.int64)
    pairs = partial_counts.select(col("key").alias("pair"), "n").dropna()
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("n"))
    return _LinkCounts(
        exact_counts,
        materialize(totals.withColumn("a_id", floor_div(totals.pair, n_b))),
    )


def _score_batches(
    batches: Slices,
    paths: tuple[str, str],
    exact_counts: np.ndarray,
    max_counts: np.ndarray,
    common_links: pa.Table,
) -> Iterator[Columns]:
    """Yield each text's groups, its sums over links with broadcast counts, and ``rare`` links."""
    aligner = load_aligner(*paths)
    pair_index = pd.Index(common_links["pair"].to_numpy())
    # Missing pairs get index -1, which selects the appended 0.
    pair_counts = np.append(common_links["n"].to_numpy(), 0)
    exact_is_best = exact_counts == max_counts
    for batch in batches:
        aligned = aligner.align(batch["text"])
        (exact_ids, exact_bounds), irregular = aligner.links(aligned)
        pairs, occurrences, bounds = count_keys_per_row(
            *irregular, aligner.n_a * aligner.n_b
        )
        counts = pair_counts[pair_index.get_indexer(pairs)]
        best_occurrences = occurrences * (counts == max_counts[pairs // aligner.n_b])
        rare = np.flatnonzero(counts == 0)
        rare_links = pa.StructArray.from_arrays(
            [pairs[rare], occurrences[rare]], ["pair", "times"]
        )
        exact_sums = row_sums(exact_counts[exact_ids], exact_bounds)
        yield {
            "doc_id": batch["doc_id"],
            "n_a": np.diff(aligned.a_bounds),
            "n_b": np.diff(aligned.b_bounds),
            "n_groups": aligned.n_groups(),
            "n_links": np.diff(aligned.link_bounds),
            "n_best": row_sums(exact_is_best[exact_ids], exact_bounds)
            + row_sums(best_occurrences, bounds),
            "count_sum": exact_sums + row_sums(occurrences * counts, bounds),
            "groups": aligner.written_groups(aligned),
            "rare": to_list_array(rare_links, np.searchsorted(rare, bounds)),
        }


def _add_rare_links(
    scored: DataFrame, counts: DataFrame, max_counts: np.ndarray
) -> DataFrame:
    """Update ``n_best`` and ``count_sum`` with the links whose counts were not broadcast."""
    max_count_table = pa.table(
        {"a_id": np.arange(len(max_counts)), "highest": max_counts}
    )
    links = scored.select("row", inline("rare")).join(counts, "pair")
    links = links.join(
        broadcast(scored.sparkSession.createDataFrame(max_count_table)), "a_id"
    )
    sums = links.groupBy("row").agg(
        F.sum(when(col("n") == col("highest"), col("times"))).alias("more_n_best"),
        F.sum(col("n") * col("times")).alias("more_count_sum"),
    )
    totals = {
        name: col(name) + zeroifnull(f"more_{name}") for name in ("n_best", "count_sum")
    }
    return scored.join(sums, "row", "left").withColumns(totals)
