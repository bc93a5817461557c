"""Mix data sources to target weights under a token budget.

The corpus is a hierarchy of domain, language and source. The budget is allocated top-down by
weight. A node with fewer tokens than its share contributes all of them, and the shortfall is
redistributed to its siblings; only what they cannot cover goes to the siblings of its ancestors.
Each leaf then samples its documents epoch by epoch, with a separate seeded shuffle per epoch, until
it reaches its budget.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    create_map,
    desc,
    explode,
    floor,
    lag,
    least,
    left,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallymark.functions.numbers import ceil_div
from tallymark.llm.documents import (
    get_hashable_extra_columns,
    select_id_and_text,
    row_key,
    attach_document_rows,
)
from tallymark.llm.tasks import (
    Columns,
    to_columns,
    map_slices,
    checkpoint_and_free_shuffles,
)
from tallymark.llm.tokens import load_encoder, resolve_vocabulary_path
from tallymark.operators.joins import join_lookup
from tallymark.operators.ranking import running_total
from tallymark.runtime.scratch import materialize

LEVELS = ("domain", "lang", "source")

_LEAF_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class Recipe:
    """Configuration of a data mixture.

    ``domains`` maps each source to its domain; unmapped and null sources belong to the domain
    ``other``. ``weights`` maps each of ``LEVELS`` to the weights of its values, relative to their
    siblings. Unlisted values, including null, default to 1, and a weight of 0 excludes a branch.
    ``tokens`` is the token budget and defaults to the size of the corpus. No leaf is read more than
    ``max_epochs`` times, even if part of the budget goes unused.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self):
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(f"weights are given by {LEVELS}, not by {sorted(unknown)}")
        weights = chain.from_iterable(level.values() for level in self.weights.values())
        if not all(
            0 <= value < math.inf
            for value in (*weights, self.tokens or 0, self.max_epochs)
        ):
            raise ValueError(
                "weights, tokens and epochs must be finite and not negative"
            )


def plan_mixture(
    docs: DataFrame, recipe: Recipe, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Build the sampling plan, with one row for each time a document is sampled.

    Returns ``doc_id, row_key, domain, lang, source, epoch, start, n_tokens, n_taken, budget``.
    ``start`` is the offset in the leaf's token stream and ``budget`` is the leaf's budget.
    ``n_taken`` is less than ``n_tokens`` only for the document that exhausts the budget.

    Token counts include one end-of-document token, so a null or empty text counts as one token. A
    null language or source forms its own branch, and duplicate rows are each sampled. ``row_key``
    covers all columns, but only id and text determine the order. Task memory is tens of bytes per
    byte of the longest text.
    """
    token_counts = _count_tokens(docs, recipe, resolve_vocabulary_path(tokenizer_path))
    leaves = token_counts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    budgets = checkpoint_and_free_shuffles(
        allocate_budgets(checkpoint_and_free_shuffles(leaves), recipe)
    ).filter(col("budget") > 0)

    epochs = sequence(lit(0), (ceil_div(col("budget"), col("tokens")) - 1).cast("int"))
    samples = join_lookup(token_counts, budgets, LEVELS, "inner").withColumn(
        "epoch", explode(epochs)
    )
    samples = samples.withColumn("lot", xxhash64("ticket", "epoch", lit(recipe.seed)))
    with_offsets = running_total(
        samples, LEVELS, ["epoch", "lot", "row_key"], "n_tokens", "end"
    )
    start = col("end") - col("n_tokens")
    n_taken = least("n_tokens", col("budget") - start).alias("n_taken")
    return with_offsets.filter(start < col("budget")).select(
        "doc_id",
        "row_key",
        *LEVELS,
        "epoch",
        start.alias("start"),
        "n_tokens",
        n_taken,
        "budget",
    )


def mix_documents(
    docs: DataFrame, recipe: Recipe, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the full rows of ``docs``, once for each time :func:`plan_mixture` samples them.

    The sample that exhausts a leaf's budget is truncated to ``n_taken`` tokens, including the
    end-of-document token, and its ``n_chars`` column is updated if present. Each leaf therefore
    yields exactly its budget, minus the tokens of any character that truncation would split.
    """
    vocabulary_path = resolve_vocabulary_path(tokenizer_path)
    key = row_key(*get_hashable_extra_columns(docs))
    plan = plan_mixture(docs, recipe, tokenizer_path=vocabulary_path)
    cut_at = when(col("n_taken") < col("n_tokens"), col("n_taken")).alias("cut_at")
    samples = materialize(plan.select("doc_id", "row_key", cut_at))
    lengths = _add_truncated_lengths(
        select_id_and_text(docs, key), samples.dropna(subset="cut_at"), vocabulary_path
    )
    sampled_docs = attach_document_rows(
        docs, join_lookup(samples, lengths, samples.columns), key
    )

    row, length = col("row"), col("length")
    for name, truncated in (("text", left("row.text", length)), ("n_chars", length)):
        if name in docs.columns:
            truncated = truncated.cast(docs.schema[name].dataType)
            row = row.withField(name, coalesce(truncated, col("row")[name]))
    return sampled_docs.select(row.alias("row")).select("row.*")


def _add_truncated_lengths(
    texts: DataFrame, truncations: DataFrame, vocabulary_path: str
) -> DataFrame:
    """Add the ``length`` of the truncated text to each ``doc_id, row_key, cut_at``.

    Each leaf has at most one truncation.
    """

    def compute_lengths(batch: pa.RecordBatch) -> Columns:
        encoder = load_encoder(vocabulary_path)
        rows = batch.to_pylist()
        lengths = [
            encoder.prefix_length(row["text"], row["cut_at"] - 1) for row in rows
        ]
        return to_columns(batch.drop_columns("text")) | {"length": lengths}

    cut_points = materialize(
        truncations.groupBy("doc_id", "row_key").agg(collect_set("cut_at").alias("at"))
    )
    matched = join_lookup(texts, cut_points, ["doc_id", "row_key"], "inner")
    matched = matched.select(*texts.columns, explode("at").alias("cut_at")).distinct()
    schema = "doc_id long, row_key long, cut_at long, length int"
    return materialize(map_slices(matched, compute_lengths, schema))


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add an integer ``budget`` column to rows of ``domain, lang, source, tokens``."""
    weights = [
        _map_column_values(level, recipe.weights.get(level, {}), 1.0)
        for level in LEVELS
    ]
    supply = floor(col("tokens") * float(recipe.max_epochs))
    with_supply = leaves.withColumn(
        "supply", when(least(*weights) > 0, supply).otherwise(0)
    )
    total_budget = (
        leaves.agg(F.sum("tokens")).scalar()
        if recipe.tokens is None
        else lit(recipe.tokens)
    )

    parents = None
    for depth, weight in enumerate(weights):
        parent_keys = LEVELS[:depth]
        node_keys = LEVELS[: depth + 1]
        nodes = with_supply.groupBy(*node_keys).agg(F.sum("supply").alias("supply"))
        nodes = nodes.filter(col("supply") > 0).withColumn("weight", weight)
        nodes = (
            join_lookup(nodes, parents, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", total_budget)
        )
        parents = _allocate_among_siblings(nodes, parent_keys, LEVELS[depth]).select(
            *node_keys, "budget"
        )
    return join_lookup(leaves, parents, LEVELS).fillna(0, ["budget"])


def _allocate_among_siblings(
    nodes: DataFrame, parent_keys: tuple[str, ...], level: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each node's share of it, using weighted water-filling.

    Each node gets ``min(supply, rate * weight)``. Siblings are sorted by ``supply / weight``, the
    order in which they are exhausted. Each one yields a candidate rate, assuming that all earlier
    siblings contribute their full supply. The largest candidate is the rate that spends the budget.
    """
    sibling_window = Window.partitionBy(*parent_keys or [lit(True)])
    asc_window = sibling_window.orderBy(col("supply") / col("weight"), level)
    running_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = sibling_window.orderBy(
        desc(col("supply") / col("weight")), desc(level)
    )
    remaining = col("budget") - F.sum("supply").over(running_window) + col("supply")
    rates = nodes.withColumn("rate", remaining / F.sum("weight").over(desc_window))
    exact_share = least("supply", F.max("rate").over(sibling_window) * col("weight"))
    # Round the running total of the fractional parts so that the integer budgets preserve the sum.
    shares = rates.withColumn("exact", exact_share)
    shares = shares.withColumn(
        "carried", F.round(F.sum(col("exact") % 1).over(running_window))
    )
    adjustment = col("carried") - lag("carried", 1, 0).over(asc_window)
    return shares.withColumn("budget", floor("exact") + adjustment.cast("long"))


def _map_column_values(column: str, mapping: Mapping, default: float | str) -> Column:
    if not mapping:
        return lit(default)
    lookup = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(lookup[col(column)], lit(default))


def _count_tokens(docs: DataFrame, recipe: Recipe, vocabulary_path: str) -> DataFrame:
    leaf_cols = [col(name).cast("string") for name in _LEAF_COLUMNS]
    texts = select_id_and_text(
        docs,
        row_key(*get_hashable_extra_columns(docs)),
        row_key().alias("ticket"),
        *leaf_cols,
    )
    passthrough_schema = texts.drop("text").schema

    def count_batch(batch: pa.RecordBatch) -> Columns:
        _, bounds = load_encoder(vocabulary_path).encode(batch["text"], end_id=0)
        return {name: batch[name] for name in passthrough_schema.names} | {
            "n_tokens": np.diff(bounds)
        }

    token_counts = map_slices(
        texts, count_batch, f"{passthrough_schema.toDDL()}, n_tokens long"
    )
    return checkpoint_and_free_shuffles(
        token_counts.withColumn(
            "domain", _map_column_values("source", recipe.domains, "other")
        )
    )
