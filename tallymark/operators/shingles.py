"""Text similarity based on shingles (overlapping substrings of ``k`` characters).

Inputs have columns ``id, text`` with unique ids. For two texts, ``same`` counts the pairs of
positions, one from each text, with equal shingles, and ``nosame`` counts all other pairs.
To avoid comparing positions pairwise, ``same`` is computed as the dot product of shingle counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    sqrt,
)

from tallymark.functions.text import shingle_count, shingles
from tallymark.operators.grouped import sum_by_key
from tallymark.operators.joins import (
    join_lookup,
    repartition_by_keys,
    add_column_suffix,
    tiled_join,
)
from tallymark.runtime.scratch import materialize

# Broadcast the right side if its total shingle count is at most this threshold.
BROADCAST_SHINGLES = 200_000


def char_shingles(texts: DataFrame, k: int = 2) -> DataFrame:
    """Return ``id, total, shingle, n``: each shingle's count out of the text's ``total``."""
    return sum_by_key([_explode_shingles(texts, k)], ["id", "total", "shingle"])


def shingle_overlap(
    left: DataFrame, right: DataFrame, *, small_right: bool = False
) -> DataFrame:
    """Compute ``same`` from the shingle counts of each left-right pair that shares a shingle.

    Text-level columns, such as ``id``, are kept with the suffix 1 or 2.
    """
    left = add_column_suffix(left, 1, ["shingle"])
    right = add_column_suffix(right, 2, ["shingle"])
    if small_right:
        joined = left.join(broadcast(right), "shingle")
    else:
        joined = tiled_join(materialize(left), materialize(right), ["shingle"])
    group_cols = [
        name for name in joined.columns if name not in ("shingle", "n1", "n2")
    ]
    return joined.groupBy(*group_cols).agg(F.sum(col("n1") * col("n2")).alias("same"))


def shingle_match(left: DataFrame, right: DataFrame, k: int = 2) -> DataFrame:
    """Return ``id1, id2, same, nosame`` for each left-right pair of texts that shares a shingle."""
    overlaps = shingle_overlap(
        _explode_shingles(left, k),
        char_shingles(right, k),
        small_right=_is_broadcastable(right, k),
    )
    mismatch_count = col("total1") * col("total2") - col("same")
    return overlaps.select("id1", "id2", "same", mismatch_count.alias("nosame"))


def shingle_cosine(left: DataFrame, right: DataFrame, k: int = 2) -> DataFrame:
    """Return ``id1, id2, score`` for each left-right pair of texts that shares a shingle.

    ``score`` is the cosine similarity of the shingle counts, rounded to six decimals.
    """
    squared_norm = (
        F.sum(col("n") * col("n")).over(Window.partitionBy("id")).cast("double")
    )
    counts = [
        char_shingles(texts, k).withColumn("self", squared_norm)
        for texts in (left, right)
    ]
    overlaps = shingle_overlap(*counts, small_right=_is_broadcastable(right, k))
    cosine = col("same") / sqrt(col("self1") * col("self2"))
    return overlaps.select("id1", "id2", F.round(cosine, 6).alias("score"))


def shingle_match_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame, k: int = 2
) -> DataFrame:
    """Add ``same`` and ``nosame`` to each ``id1, id2`` pair; both are 0 if a text is missing."""
    id_cols = ["id1", "id2"]
    text_pairs = repartition_by_keys(pairs.select(id_cols), *id_cols).distinct()
    for suffix, texts in ((1, left), (2, right)):
        eligible_texts = texts.select("id", "text").filter(length("text") >= k)
        text_pairs = text_pairs.join(
            add_column_suffix(eligible_texts, suffix), f"id{suffix}"
        )

    # Each pair stays in one partition from here on, so its shingles are counted without a shuffle.
    pair_shingles = concat(shingles(col("text1"), k), shingles(col("text2"), k))
    positions = (
        repartition_by_keys(text_pairs, *id_cols)
        .withColumn("total1", shingle_count(col("text1"), k))
        .select(*id_cols, "total1", posexplode(pair_shingles).alias("pos", "shingle"))
    )
    is_left = col("pos") < col("total1")
    counts = positions.groupBy(*id_cols, "shingle").agg(
        count_if(is_left).alias("n1"), count_if(~is_left).alias("n2")
    )
    match_count = F.sum(col("n1") * col("n2"))
    scores = counts.groupBy(*id_cols).agg(
        match_count.alias("same"),
        (F.sum("n1") * F.sum("n2") - match_count).alias("nosame"),
    )
    return join_lookup(pairs, scores, id_cols).fillna(0, ["same", "nosame"])


def _explode_shingles(texts: DataFrame, k: int) -> DataFrame:
    """Return one row per shingle position.

    Repartition before exploding, because the texts are much smaller than their shingles.
    """
    text = col("text")
    with_totals = repartition_by_keys(texts.select("id", "text"), "id").withColumn(
        "total", shingle_count(text, k)
    )
    shingle = explode(shingles(text, k)).alias("shingle")
    return with_totals.select("id", "total", shingle, lit(1).alias("n"))


def _is_broadcastable(texts: DataFrame, k: int) -> bool:
    total = texts.agg(F.sum(shingle_count(col("text"), k))).first()[0]
    return (total or 0) <= BROADCAST_SHINGLES
