"""Consensus tokens and the most representative record for each group of matched records.

Transitive matches can group records that have no tokens in common. An all-pairs comparison would
detect this, but has the quadratic cost that grouping avoids. Instead, each member is compared with
the group's *core*: the tokens that appear in more than half of its records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, min_by, struct

from tallymark.functions.numbers import rounded_ratio
from tallymark.operators.joins import join_lookup
from tallymark.operators.similarity import normalize_records
from tallymark.runtime.scratch import materialize

_RECORD_KEY = ["side", "rid"]


def profile_groups(records: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``n_sets, n_core``, the centre and ``least_sim`` for groups of two or more records.

    ``groups`` has one row per ``side, rid``; its other columns, including ``group_size``, form the
    group key. The centre, ``centre_side, centre_rid, centre_sim``, is the record with the highest
    Jaccard similarity to the core, with ties broken by the smallest record key. A low ``least_sim``
    indicates a loosely connected group. Duplicate rows count once, and records without tokens count
    only towards the group size.
    """
    group_cols = [name for name in groups.columns if name not in _RECORD_KEY]
    members = (
        normalize_records(records)
        .join(groups.filter(col("group_size") > 1), _RECORD_KEY)
        .distinct()
    )
    token_sets = members.groupBy(*group_cols, "tokens").agg(
        F.min(struct(*_RECORD_KEY)).alias("first"), count("*").alias("copies")
    )
    exploded = (
        materialize(token_sets).withColumn("token", explode("tokens")).drop("tokens")
    )
    token_counts = exploded.groupBy(*group_cols, "token").agg(
        F.sum("copies").alias("votes")
    )
    core_tokens = materialize(token_counts.filter(2 * col("votes") > col("group_size")))

    by_set = join_lookup(exploded, core_tokens, [*group_cols, "token"]).groupBy(
        *group_cols, "first"
    )
    overlaps = by_set.agg(count("*").alias("n"), count("votes").alias("n_common"))
    core_sizes = core_tokens.groupBy(group_cols).agg(count("*").alias("n_core"))
    jaccard = rounded_ratio(col("n_common"), col("n") + col("n_core") - col("n_common"))
    scored = (
        join_lookup(overlaps, core_sizes, group_cols)
        .fillna(0, "n_core")
        .withColumn("sim", jaccard)
    )
    centre = min_by("first", struct(-col("sim"), "first"))
    return scored.groupBy(group_cols).agg(
        count("*").alias("n_sets"),
        F.max("n_core").alias("n_core"),
        *[centre[name].alias(f"centre_{name}") for name in _RECORD_KEY],
        F.max("sim").alias("centre_sim"),
        F.min("sim").alias("least_sim"),
    )
