"""Incremental similarity join between two stored collections of token sets.

Prefix filtering works with any global token order, and is fast when rare tokens come first. A
token's rank (the ``place`` column) is its frequency at the time it was last ranked. Once its
frequency exceeds that several times over, the token is re-ranked, and only the sets whose prefix
contains it are reindexed. A token that becomes common therefore leaves the index before it is used
as a join key, and is re-ranked only a few times. All rare tokens share rank 0, so sorting a set
only requires the ranks of the common tokens.

Sets are identified by the digest of their tokens, which the operators see as their ``rid``. A set
is indexed when its first record arrives and removed from the index along with its last record.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.functions.sets import (
    coalesce_to_empty_array,
    build_set_bitmap,
    set_digest,
)
from tallymark.operators import prefixes, similarity
from tallymark.operators.joins import (
    join_lookup,
    apply_bloom_filter,
    add_column_suffix,
    tiled_join,
)
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.sources.store import Commit, Store, Table

# A token is rare if it occurs in at most this many records of the batch that introduces it.
RARE = 16
# A token is re-ranked once its frequency exceeds OUTGROWN * (max(rank, RARE) + 1).
OUTGROWN = 4
# Matches of sets with more copies than this are expanded to record pairs with a tiled join.
FEW_COPIES = 32

# A batch with this many records per bucket leaves under 2% of the buckets untouched.
_RECORDS_PER_BUCKET = 4
# A batch with this many records per bucket is written without a shuffle, if there are few buckets.
_BULK_RECORDS_PER_BUCKET = 1000
_FEW_BUCKETS = 32
# Broadcast the ranks of up to this many common tokens; beyond that, use a shuffle join.
_MOST_BROADCAST_PLACES = 1_000_000
# A token with a higher frequency than this is a hot key, so its postings use a tiled join.
_CROWDED = 256
_TAG_BITS = 40
_KEY = ["side", "rid"]

RECORDS = Table(
    "records",
    "side int, rid bigint, tokens array<string>, digest binary",
    key=("side", "rid"),
    bucket_by="rid",
)
# Secondary index for looking up records by set digest.
MEMBERS = Table(
    "members",
    "side int, digest binary, rid bigint",
    key=("side", "digest", "rid"),
    bucket_by="digest",
)
SIMILAR_PAIRS = Table(
    "similar_pairs", "rid1 bigint, rid2 bigint, sim double", key=("rid1", "rid2")
)
# The flags and the token order are only valid within the commit that wrote the row.
SETS = Table(
    "sets",
    "side int, rid binary, tokens array<string>, copies bigint,"
    " born boolean, asks boolean, displaced boolean",
    key=("side", "rid"),
    bucket_by="rid",
)
TOKEN_ORDER = Table(
    "token_order",
    "token string, freq bigint, place bigint, moved boolean",
    key=("token",),
    bucket_by="token",
)
POSTINGS = Table(
    "postings",
    "token string, side int, rid binary, n int, pos int, bitmap struct<low: bigint, high: bigint>",
    key=("token", "side", "rid"),
    bucket_by="token",
)


def upsert_records(commit: Commit, records: DataFrame, threshold: float) -> None:
    """Upsert ``side, rid, tokens`` records and update the stored similar pairs accordingly.

    A changed record is paired with the unchanged records of the other side. Two changed records
    are paired from side 1 only, to avoid duplicate pairs.

    ``records`` is evaluated more than once and must be deterministic.
    """
    n_records = records.count()
    n_buckets = commit.store.n_buckets()
    reader = _SnapshotReader(
        commit.store, can_skip=n_records < _RECORDS_PER_BUCKET * n_buckets
    )
    gather = (
        n_buckets > _FEW_BUCKETS or n_records < _BULK_RECORDS_PER_BUCKET * n_buckets
    )

    with _concurrent_writes(commit, gather) as write_async:
        changed, replaced, n_replaced = _upsert_records(commit, reader, records, gather)
        write_async(MEMBERS, changed, delete=replaced)

        token_ranks, n_reranked, n_hot_tokens = _update_token_ranks(reader, changed)
        write_async(TOKEN_ORDER, token_ranks)

        sets_to_reindex = (
            _find_sets_to_reindex(reader, token_ranks) if n_reranked else None
        )
        affected_sets = _update_copy_counts(reader, changed, replaced, sets_to_reindex)
        sorted_sets = _sort_tokens_by_rarity(
            affected_sets, _get_common_token_ranks(reader, token_ranks, sets_to_reindex)
        )
        emptied_sets = (
            _find_emptied_sets(reader, changed, replaced) if n_replaced else None
        )
        sets = commit.write(SETS, sorted_sets, delete=emptied_sets, gather=gather)

        stale_sets = sets.filter("displaced").select(*_KEY, "tokens")
        stale_sets = stale_sets.union(emptied_sets) if n_replaced else stale_sets
        stale_postings = stale_sets.select(*_KEY, explode("tokens").alias("token"))
        write_async(
            POSTINGS,
            _build_prefix_postings(sets.filter("born OR displaced"), threshold),
            delete=stale_postings,
        )

        hot_tokens = (
            token_ranks.filter(col("freq") > _CROWDED).select("token")
            if n_hot_tokens
            else None
        )
        matches = _match_with_index(reader, sets, hot_tokens, threshold)
        stale_pairs = (
            commit.read(SIMILAR_PAIRS, where=_involves_records(replaced))
            if n_replaced
            else None
        )
        commit.write(
            SIMILAR_PAIRS,
            _expand_to_record_pairs(reader, matches, changed),
            delete=stale_pairs,
        )


def get_pair_changes(store: Store, since: int) -> DataFrame:
    """Return each pair's ``old_sim`` as of commit ``since`` and its current ``new_sim``.

    Either value is null if the pair was not a match at that point.
    """
    previous = store.read(SIMILAR_PAIRS, as_of=since).withColumnRenamed(
        "sim", "old_sim"
    )
    current = store.read(SIMILAR_PAIRS).withColumnRenamed("sim", "new_sim")
    return previous.join(current, ["rid1", "rid2"], "full")


@dataclass(frozen=True)
class _SnapshotReader:
    """Reads the rows for given keys as they were before the current batch.

    Bucket pruning costs an extra Spark job, which only pays off if some buckets can be skipped
    (``can_skip``). Otherwise the table is scanned with an approximate key filter, which lets a few
    false positives through.
    """

    store: Store
    can_skip: bool

    def __call__(self, table: Table, keys: DataFrame) -> DataFrame:
        if self.can_skip:
            return self.store.read(table, among=keys)
        return self.store.read_sieved(table, keys)

    def handle(self) -> Column:
        """Return a set's ID in candidate pairs: its digest for bucket pruning, else a short hash."""
        return col("rid") if self.can_skip else _short_hash("rid")

    def sets(self, handles: DataFrame) -> DataFrame:
        """Read the stored sets for ``side, rid``, where ``rid`` is a :meth:`handle`."""
        if self.can_skip:
            return self(SETS, handles)
        return self.store.read_sieved(
            SETS, handles.toDF("side", "tag"), tag=self.handle()
        )


def _upsert_records(
    commit: Commit, reader: _SnapshotReader, records: DataFrame, gather: bool
) -> tuple[DataFrame, DataFrame, int]:
    """Write new and modified records. Return them, the replaced rows and the replaced row count."""

    def deduplicate_with_digest(df: DataFrame) -> DataFrame:
        return similarity.deduplicate_records(df).withColumn(
            "digest", set_digest(col("tokens"))
        )

    existing, n_existing = materialize_with_metric(
        reader(RECORDS, records.select(_KEY)), count("*")
    )
    if not n_existing:
        return (
            commit.write(RECORDS, deduplicate_with_digest(records), gather=gather),
            existing,
            0,
        )

    # Only records that may already be stored are shuffled again for comparison.
    keys = existing.select(_KEY)
    modified = deduplicate_with_digest(apply_bloom_filter(records, keys)).join(
        existing, [*_KEY, "digest"], "left_anti"
    )
    new = deduplicate_with_digest(apply_bloom_filter(records, keys, rest=True))
    changed = commit.write(RECORDS, new.unionByName(modified), gather=gather)
    replaced = existing.join(apply_bloom_filter(changed, keys), _KEY, "left_semi")
    return changed, *materialize_with_metric(replaced, count("*"))


def _update_token_ranks(
    reader: _SnapshotReader, changed: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return updated token frequencies and ranks, and the numbers of re-ranked and hot tokens."""
    batch_counts = (
        _explode_set_tokens(changed).groupBy("token").agg(count("*").alias("added"))
    )
    batch_counts = (
        materialize(batch_counts)
        if reader.store.commits_of(TOKEN_ORDER)
        else batch_counts
    )
    token_counts = batch_counts.join(
        reader(TOKEN_ORDER, batch_counts.select("token")), "token", "left"
    )
    freq = col("added") + zeroifnull("freq")
    is_new = col("place").isNull()
    is_reranked = ~is_new & (freq > OUTGROWN * (greatest("place", lit(RARE)) + 1))
    rank = when(is_reranked | is_new & (freq > RARE), freq).otherwise(
        zeroifnull("place")
    )
    token_ranks = token_counts.withColumns(
        {"freq": freq, "place": rank, "moved": is_reranked}
    )
    metrics = struct(count_if("moved"), count_if(col("freq") > _CROWDED))
    token_ranks, (n_reranked, n_hot_tokens) = materialize_with_metric(
        token_ranks.drop("added"), metrics
    )
    return token_ranks, n_reranked, n_hot_tokens


def _find_sets_to_reindex(reader: _SnapshotReader, token_ranks: DataFrame) -> DataFrame:
    """Return the stored sets whose prefix contained a re-ranked token."""
    reranked_tokens = token_ranks.filter("moved").select("token")
    set_keys = materialize(
        reader(POSTINGS, reranked_tokens).join(reranked_tokens, "token").select(_KEY)
    )
    stored = reader(SETS, set_keys).select(*_KEY, "tokens")
    return materialize(stored.join(set_keys, _KEY, "left_semi"))


def _find_emptied_sets(
    reader: _SnapshotReader, changed: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Return the stored sets that lose their last record."""
    additions = apply_bloom_filter(changed, replaced.select("side", "digest"))
    copy_counts = _apply_count_deltas(
        reader, _to_count_deltas(additions, 1).union(_to_count_deltas(replaced, -1))
    )
    return materialize(copy_counts.filter("copies = 0").select(*_KEY, "tokens"))


def _update_copy_counts(
    reader: _SnapshotReader,
    changed: DataFrame,
    replaced: DataFrame,
    sets_to_reindex: DataFrame | None,
) -> DataFrame:
    """Run :func:`_apply_count_deltas` on the sets that gain or lose records or need reindexing.

    Sets with no remaining records are dropped.
    """
    deltas = _to_count_deltas(changed, 1).union(_to_count_deltas(replaced, -1))
    if sets_to_reindex is not None:
        deltas = deltas.union(sets_to_reindex.withColumn("change", lit(0)))
    return _apply_count_deltas(reader, deltas).filter("copies > 0")


def _to_count_deltas(records: DataFrame, delta: int) -> DataFrame:
    return records.select("side", "digest", "tokens", lit(delta)).toDF(
        *_KEY, "tokens", "change"
    )


def _apply_count_deltas(reader: _SnapshotReader, deltas: DataFrame) -> DataFrame:
    """Add each ``change`` to its set's ``copies`` and derive three flags.

    ``born`` marks a set that gets its first record. ``asks`` marks a set that gains any record and
    must probe the index for matches. ``displaced`` marks a set that needs reindexing, signalled by
    a change of 0. False positives from the lookup have no change, so their count is null.
    """
    stored = reader(SETS, deltas.select(_KEY)).select(
        *_KEY, col("copies").alias("before")
    )
    by_set = deltas.unionByName(stored, allowMissingColumns=True).groupBy(_KEY)
    previous_copies = zeroifnull(F.sum("before"))
    return by_set.agg(
        first("tokens", ignorenulls=True).alias("tokens"),
        (previous_copies + F.sum("change")).alias("copies"),
        (previous_copies == 0).alias("born"),
        bool_or(col("change") > 0).alias("asks"),
        bool_or(col("change") == 0).alias("displaced"),
    )


def _get_common_token_ranks(
    reader: _SnapshotReader, token_ranks: DataFrame, sets_to_reindex: DataFrame | None
) -> DataFrame:
    """Return ``token, place`` for the common tokens in ``token_ranks`` and ``sets_to_reindex``."""
    if sets_to_reindex is not None:
        token_ranks = token_ranks.unionByName(
            reader(TOKEN_ORDER, _explode_set_tokens(sets_to_reindex))
        )
    # Ranks only increase, so the maximum is the current rank.
    return (
        token_ranks.filter("place > 0")
        .groupBy("token")
        .agg(F.max("place").alias("place"))
    )


def _sort_tokens_by_rarity(sets: DataFrame, common_ranks: DataFrame) -> DataFrame:
    """Sort each set's tokens by rank, rarest first."""

    def sort_tokens(df: DataFrame, token_ranks: DataFrame) -> DataFrame:
        group_cols = df.drop("tokens").columns
        tokens = df.select(*group_cols, explode_outer("tokens").alias("token"))
        entry = when(col("token").isNotNull(), struct(zeroifnull("place"), "token"))
        sorted_tokens = sort_array(collect_list(entry))["token"]
        return (
            join_lookup(tokens, token_ranks, ["token"])
            .groupBy(group_cols)
            .agg(sorted_tokens.alias("tokens"))
        )

    common_ranks, n_common = materialize_with_metric(common_ranks, count("*"))
    if n_common <= _MOST_BROADCAST_PLACES:
        # Broadcasting keeps the tokens in the partitions where their sets were aggregated.
        return sort_tokens(sets, broadcast(common_ranks))
    # Digests do not compress, so shuffle the tokens with a numeric surrogate key instead.
    sets_with_id = materialize(sets.withColumn("number", monotonically_increasing_id()))
    tokens = sort_tokens(sets_with_id.select("number", "tokens"), common_ranks)
    return sets_with_id.drop("tokens").join(tokens, "number").drop("number")


def _build_prefix_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build the prefix postings for sets already sorted by :func:`_sort_tokens_by_rarity`."""
    sets_with_stats = sets.withColumns(
        {"n": size("tokens"), "bitmap": build_set_bitmap("tokens")}
    )
    tokens = sets_with_stats.select(
        "*", posexplode(coalesce_to_empty_array("tokens")).alias("index", "token")
    )
    return prefixes.select_prefix_tokens(
        tokens.withColumn("pos", col("index") + 1), threshold
    )


def _match_with_index(
    reader: _SnapshotReader,
    sets: DataFrame,
    crowded: DataFrame | None,
    threshold: float,
) -> DataFrame:
    """Probe the index with those of the commit's ``sets`` that are flagged ``asks``.

    Return ``other_side, digest, other_digest, sim, copies``, where ``copies`` is the larger of the
    two sets' record counts.
    """

    def key_by_handle(df: DataFrame) -> DataFrame:
        id_cols = reader.handle().alias("rid"), col("rid").alias("digest")
        return df.select("side", *id_cols, "tokens", "copies")

    # Side 2 only probes for stored sets, and there are none in the first batch.
    probe_filter = "asks" if reader.store.commits_of(POSTINGS) else "asks AND side = 1"
    probe_sets = _flip_side(sets.filter(probe_filter).filter(size("tokens") > 0))
    newly_indexed_sets = sets.filter("displaced OR (born AND side = 2)")
    pairs = materialize(
        _find_candidate_pairs(
            reader, probe_sets, newly_indexed_sets, crowded, threshold
        )
    )

    probe_keys, target_keys = (
        pairs.select("side", col(f"rid{suffix}").alias("rid")) for suffix in (1, 2)
    )
    updated_counts = sets.filter("NOT born").select(*_KEY, col("copies").alias("now"))
    stored = reader.sets(target_keys).join(updated_counts, _KEY, "left")
    stored = key_by_handle(stored.withColumn("copies", coalesce("now", "copies")))
    target_sets = stored.union(
        apply_bloom_filter(key_by_handle(sets.filter("born AND side = 2")), target_keys)
    )
    overlaps = similarity.add_set_overlap(
        pairs,
        apply_bloom_filter(key_by_handle(probe_sets), probe_keys),
        target_sets,
        ["side"],
    )
    matches = similarity.filter_similar(
        similarity.add_jaccard_scores(overlaps), threshold
    )
    matches = matches.select(
        "side", "digest1", "digest2", "sim", greatest("copies1", "copies2")
    )
    return matches.toDF("other_side", "digest", "other_digest", "sim", "copies")


def _find_candidate_pairs(
    reader: _SnapshotReader,
    probe_sets: DataFrame,
    newly_indexed_sets: DataFrame,
    crowded: DataFrame | None,
    threshold: float,
) -> DataFrame:
    """Return candidate pairs of probe sets and stored or newly indexed sets.

    The result is ``side, rid1, rid2``, with each set identified by its handle.

    Only the postings of hot tokens (``crowded``) are counted for tiling and replicated to avoid
    joining postings that are both late in their prefixes. Every other posting has a bounded join
    fan-out, so it is shuffled just once.
    """

    def filter_postings(postings: DataFrame, exclude_hot: bool) -> DataFrame:
        return (
            postings
            if crowded is None
            else apply_bloom_filter(postings, crowded, rest=exclude_hot)
        )

    def build_join_inputs(exclude_hot: bool) -> tuple[DataFrame, DataFrame]:
        probe_postings = filter_postings(
            _build_prefix_postings(probe_sets, threshold), exclude_hot
        )
        # Keep stale postings: they only add candidates, which is cheaper than filtering them out.
        stored_postings = reader(
            replace(POSTINGS, key=()), probe_postings.select("token", "side")
        )
        index_postings = filter_postings(
            stored_postings.union(
                _build_prefix_postings(newly_indexed_sets, threshold)
            ),
            exclude_hot,
        )
        compact_ids = {"token": _short_hash("token"), "rid": reader.handle()}
        return probe_postings.withColumns(compact_ids), index_postings.withColumns(
            compact_ids
        )

    (left, right), join_keys = build_join_inputs(exclude_hot=True), ["side", "token"]
    # Force a sort-merge join: Spark estimates the postings to be as small as their sets, and would
    # broadcast far too many rows.
    joined = (
        add_column_suffix(left, 1, join_keys)
        .hint("merge")
        .join(add_column_suffix(right, 2, join_keys), join_keys)
    )
    candidates = prefixes.prune_by_position(joined, threshold)
    if crowded is not None:
        hot_candidates = prefixes.generate_pruned_pairs(
            *build_join_inputs(exclude_hot=False), threshold, ["side"]
        )
        candidates = candidates.unionByName(hot_candidates)
    return prefixes.deduplicate_pairs(
        prefixes.prune_by_bitmap(candidates, threshold), ["side"]
    )


def _short_hash(col_name: str) -> Column:
    """Return a truncated hash. Collisions only add candidates, which are then scored exactly."""
    return shiftrightunsigned(xxhash64(col_name), 64 - _TAG_BITS)


def _expand_to_record_pairs(
    reader: _SnapshotReader, matches: DataFrame, changed: DataFrame
) -> DataFrame:
    """Expand set-level matches into pairs of changed records and their matching records."""
    matches, n_skewed = materialize_with_metric(
        matches, count_if(col("copies") > FEW_COPIES)
    )
    target_keys = matches.select("other_side", "other_digest").toDF("side", "digest")
    unchanged = reader(MEMBERS, target_keys).join(changed, _KEY, "left_anti")
    target_records = unchanged.unionByName(changed.filter("side = 2").drop("tokens"))

    probe_key_cols = ["other_side", "digest"]
    target_key_cols = ["other_side", "other_digest"]
    probe_members = (
        _flip_side(changed).select(MEMBERS.columns).toDF(*probe_key_cols, "rid")
    )
    target_members = target_records.select(MEMBERS.columns).toDF(
        *target_key_cols, "other_rid"
    )
    if n_skewed:
        pairs = materialize(tiled_join(matches, probe_members, probe_key_cols))
        pairs = tiled_join(pairs, materialize(target_members), target_key_cols)
    else:
        pairs = matches.join(probe_members, probe_key_cols).join(
            target_members, target_key_cols
        )
    probe_is_first = col("other_side") == 2
    return pairs.select(
        when(probe_is_first, col("rid")).otherwise(col("other_rid")).alias("rid1"),
        when(probe_is_first, col("other_rid")).otherwise(col("rid")).alias("rid2"),
        "sim",
    )


def _involves_records(records: DataFrame) -> Column:
    """Build a predicate for pairs that reference one of ``records`` on either side."""
    first_ids, second_ids = (
        side.select("rid") for side in similarity.split_sides(records)
    )
    return col("rid1").isin(first_ids) | col("rid2").isin(second_ids)


@contextmanager
def _concurrent_writes(
    commit: Commit, gather: bool = True
) -> Iterator[Callable[..., None]]:
    """Yield a non-blocking :meth:`Commit.write`, and wait for all writes on exit."""
    futures = []

    def write_async(
        table: Table, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        task = inheritable_thread_target(df.sparkSession)(commit.write)
        futures.append(pool.submit(task, table, df, delete=delete, gather=gather))

    with ThreadPoolExecutor() as pool:
        yield write_async
    for future in futures:
        future.result()


def _explode_set_tokens(sets: DataFrame) -> DataFrame:
    return sets.select(explode("tokens").alias("token"))


def _flip_side(df: DataFrame) -> DataFrame:
    return df.withColumn("side", 3 - col("side"))
