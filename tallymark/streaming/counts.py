"""Stateful streaming counts and the stored tables derived from them.

Each aggregation emits updated totals only for the keys in a micro-batch. These are appended to a
table that the stream does not read back. Totals increase monotonically, so the current value for a
key is its maximum.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    size,
)

from tallymark.analyses.headlines import build_dated_corpus
from tallymark.incremental.quarantine import quarantine
from tallymark.operators import shortlists
from tallymark.operators.joins import join_lookup
from tallymark.operators.terms import (
    explode_distinct_terms,
    remove_stopwords,
    with_null_term,
)
from tallymark.runtime.scratch import materialize
from tallymark.sources import layouts
from tallymark.sources.store import Commit, Store, Table

VISITS = Table("visits", "user_id string, loc_id string, n bigint")
USER_TOTALS = Table("user_totals", "user_id string, total bigint")
YEARLY_COUNTS = Table(
    "yearly_counts",
    "period string, term string, tf bigint, term_periods int",
    partition_by=("period",),
)
SHORTLIST = Table("shortlist", shortlists.SCHEMA)
TOP_TERMS = Table("top_terms", "period string, term string, weight double, rank int")

_KEY_COLUMNS = {
    VISITS: ("user_id", "loc_id"),
    USER_TOTALS: ("user_id",),
    YEARLY_COUNTS: ("period", "term"),
}
# Upper bound on the number of distinct four-digit years.
_MAX_PERIODS = 10_000


def aggregate_visit_totals(lines: DataFrame) -> DataFrame:
    """Return a stream of updated ``user_id, loc_id, n`` rows, plus malformed lines as ``raw_line``.

    Each user's total is keyed by a null location, so no state entry grows with a user's activity.
    """
    checkins = layouts.CHECKIN.parse(lines, drop_malformed=True)
    keys = checkins.select(
        "user_id", explode(array("loc_id", lit(None))).alias("loc_id")
    )
    totals = keys.groupBy("user_id", "loc_id").agg(count("*").alias("n"))
    return totals.unionByName(
        layouts.CHECKIN.malformed(lines), allowMissingColumns=True
    )


def save_visit_totals(commit: Commit, changed: DataFrame) -> None:
    """Write a micro-batch from :func:`aggregate_visit_totals`, quarantining malformed lines."""
    quarantine(commit, changed.select("raw_line"), layouts.CHECKIN)
    commit.write(VISITS, changed.filter("loc_id IS NOT NULL"))
    user_totals = changed.filter("user_id IS NOT NULL AND loc_id IS NULL")
    commit.write(USER_TOTALS, user_totals.withColumnRenamed("n", "total"))


def read_visit_probabilities(store: Store) -> DataFrame:
    """Return the current ``user_id, loc_id, n, prob`` from the output of :func:`save_visit_totals`.

    Probabilities are computed on read from two stored counts. Storing the ratio would require
    rewriting all of a user's locations on each of their check-ins.
    """
    as_of = max(store.commits_of(VISITS), default=0)
    visits, totals = (
        _max_totals_per_key(t, store.read(t, as_of=as_of))
        for t in (VISITS, USER_TOTALS)
    )
    prob = (col("n") / col("total")).alias("prob")
    return join_lookup(visits, totals, ["user_id"]).select(*VISITS.columns, prob)


def aggregate_term_totals(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return a stream of updated ``term`` rows with ``years``, an array of per-period counts.

    Every headline is also counted under a null sentinel term, whose array therefore lists all
    periods. The ``approx_top_k`` sketch has capacity for every possible period, so it is exact.
    """
    terms = remove_stopwords(
        explode_distinct_terms(with_null_term(build_dated_corpus(headlines))), stopwords
    )
    capacity = lit(_MAX_PERIODS)
    years = call_function("approx_top_k", col("period"), capacity, capacity)
    return terms.groupBy("term").agg(years.alias("years"))


def save_top_terms(commit: Commit, changed: DataFrame, k: int) -> None:
    """Write a micro-batch from :func:`aggregate_term_totals` and update each year's top terms.

    The top ``k`` terms by weight come from the batch and a shortlist whose size depends only on
    ``k`` and the number of years. A year's counts are reloaded only when too few candidates remain
    on its shortlist.
    """
    sentinel_row = changed.filter(col("term").isNull()).first()
    if sentinel_row is None:
        return
    n_periods = len(sentinel_row.years)
    counts = changed.filter(col("term").isNotNull()).select(
        "term",
        size("years").alias("term_periods"),
        inline("years").alias("period", "tf"),
    )
    commit.write(YEARLY_COUNTS, counts.hint("rebalance", "period"))

    shortlist = materialize(
        shortlists.updated(commit.read(SHORTLIST), counts, n_periods, k)
    )
    if incomplete_periods := shortlists.find_incomplete_periods(
        shortlist, n_periods, k
    ):
        is_incomplete = col("period").isin(incomplete_periods)
        stored_counts = materialize(
            _max_totals_per_key(
                YEARLY_COUNTS, commit.read(YEARLY_COUNTS, where=is_incomplete)
            )
        )
        rebuilt = shortlists.updated(shortlist.limit(0), stored_counts, n_periods, k)
        shortlist = shortlist.filter(~is_incomplete).unionByName(rebuilt)
    shortlist = commit.replace(SHORTLIST, shortlist)
    commit.replace(TOP_TERMS, shortlists.rank_top_terms(shortlist, n_periods, k))


def compact_totals(spark: SparkSession, store_path: str) -> None:
    """Compact the current totals of a stopped stream into a single commit to speed up reads."""
    tables = [
        table for table in _KEY_COLUMNS if Store(spark, store_path).commits_of(table)
    ]
    if not tables:
        raise ValueError(f"{store_path} holds no totals of a stream")
    store = Store.as_built(spark, store_path)

    def compact_tables(commit: Commit, _: list[str]) -> None:
        for table in tables:
            commit.replace(table, _max_totals_per_key(table, store.read(table)))

    if len(commits := store.commits_of(tables[0])) > 1:
        store.apply_once({f"compaction of commit {commits[-1]}": 0}, compact_tables)


def _max_totals_per_key(table: Table, df: DataFrame) -> DataFrame:
    key_cols = _KEY_COLUMNS[table]
    agg_exprs = [
        F.max(name).alias(name) for name in table.columns if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)
