"""Recommend locations that a user has not visited."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymark.analyses.visits import filter_valid_checkins, visit_counts
from tallymark.operators.graphs import symmetrize_edges, relabel_nodes
from tallymark.operators.grouped import count_pairs
from tallymark.operators.joins import (
    TILE_ROWS,
    join_lookup,
    repartition_by_keys,
    tiled_join,
)
from tallymark.operators.ranking import (
    add_row_number,
    top_k_per_group,
    with_previous_row,
)
from tallymark.runtime.scratch import materialize, materialize_with_metric

# Pages of each location's links that are always scanned, which is cheaper than looking them up.
INITIAL_PAGES = 3
# Target number of votes aggregated per task. Users with more than a tenth of this are salted.
VOTES_PER_TASK = 1_000_000


def recommend_locations(checkins: DataFrame, before: date, k: int) -> DataFrame:
    """Return ``user_id, rank, loc_id, score`` for ``k`` locations not visited ``before`` the date.

    This is an item-based nearest-neighbour model. Two locations are similar if many users visited
    them consecutively. A candidate's score is the sum of its links from the user's visited
    locations, weighted by visit frequency. Lists shorter than ``k`` are padded with the most
    popular locations, which get negative scores.
    """
    training = filter_valid_checkins(checkins).filter(
        col("check_in_time").cast("date") < before
    )
    visits = materialize(visit_counts(training))
    personalized = _recommend_with_encoded_ids(
        visits, _count_consecutive_visits(training), k
    )

    complete_users = personalized.filter(col("rank") == k).select("user_id")
    fallback_users = materialize(
        visits.select("user_id").distinct().join(complete_users, "user_id", "left_anti")
    )
    fallback_visits = materialize(visits.join(fallback_users, "user_id", "left_semi"))
    partial_recs = personalized.join(fallback_users, "user_id", "left_semi").select(
        "user_id", "loc_id", "score"
    )
    candidates = _get_popular_locations(visits, fallback_visits, k).union(partial_recs)
    padded_recs = _select_top_unvisited(candidates, fallback_visits, k)
    return personalized.join(fallback_users, "user_id", "left_anti").union(padded_recs)


def _count_consecutive_visits(checkins: DataFrame) -> DataFrame:
    """Return ``src, dst, n``: distinct users per unordered pair of consecutive locations."""
    lagged = with_previous_row(
        checkins, ["user_id"], ["check_in_time", "seq"], ["loc_id"]
    )
    current = col("loc_id")
    previous = col("previous.loc_id")
    endpoints = least(current, previous).alias("src"), greatest(
        current, previous
    ).alias("dst")
    links = lagged.filter(current != previous).select("user_id", *endpoints)
    return count_pairs(links.distinct(), "src", "dst")


def _recommend_with_encoded_ids(
    visits: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Run :func:`_compute_exact_top_k`, shuffling location ids as order-preserving integers."""
    locations = visits.select(col("loc_id").alias("name")).distinct()
    id_mapping = materialize(add_row_number(locations, [], ["name"], "loc_id"))
    visits = join_lookup(
        visits.withColumnRenamed("loc_id", "name"), id_mapping, ["name"]
    ).drop("name")
    links = symmetrize_edges(relabel_nodes(links, id_mapping)).toDF(
        "loc_id", "other", "n"
    )
    top_k = join_lookup(
        _compute_exact_top_k(materialize(visits), links, k), id_mapping, ["loc_id"]
    )
    return materialize(
        top_k.select("user_id", "rank", col("name").alias("loc_id"), "score")
    )


def _compute_exact_top_k(visits: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Compute each user's exact top ``k`` without joining a hub's visitors to all of its links.

    This is the three-phase threshold algorithm (Cao and Wang, 2004):

    1. Score the strongest links of each visited location to get a lower bound (``bar``) on the
       ``k``-th score.
    2. Scan pages of links down to a threshold at which the remaining links of all visited locations
       sum to at most half that bound. Their maximum total contribution is ``slack``.
    3. Prune candidates more than ``slack`` below the bound, and look up the unscanned links for
       the rest.
    """
    ranked = add_row_number(links, ["loc_id"], [desc("n"), "other"])
    # Page sizes double, so even a high-degree location has few pages.
    page = floor(log2(1 + (col("pos") - 1) / (2 * k)))
    model = materialize(ranked.withColumn("page", page))
    by_pack = model.groupBy(
        "loc_id", "page", floor(col("pos") / TILE_ROWS).alias("pack")
    )
    link_arrays = collect_list("other").alias("others"), collect_list("n").alias(
        "counts"
    )
    packed_links = materialize(by_pack.agg(*link_arrays).drop("pack"))
    sources = join_lookup(visits, _summarize_pages(model), ["loc_id"])
    sources = materialize(sources.withColumn("weight", log1p("n")).drop("n"))
    pages = sources.select("user_id", "loc_id", "weight", "total", inline("pages"))
    ranking_order = [desc("score"), "loc_id"]
    max_link_share = col("most") / col("total")

    initial_scores = _score_pages(pages.filter("page = 0"), packed_links, visits)
    lower_bounds = top_k_per_group(
        initial_scores, ["user_id"], ranking_order, k
    ).filter(col("rank") == k)
    users = visits.groupBy("user_id").agg(F.sum(log1p("n")).alias("weights"))
    users = users.join(
        lower_bounds.select("user_id", col("score").alias("bar")), "user_id", "left"
    )
    users = materialize(users.fillna(0, "bar"))

    threshold = col("bar") / 2 / col("weights")
    tail_pages = join_lookup(
        pages.filter(col("page") >= INITIAL_PAGES), users, ["user_id"]
    )
    tail_pages = materialize(
        tail_pages.select(*pages.columns, (max_link_share > threshold).alias("open"))
    )
    scanned = pages.filter(col("page") < INITIAL_PAGES).union(
        tail_pages.filter("open").drop("open")
    )
    skipped = tail_pages.filter("NOT open").groupBy(
        "user_id", "loc_id", "weight", "total"
    )
    skipped = materialize(
        skipped.agg(F.min("page").alias("from_page"), F.max("most").alias("most"))
    )
    user_slack = skipped.groupBy("user_id").agg(
        F.sum(col("weight") * max_link_share).alias("slack")
    )
    # The tolerance avoids pruning a location only because of floating-point summation order.
    min_score = (col("bar") * (1 - 1e-9) - zeroifnull("slack")).alias("needed")
    cutoffs = users.join(user_slack, "user_id", "left").select(
        "user_id", "slack", min_score
    )
    # Without slack the scores are final, so ``k`` candidates per salt suffice, regardless of ties.
    local_rank = row_number().over(
        Window.partitionBy("user_id", "lane").orderBy(*ranking_order)
    )
    partial_scores = _score_pages(scanned, packed_links, visits, cutoffs).withColumn(
        "place", local_rank
    )
    candidates = partial_scores.filter(col("slack").isNotNull() | (col("place") <= k))
    candidates = materialize(candidates.select("user_id", "loc_id", "score"))

    candidate_keys = candidates.select("user_id", col("loc_id").alias("other"))
    lookup_keys = tiled_join(candidate_keys, skipped.drop("most"), ["user_id"])
    matched_links = lookup_keys.join(
        model.filter(col("page") >= INITIAL_PAGES), ["loc_id", "other"]
    )
    residual_votes = matched_links.filter("page >= from_page").select(
        "user_id", "other", _weighted_vote("n")
    )
    scores = (
        candidates.union(residual_votes)
        .groupBy("user_id", "loc_id")
        .agg(F.sum("score").alias("score"))
    )
    return top_k_per_group(scores, ["user_id"], ranking_order, k)


def _weighted_vote(count_col: str) -> Column:
    return col("weight") * (col(count_col) / col("total"))


def _summarize_pages(model: DataFrame) -> DataFrame:
    """Return each location's ``total`` link count and its ``pages`` as ``page, most, size``."""
    pages = model.groupBy("loc_id", "page").agg(
        F.max("n").alias("most"), count("*").alias("size"), F.sum("n").alias("n")
    )
    page_stats = collect_list(struct("page", "most", "size")).alias("pages")
    return pages.groupBy("loc_id").agg(F.sum("n").alias("total"), page_stats)


def _score_pages(
    pages: DataFrame,
    packed_links: DataFrame,
    visits: DataFrame,
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Return ``user_id, lane, loc_id, score`` for the unvisited locations on each user's ``pages``.

    If ``cutoffs`` is given, its columns are added and scores below the user's ``needed`` value are
    dropped. Links are shuffled as arrays and exploded into votes only in the task that aggregates
    them. Skewed users are salted by location (``lane``) to spread their votes across tasks.
    """
    sizes = pages.groupBy("user_id").agg(F.sum("size").alias("size"))
    users = sizes.withColumn("lanes", ceil(10 * col("size") / VOTES_PER_TASK))
    metrics = array(zeroifnull(F.sum("size")), count_if(col("lanes") > 1))
    users, (n_votes, n_skewed) = materialize_with_metric(users, metrics)

    packed_votes = pages.select("user_id", "loc_id", "page", "weight", "total")
    packed_votes = packed_votes.join(packed_links, ["loc_id", "page"]).drop(
        "loc_id", "page"
    )
    # Visited locations are added with a null weight, which marks them for exclusion.
    exclusions = visits.select(
        "user_id", array("loc_id").alias("others"), lit([0]).alias("counts")
    )
    packed_votes = packed_votes.unionByName(
        exclusions, allowMissingColumns=True
    ).withColumn("lane", lit(0))
    if n_skewed:
        packed_votes = _salt_skewed_users(
            packed_votes, users.filter("lanes > 1").select("user_id", "lanes")
        )
    packed_votes = repartition_by_keys(
        packed_votes, "user_id", "lane", at_least=n_votes // VOTES_PER_TASK
    )
    votes = packed_votes.select(
        "user_id", "lane", "weight", "total", _explode_packed_links()
    )
    scores = votes.groupBy("user_id", "lane", "others").agg(
        F.sum(_weighted_vote("counts")).alias("score"),
        bool_and(col("weight").isNotNull()).alias("new"),
    )
    if cutoffs is not None:
        salt = explode(sequence(lit(0), col("lanes").cast("int") - 1)).alias("lane")
        cutoffs = cutoffs.join(users, "user_id").select(*cutoffs.columns, salt)
        # Spark estimates the scores at their packed size and would treat them as the smaller side.
        scores = scores.join(cutoffs.hint("shuffle_hash"), ["user_id", "lane"])
        scores = scores.filter("score >= needed")
    return scores.filter("new").drop("new").withColumnRenamed("others", "loc_id")


def _explode_packed_links() -> Column:
    return inline(arrays_zip("others", "counts"))


def _salt_skewed_users(packed_votes: DataFrame, skewed_users: DataFrame) -> DataFrame:
    """Explode the packed links of ``skewed_users`` and salt each one by its location's hash."""
    salted = packed_votes.join(skewed_users, "user_id")
    salted = salted.select(
        "user_id", "weight", "total", "lanes", _explode_packed_links()
    )
    salt = pmod(xxhash64("others"), "lanes").cast("int")
    salted = salted.withColumns(
        {"lane": salt, "others": array("others"), "counts": array("counts")}
    )
    return packed_votes.join(skewed_users, "user_id", "left_anti").unionByName(
        salted.drop("lanes")
    )


def _score_unvisited(votes: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``user_id, loc_id, score``, summing the votes for each unvisited location."""
    # Flag visited locations in the same aggregation to avoid an anti-join against the visits.
    grouped = votes.unionByName(visits, allowMissingColumns=True).groupBy(
        "user_id", "loc_id"
    )
    scores = grouped.agg(F.sum("vote").alias("score"), count("n").alias("vetoes"))
    return scores.filter(col("vetoes") == 0).drop("vetoes")


def _select_top_unvisited(votes: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` highest-scoring unvisited locations."""
    scores = _score_unvisited(votes, visits)
    top_k = top_k_per_group(scores, ["user_id"], [desc("score"), "loc_id"], k)
    return top_k.select("user_id", "rank", "loc_id", "score")


def _get_popular_locations(
    visits: DataFrame, fallback_visits: DataFrame, k: int
) -> DataFrame:
    """Return enough popular locations per ``fallback_visits`` user to include ``k`` unvisited."""
    popularity = visits.groupBy("loc_id").agg(count("*").alias("users"))
    ranked = add_row_number(popularity, [], [desc("users"), "loc_id"])
    depths = fallback_visits.groupBy("user_id").agg((count("*") + k).alias("depth"))
    # Generate positions one page at a time, since a user may have visited almost every location.
    pages = depths.withColumn(
        "page", explode(sequence(lit(1), "depth", lit(TILE_ROWS)))
    )
    page_positions = sequence("page", least("depth", col("page") + (TILE_ROWS - 1)))
    positions = repartition_by_keys(pages, "user_id", "page").select(
        "user_id", explode(page_positions).alias("pos")
    )
    candidates = join_lookup(positions, ranked, ["pos"], "inner")
    return candidates.select("user_id", "loc_id", (-1 / col("users")).alias("vote"))
