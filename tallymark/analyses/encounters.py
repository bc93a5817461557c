"""Find pairs of users who repeatedly check in at the same location at about the same time.

An *encounter* is two check-ins by different users at the same location, close in time. Each belongs
to one *cell*, a combination of location and time band. Small cells use a plain self-join. For a
*hot* cell, such as a station at rush hour, a self-join would mostly produce one-off pairs, so it is
only probed for candidate pairs that meet one of these conditions:

- They have an encounter in a small cell.
- They share two hot cells at different locations. To find these, each user is handled with
  whichever strategy produces fewer rows: enumerating all such cell pairs, or joining with the other
  users in cells outside the user's most expensive location. Users whose hot cells are all at one
  location are skipped.

Every pair with encounters at two locations meets at least one condition, so the result is exact.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    least,
    max_by,
    when,
    xxhash64,
)

from tallymark.analyses.visits import filter_valid_checkins
from tallymark.operators.bands import band_join, is_close_in_band, assign_time_bands
from tallymark.operators.joins import join_lookup, add_column_suffix, tiled_join
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.validation import require_positive_int

# Cells with more rows than this are treated as hot. Affects performance only, not results.
CROWD_ROWS = 128

_CELL = ["loc_id", "band"]
_PAIR = ["user1", "user2"]


def find_user_encounters(
    checkins: DataFrame,
    within: timedelta,
    min_locations: int,
    *,
    crowd_rows: int = CROWD_ROWS,
) -> DataFrame:
    """Find user pairs that checked in at most ``within`` apart at ``min_locations`` or more locations.

    Returns ``user1, user2, n_encounters, n_locations, first_time, last_time``, with
    ``user1 < user2``. An encounter's timestamp is that of its earlier check-in. Rows with nulls are
    ignored and duplicates count once.
    """
    require_positive_int("min_locations", min_locations)
    valid_checkins = filter_valid_checkins(checkins).select(
        "user_id", "loc_id", "check_in_time"
    )
    rows = assign_time_bands(
        materialize(valid_checkins.toDF("user", "loc_id", "time").distinct()),
        "time",
        within,
    )
    cell_sizes = rows.groupBy(_CELL).agg(count("*").alias("size"))
    hot_cells, n_hot_cells = materialize_with_metric(
        cell_sizes.filter(col("size") > crowd_rows), count("*")
    )

    if n_hot_cells and min_locations > 1:
        small_cell_rows = materialize(rows.join(hot_cells, _CELL, "left_anti"))
        encounters = materialize(_self_join_encounters(small_cell_rows, within))
        hot_cell_rows = materialize(rows.join(hot_cells, _CELL))
        encounters = encounters.union(
            _find_hot_cell_encounters(hot_cell_rows, encounters.select(_PAIR), within)
        )
    else:
        encounters = _self_join_encounters(rows, within)
    pairs = encounters.groupBy(_PAIR).agg(
        F.sum("n").alias("n_encounters"),
        count_distinct("loc_id").alias("n_locations"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return pairs.filter(col("n_locations") >= min_locations)


def _self_join_encounters(rows: DataFrame, within: timedelta) -> DataFrame:
    pairs = band_join(rows, rows, ["loc_id"], "time", within)
    return _aggregate_by_location(pairs.filter(col("user1") < col("user2")))


def _aggregate_by_location(encounters: DataFrame) -> DataFrame:
    """Aggregate check-in pairs into ``user1, user2, loc_id, n, first_time, last_time``."""
    encounter_time = least("time1", "time2")
    return (
        _normalize_pair_order(encounters)
        .groupBy(*_PAIR, "loc_id")
        .agg(count("*").alias("n"), F.min(encounter_time), F.max(encounter_time))
        .toDF(*_PAIR, "loc_id", "n", "first_time", "last_time")
    )


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({"user1": least(*_PAIR), "user2": greatest(*_PAIR)})


def _find_hot_cell_encounters(
    rows: DataFrame, known_pairs: DataFrame, within: timedelta
) -> DataFrame:
    """Find hot-cell encounters for ``known_pairs`` and pairs that have them at multiple locations.

    Each pair is probed from the user with fewer rows, so that a highly active account's rows are
    not scanned once for every candidate it is paired with.
    """
    user_costs = materialize(_estimate_search_costs(rows))
    candidates = (
        _normalize_pair_order(_find_hot_cell_candidates(rows, user_costs, within))
        .union(known_pairs)
        .distinct()
    )
    for suffix in (1, 2):
        candidates = candidates.join(
            add_column_suffix(user_costs.select("user", "n_rows"), suffix),
            f"user{suffix}",
        )
    original = array("user1", "user2")
    swapped = array("user2", "user1")
    probe_order = when(col("n_rows1") <= col("n_rows2"), original).otherwise(swapped)
    candidates = materialize(
        candidates.select(probe_order[0].alias("user1"), probe_order[1].alias("user2"))
    )

    probes = tiled_join(candidates, add_column_suffix(rows, 1, _CELL), ["user1"])
    matches = probes.join(add_column_suffix(rows, 2, _CELL), ["user2", *_CELL])
    return _aggregate_by_location(matches.filter(is_close_in_band("time", within)))


def _estimate_search_costs(rows: DataFrame) -> DataFrame:
    """Choose the cheaper candidate generation strategy for each user.

    Returns ``user, n_rows, n_places, lists_cells, costliest``. ``lists_cells`` is true if
    enumerating cell pairs is cheaper than joining with the other users in those cells.
    """
    user_locations = rows.groupBy("user", "loc_id").agg(
        count("*").cast("double").alias("n"), F.sum("size").alias("company")
    )
    cell_pair_cost = (F.sum("n") ** 2 - F.sum(col("n") ** 2)) / 2
    band_join_cost = F.sum("company") - F.max("company")
    return user_locations.groupBy("user").agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_places"),
        (cell_pair_cost < band_join_cost).alias("lists_cells"),
        max_by("loc_id", "company").alias("costliest"),
    )


def _find_hot_cell_candidates(
    rows: DataFrame, user_costs: DataFrame, within: timedelta
) -> DataFrame:
    """Return a superset of the ``user1, user2`` pairs with hot-cell encounters at two locations."""
    multi_location_rows = join_lookup(
        rows, user_costs.filter(col("n_places") > 1), ["user"], "inner"
    )
    probe_rows = multi_location_rows.filter(
        ~col("lists_cells") & (col("loc_id") != col("costliest"))
    )
    band_matches = band_join(
        materialize(probe_rows.select(rows.columns)), rows, ["loc_id"], "time", within
    )

    user_cells = materialize(
        multi_location_rows.filter("lists_cells").select("user", *_CELL).distinct()
    )
    cell_pairs = tiled_join(
        add_column_suffix(user_cells, 1, ["user"]),
        add_column_suffix(user_cells, 2, ["user"]),
        ["user"],
    )
    # A hash collision only adds a false positive, which is filtered out when candidates are verified.
    cell_pair_hash = xxhash64("loc_id1", "band1", "loc_id2", "band2").alias("cells")
    user_hashes = materialize(
        cell_pairs.filter(col("loc_id1") < col("loc_id2")).select(
            "user", cell_pair_hash
        )
    )
    hash_matches = tiled_join(
        add_column_suffix(user_hashes, 1, ["cells"]),
        add_column_suffix(user_hashes, 2, ["cells"]),
        ["cells"],
    )
    return (
        band_matches.select(_PAIR)
        .union(hash_matches.select(_PAIR))
        .filter(col("user1") != col("user2"))
    )
