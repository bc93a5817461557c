"""Predict each user's next check-in location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from tallymark.analyses.moves import MAX_MOVE_DURATION
from tallymark.analyses.visits import filter_valid_checkins
from tallymark.operators.grouped import count_pairs
from tallymark.operators.joins import join_lookup
from tallymark.operators.ranking import with_previous_row
from tallymark.runtime.scratch import materialize

# Weight of all users' transitions from the previous location, relative to the user's own visits.
_MOVE_WEIGHT = 2.0
# Pseudo-count added to the denominator of each share to discount estimates from few check-ins.
_SMOOTHING_CHECKINS = 3


def predict_next_location(checkins: DataFrame) -> DataFrame:
    """Return ``user_id, actual_loc, predicted_loc`` for each user's held-out last check-in.

    A location's score combines the user's visit frequency with, if the previous check-in was within
    a day, the transition frequency from that location across all users. Among locations the user
    has not visited, only the most likely destination can rank first, so the others are not scored.
    """
    transitions = materialize(_build_transitions(checkins))
    training = transitions.filter(~col("held_out"))
    targets = (
        transitions.filter("held_out")
        .drop("held_out")
        .withColumnRenamed("loc_id", "actual_loc")
    )

    visit_shares = _compute_smoothed_shares(training, "user_id", "habit")
    move_shares = materialize(
        _compute_smoothed_shares(training.dropna(subset="origin"), "origin", "move")
    )
    top_destinations = move_shares.groupBy("origin").agg(
        _argmax_location(col("move")).alias("loc_id")
    )
    candidates = join_lookup(visit_shares, targets, ["user_id"], "inner").unionByName(
        join_lookup(targets, top_destinations, ["origin"], "inner").withColumn(
            "habit", lit(0.0)
        )
    )
    scored = join_lookup(candidates, move_shares, ["origin", "loc_id"]).fillna(
        0, "move"
    )
    predicted = _argmax_location(col("habit") + _MOVE_WEIGHT * col("move"))
    return scored.groupBy("user_id", "actual_loc").agg(predicted.alias("predicted_loc"))


def _build_transitions(checkins: DataFrame) -> DataFrame:
    """Return ``user_id, loc_id, origin, held_out`` for each distinct check-in.

    ``origin`` is the previous location if it was within ``MAX_MOVE_DURATION``, otherwise null.
    """
    grouped = filter_valid_checkins(checkins).groupBy(
        "user_id", "loc_id", "check_in_time"
    )
    deduplicated = grouped.agg(F.min("seq").alias("seq"))
    order_cols = ["check_in_time", "seq"]
    lagged = with_previous_row(
        deduplicated, ["user_id"], order_cols, ["loc_id", "check_in_time"]
    )
    latest = lagged.groupBy("user_id").agg(
        max_by("seq", struct(*order_cols)).alias("last_seq")
    )
    is_recent = (
        col("check_in_time") <= col("previous.check_in_time") + MAX_MOVE_DURATION
    )
    return join_lookup(lagged, latest, ["user_id"]).select(
        "user_id",
        "loc_id",
        when(is_recent, col("previous.loc_id")).alias("origin"),
        ((col("seq") == col("last_seq")) & col("previous").isNotNull()).alias(
            "held_out"
        ),
    )


def _compute_smoothed_shares(
    transitions: DataFrame, given: str, output_col: str
) -> DataFrame:
    counts = count_pairs(transitions, given, "loc_id")
    totals = counts.groupBy(given).agg(
        (F.sum("n") + _SMOOTHING_CHECKINS).alias("total")
    )
    share = (col("n") / col("total")).alias(output_col)
    return join_lookup(counts, totals, [given]).select(given, "loc_id", share)


def _argmax_location(score: Column) -> Column:
    return min_by("loc_id", struct(-score, "loc_id"))
