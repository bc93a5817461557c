"""Segment users by the hours of the day at which they check in."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from tallymark.runtime.scratch import materialize


def segment_users_by_hour(
    checkins: DataFrame, segments: int, min_checkins: int, starts: int = 3
) -> DataFrame:
    """Return ``user_id, n_checkins, segment`` from k-means on hourly check-in distributions.

    Keeps the lowest-cost model of ``starts`` runs and numbers its segments in order of peak hour.
    """
    valid_checkins = checkins.dropna(subset=["user_id", "check_in_time"])
    hour = F.hour("check_in_time")
    hourly_shares = [count_if(hour == h) / count("*") for h in range(24)]
    users = valid_checkins.groupBy("user_id").agg(
        count("*").alias("n_checkins"),
        array_to_vector(array(*hourly_shares)).alias("features"),
    )
    profiles = materialize(users.filter(col("n_checkins") >= min_checkins))
    # MLlib fails unless it finds k distinct initial centres; each init step adds at least one.
    k = profiles.select("features").distinct().limit(segments).count()
    if k < 2:
        return profiles.select("user_id", "n_checkins", lit(0).alias("segment"))

    models = [
        KMeans(k=k, initSteps=k, tol=1e-3, seed=seed).fit(profiles)
        for seed in range(starts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    peak_hours = [centre.argmax() for centre in best_model.clusterCenters()]
    cluster_order = sorted(range(len(peak_hours)), key=peak_hours.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return best_model.transform(profiles).select(
        "user_id", "n_checkins", segment.alias("segment")
    )
