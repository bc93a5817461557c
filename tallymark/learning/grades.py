"""Predict grades from course difficulty and student ability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tallymark.analyses.grades import current_grades
from tallymark.operators.effects import fit_additive_effects
from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import materialize


def predict_grades(
    training: DataFrame, targets: DataFrame, iterations: int = 2
) -> DataFrame:
    """Add ``predicted_grade`` to the ``student, course`` rows of ``targets``.

    The prediction is the global mean plus a course effect and a student effect. Effects estimated
    from few results are shrunk towards 0, and unseen courses and students have an effect of 0.
    """
    mean = training.agg(avg("grade")).first()[0] or 0.0
    centred = training.withColumn("grade", col("grade") - mean)
    course_effects, student_effects = fit_additive_effects(
        centred, "course", "student", "grade", iterations, shrinkage=1.0
    )
    with_effects = join_lookup(
        targets, course_effects.toDF("course", "_ease"), ["course"]
    )
    with_effects = join_lookup(
        with_effects, student_effects.toDF("student", "_strength"), ["student"]
    )
    prediction = (mean + col("_ease") + col("_strength")).alias("predicted_grade")
    return with_effects.fillna(0, ["_ease", "_strength"]).select(
        *targets.columns, prediction
    )


def predict_last_grades(grades: DataFrame) -> DataFrame:
    """Hold out the last result of each student who has several, and predict it from all others."""
    results = materialize(current_grades(grades))
    held_out_seq = when(count("*") > 1, F.max("seq")).alias("held_out_seq")
    results = join_lookup(
        results, results.groupBy("student").agg(held_out_seq), ["student"]
    )
    held_out = col("seq").eqNullSafe(col("held_out_seq")).alias("held_out")
    results = materialize(results.select("student", "course", "grade", held_out))
    return predict_grades(
        results.filter(~col("held_out")), results.filter("held_out").drop("held_out")
    )
