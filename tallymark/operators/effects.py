"""The two-way additive model ``value = effect(first) + effect(second)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import IterationCheckpoints
from tallymark.validation import require_positive_int


def fit_additive_effects(
    df: DataFrame,
    first_col: str,
    second_col: str,
    value_col: str,
    iterations: int,
    shrinkage: float = 0.0,
) -> tuple[DataFrame, DataFrame]:
    """Fit an ``effect`` for each level of ``first_col`` and ``second_col`` by backfitting.

    The second effects are initialized to 0. ``shrinkage`` is a pseudo-count of rows with effect 0,
    which regularizes small groups. ``df`` is scanned twice per iteration; only the effects are
    checkpointed between iterations.
    """
    require_positive_int("iterations", iterations)

    def estimate_effects(key: str, effects_df: DataFrame) -> DataFrame:
        residual = col(value_col) - col("effect")
        effect = F.sum(residual) / (count("*") + shrinkage)
        return effects_df.groupBy(key).agg(effect.alias("effect"))

    with_effects = df.withColumn("effect", lit(0.0))
    checkpoints = IterationCheckpoints()
    for _ in range(iterations):
        first_effects = checkpoints.store(estimate_effects(first_col, with_effects))
        second_effects = estimate_effects(
            second_col, join_lookup(df, first_effects, [first_col])
        )
        with_effects = join_lookup(df, second_effects, [second_col])
    return first_effects, second_effects
