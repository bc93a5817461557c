"""Time-range joins implemented as equi-joins.

Time is bucketed into *bands* as wide as the maximum allowed gap. Each row is assigned to its own
band and replicated to the previous one (flagged ``is_guest``), so two rows within the gap are
joined in the band of the earlier row.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from tallymark.functions.numbers import MILLION, floor_div
from tallymark.operators.joins import add_column_suffix, tiled_join

_SECOND = timedelta(seconds=1)


def assign_time_bands(rows: DataFrame, time_col: str, within: timedelta) -> DataFrame:
    """Emit each row twice, adding ``band`` and ``is_guest``. ``time_col`` is a wall-clock time."""
    if within < _SECOND or within % _SECOND:
        raise ValueError(
            f"the distance must be a positive number of whole seconds, not {within}"
        )
    seconds = _time_since_year_one(time_col).cast("long")
    band = floor_div(seconds, within // _SECOND) - col("is_guest").cast("int")
    return rows.withColumn("is_guest", explode(lit([False, True]))).withColumn(
        "band", band
    )


def is_close_in_band(time_col: str, within: timedelta) -> Column:
    """Test whether rows 1 and 2 are at most ``within`` apart. A pair matches in at most one band."""
    both_replicas = col("is_guest1") & col("is_guest2")
    return ~both_replicas & (F.abs(col(f"{time_col}1") - col(f"{time_col}2")) <= within)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: timedelta,
) -> DataFrame:
    """Join rows from :func:`assign_time_bands` with equal ``keys`` and at most ``within`` apart.

    All columns except the keys and ``band`` get the suffix 1 or 2. A hot key is spread across its
    bands, and an oversized band is split into tiles.
    """
    join_keys = [*keys, "band"]
    pairs = tiled_join(
        add_column_suffix(left, 1, join_keys),
        add_column_suffix(right, 2, join_keys),
        join_keys,
    )
    return pairs.filter(is_close_in_band(time_col, within))


def count_close_rows(
    rows: DataFrame, keys: Sequence[str], time_col: str, within: timedelta
) -> DataFrame:
    """For each distinct ``keys`` and time, count the rows at most ``within`` away as ``n_close``.

    This equals a row's number of :func:`band_join` matches, including itself, but is computed from
    running totals. No pairs are generated, and a window holds only the distinct times of two bands.
    """
    time_counts = assign_time_bands(
        rows.groupBy(*keys, time_col).agg(count("*").alias("_n")), time_col, within
    )
    micros = (_time_since_year_one(time_col).cast("decimal(19, 6)") * MILLION).cast(
        "long"
    )
    window = Window.partitionBy(*keys, "band").orderBy("_micros")
    within_micros = within // _SECOND * MILLION
    frames = (
        window.rangeBetween(Window.unboundedPreceding, end)
        for end in (-within_micros - 1, 0, within_micros)
    )
    n_before_start, n_to_current, n_to_end = (
        coalesce(F.sum("_n").over(frame), lit(0)) for frame in frames
    )
    # The replica counts matches up to and including its time; the original counts the later ones.
    partial_count = when(col("is_guest"), n_to_current - n_before_start).otherwise(
        n_to_end - n_to_current
    )
    partial_counts_df = time_counts.withColumn("_micros", micros).withColumn(
        "_half", partial_count
    )
    return partial_counts_df.groupBy(*keys, time_col).agg(
        F.sum("_half").alias("n_close")
    )


def _time_since_year_one(time_col: str) -> Column:
    return col(time_col) - lit("0001-01-01").cast("timestamp_ntz")
