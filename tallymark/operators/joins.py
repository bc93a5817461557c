"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tallymark.functions.numbers import ceil_div
from tallymark.functions.sets import coalesce_to_empty_array

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1024

# Maximum number of hot keys to collect and broadcast for tiling. If there are more, keys with less
# than 1 / _MOST_TILED_KEYS of all tiles are joined unsalted; they are too small to cause stragglers.
_MOST_TILED_KEYS = 100_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**20


def repartition_by_keys(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` across all cores ahead of an operation that multiplies the row count.

    The partition count is explicit because adaptive query execution (AQE) would derive it from the
    input size. Callers that know the workload size can set ``at_least`` to keep partitions small.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(max(shuffle_partitions, cores, at_least), *keys)


def add_column_suffix(
    df: DataFrame, suffix: int | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name not in ``keep``, to disambiguate one side of a join."""
    return df.toDF(
        *[name if name in keep else f"{name}{suffix}" for name in df.columns]
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, using null-safe equality.

    Spark broadcasts the lookup if its measured size is small. Otherwise AQE splits skewed
    partitions, which it can only do when both sides come directly from a shuffle. A plain join to a
    per-key aggregate reuses the aggregate's partitioning and is never split; the null-safe
    comparison forces a separate shuffle for the join.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, *, rest: bool = False
) -> DataFrame:
    """Filter ``rows`` to those matching ``keys``, plus some false positives, without shuffling them.

    The keys are broadcast as a Bloom filter of bounded size. Their column types must match those in
    ``rows``. If ``rest`` is true, return the exact complement: the rows that the filter rejects.
    """
    key_hash = xxhash64(*keys.columns)

    def build_bit_mask(shift: int) -> Column:
        bit_index = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = pmod(key_hash, lit(_SIEVE_WORDS))
    mask = build_bit_mask(52).bitwiseOR(build_bit_mask(58))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(
        broadcast(bloom_filter), might_contain, "left_anti" if rest else "left_semi"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    A key that repeats on both sides can produce a huge output from an input too small to be
    detected as skewed. Its rows are therefore hashed into blocks of about ``tile_rows``, and each
    pair of left and right blocks (a tile) gets its own join key. Both inputs are read twice, so they
    should be cheap to scan.
    """
    grid = _build_tile_grid(left, right, keys, tile_rows)
    if grid is None:
        return left.join(right, list(keys))
    tile_keys = [*keys, "_left_block", "_right_block"]
    left_tiles = repartition_by_keys(
        _salt_and_replicate(left, grid, keys, "_left_block", "_right_block"), *tile_keys
    )
    right_tiles = repartition_by_keys(
        _salt_and_replicate(right, grid, keys, "_right_block", "_left_block"),
        *tile_keys,
    )
    return left_tiles.join(right_tiles, tile_keys).drop("_left_block", "_right_block")


def _build_tile_grid(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame | None:
    """Return the block counts per side for keys that need multiple tiles, or None if none do."""
    is_left = col("_is_left")
    all_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    block_counts = all_keys.groupBy(*keys).agg(
        ceil_div(count_if(is_left), tile_rows).alias("_left_blocks"),
        ceil_div(count_if(~is_left), tile_rows).alias("_right_blocks"),
    )
    n_tiles = greatest("_left_blocks", lit(1)) * greatest("_right_blocks", lit(1))
    hot_keys = block_counts.filter(n_tiles > 1)
    grid = hot_keys.limit(_MOST_TILED_KEYS + 1).toArrow()
    if grid.num_rows > _MOST_TILED_KEYS:
        min_tiles = hot_keys.agg(F.sum(n_tiles) / _MOST_TILED_KEYS).scalar()
        grid = hot_keys.filter(n_tiles >= min_tiles).toArrow()
    return left.sparkSession.createDataFrame(grid) if grid.num_rows else None


def _salt_and_replicate(
    rows: DataFrame,
    grid: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    """Hash each row into one block on its own side and replicate it for every block on the other."""
    n_salts, n_replicas = (
        coalesce(f"{block_col}s", lit(1)) for block_col in (salt_col, replica_col)
    )
    return (
        rows.join(broadcast(grid), list(keys), "left")
        .filter(n_replicas > 0)
        .withColumn(salt_col, pmod(xxhash64(*rows.columns), n_salts))
        .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
        .select(*rows.columns, salt_col, replica_col)
    )


def explode_pairs(
    df: DataFrame, array_col: str, *, with_self: bool = False
) -> DataFrame:
    """Explode ``array_col`` into one row per element ``first`` and each later element ``second``.

    A single task generates all pairs for a row, so use this only on arrays of bounded length.
    """
    remaining_items = F.slice(
        array_col, col("_index") + (1 if with_self else 2), size(array_col)
    )
    exploded = df.select(
        "*", posexplode(coalesce_to_empty_array(array_col)).alias("_index", "first")
    )
    return exploded.withColumn("second", explode(remaining_items)).drop("_index")
