"""Queries that compare headlines by their character bigrams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallymark.operators import shingles
from tallymark.operators.ranking import top_k_per_group
from tallymark.sources.tables import read_table


def char_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each overlapping character bigram per headline."""
    counts_df = shingles.char_shingles(_read_headlines(spark, data_dir))
    return counts_df.select(col("id").alias("headline_id"), "shingle", "n")


def shingle_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigram matches and mismatches for each pair in ``headline_pairs``."""
    headlines_df = _read_headlines(spark, data_dir)
    return shingles.shingle_match_pairs(
        read_table(spark, data_dir, "headline_pairs"), headlines_df, headlines_df
    )


def shingle_match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigram matches and mismatches for each headline and watch phrase sharing a bigram."""
    matches_df = shingles.shingle_match(
        _read_headlines(spark, data_dir), _read_watch_phrases(spark, data_dir)
    )
    return matches_df.withColumnsRenamed({"id1": "headline_id", "id2": "phrase_id"})


def nearest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 headlines per watch phrase by cosine similarity of bigram counts."""
    scores_df = shingles.shingle_cosine(
        _read_headlines(spark, data_dir), _read_watch_phrases(spark, data_dir)
    )
    scores_df = scores_df.select("id2", "id1", "score").toDF(
        "phrase_id", "headline_id", "score"
    )
    return top_k_per_group(
        scores_df, ["phrase_id"], [desc("score"), "headline_id"], k=10
    )


def _read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "headlines").drop("pub_date").toDF("id", "text")


def _read_watch_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_phrases").toDF("id", "text")
