"""Queries over the two collections in the ``token_sets`` table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallymark.analyses import consensus, records
from tallymark.operators import similarity
from tallymark.sources.tables import read_table

# Minimum Jaccard similarity for two records to match, unless a query overrides it.
THRESHOLD = 0.6


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records containing each token per side and rank tokens by ascending frequency."""
    return records.rank_vocabulary(read_table(spark, data_dir, "token_sets"))


def tokens_rarest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each record's tokens by ascending frequency across both collections."""
    ordered = records.tokens_rarest_first(read_table(spark, data_dir, "token_sets"))
    return ordered.select("side", "rid", "pos", "token", "freq", "n")


def prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from prefix tokens to the records that share them."""
    return records.build_shared_prefix_index(
        read_table(spark, data_dir, "token_sets"), THRESHOLD
    )


def candidate_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-collection candidate pairs with their overlap, union size and similarity."""
    return records.candidate_overlaps(
        read_table(spark, data_dir, "token_sets"), THRESHOLD
    )


def jaccard_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of matching records within each collection."""
    pairs = similarity.jaccard_self_join(
        read_table(spark, data_dir, "token_sets"), THRESHOLD
    )
    return pairs.drop("n_common")


def jaccard_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side 1 record with its best side 2 match, if any has similarity >= 0.3."""
    return records.find_best_matches(
        read_table(spark, data_dir, "token_sets"), threshold=0.3
    )


def jaccard_threshold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs and matched records at thresholds from 30% to 100%, for threshold tuning."""
    return records.profile_thresholds(
        read_table(spark, data_dir, "token_sets"), range(30, 101, 10)
    )


def similar_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into the connected components of the cross-collection match graph."""
    return records.cluster_matched_records(
        read_table(spark, data_dir, "token_sets"), THRESHOLD
    )


def duplicate_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate records within each collection for deduplication."""
    return records.cluster_duplicate_records(
        read_table(spark, data_dir, "token_sets"), THRESHOLD
    )


def record_group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's representative record and range of similarity to its core tokens."""
    token_sets = read_table(spark, data_dir, "token_sets")
    return consensus.profile_groups(
        token_sets, records.cluster_matched_records(token_sets, THRESHOLD)
    )


def frequent_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to three tokens, with minimum support of 10 records and 0.2%."""
    token_sets = read_table(spark, data_dir, "token_sets")
    return records.frequent_token_sets(
        token_sets, min_records=10, min_share=Fraction(1, 500)
    )
