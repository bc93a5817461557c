"""Load raw files into typed tables in a store.

A load ingests only files that the store has not processed yet, so it is idempotent and can be
rerun on a growing directory as often as needed. Malformed lines go to the store's quarantine table
in the same commit. ``line_no`` increases across all loads, so it preserves the input order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymark.jobs.deliveries import ingest_files, ingest_token_sets
from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import materialize
from tallymark.sources import layouts
from tallymark.sources.store import Commit, Store, Table

CHECKINS = Table(
    "checkins",
    "line_no bigint, user_id string, loc_id string, time_text string, check_in_time timestamp_ntz",
)
HEADLINES = Table(
    "headlines",
    "line_no bigint, pub_date string, period string, headline string",
    partition_by=("period",),
)
_TOKEN_SET_SCHEMA = "line_no bigint, side int, rid bigint, tokens array<string>"
TOKEN_SETS = Table("token_sets", _TOKEN_SET_SCHEMA, key=("side", "rid"))
SUPERSEDED_TOKEN_SETS = Table("superseded_token_sets", _TOKEN_SET_SCHEMA)
GRADES = Table("grades", "line_no bigint, student string, course string, grade double")
TRANSCRIPTS = Table(
    "transcripts",
    "line_no bigint, student string, grades array<struct<course: string, grade: double>>",
)


def load_checkins(spark: SparkSession, input_path: str, store_path: str) -> Store:
    """Load check-in files. Unparseable timestamps become null; ``time_text`` keeps the raw text."""
    return _load_table(Store(spark, store_path), input_path, layouts.CHECKIN, CHECKINS)


def load_headlines(spark: SparkSession, input_path: str, store_path: str) -> Store:
    """Load headline files into a table partitioned by year."""
    return _load_table(
        Store(spark, store_path), input_path, layouts.HEADLINE, HEADLINES
    )


def load_grades(spark: SparkSession, input_path: str, store_path: str) -> Store:
    """Load flat grade files with their input order. Non-numeric grades become null."""
    return _load_table(Store(spark, store_path), input_path, layouts.GRADE, GRADES)


def load_transcripts(spark: SparkSession, input_path: str, store_path: str) -> Store:
    """Load transcript files as one row per line, with its entries in an ordered array."""
    return _load_table(
        Store(spark, store_path), input_path, layouts.TRANSCRIPT, TRANSCRIPTS
    )


def load_token_sets(
    spark: SparkSession, first_path: str, second_path: str, store_path: str
) -> Store:
    """Load two collections of token sets. The latest line for an ID supersedes earlier ones."""

    def write_batch(commit: Commit, records: DataFrame) -> None:
        latest_line_numbers = records.groupBy("side", "rid").agg(
            F.max("line_no").alias("last_line")
        )
        records = materialize(
            join_lookup(records.drop("raw_line"), latest_line_numbers, ["side", "rid"])
        )
        is_latest = col("line_no") == col("last_line")
        commit.write(TOKEN_SETS, records.filter(is_latest))
        commit.write(SUPERSEDED_TOKEN_SETS, records.filter(~is_latest))

    return ingest_token_sets(
        Store(spark, store_path), first_path, second_path, write_batch
    )


def _load_table(
    store: Store, path: str, line_format: layouts.Layout, table: Table
) -> Store:
    def write_batch(commit: Commit, df: DataFrame) -> None:
        if table.partition_by:
            # Rebalance so that tasks do not each write a small file to every partition. Large
            # partitions are still split.
            df = df.select(table.columns).hint("rebalance", *table.partition_by)
        commit.write(table, df)

    return ingest_files(store, path, line_format, write_batch)
