"""The Parquet tables in a data directory, each stored as ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.scans import repartition_small_scan

_LINES_SCHEMA = "line_no bigint, raw_line string"

# The first column of each table is its ID.
SCHEMAS = {
    "checkins": "seq bigint, user_id string, loc_id string, check_in_time timestamp_ntz",
    "headlines": "headline_id bigint, pub_date string, headline string",
    "headline_pairs": "pair_id bigint, id1 bigint, id2 bigint",
    "watch_phrases": "phrase_id bigint, phrase string",
    "token_sets": "rid bigint, side int, tokens array<string>",
    "grades": "seq bigint, student string, course string, grade double",
    "checkin_lines": _LINES_SCHEMA,
    "headline_lines": _LINES_SCHEMA,
    "stopword_lines": _LINES_SCHEMA,
    "token_set_lines": f"{_LINES_SCHEMA}, side int",
    "grade_lines": _LINES_SCHEMA,
    "transcript_lines": _LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_scan(df, [path], key=df.columns[0])
