"""Run the load jobs on a data directory's archived raw lines, writing to a scratch store.

Each query reads its store back to show the outcome for every input line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, when

from tallymark.analyses.grades import explode_grades
from tallymark.incremental.quarantine import QUARANTINE
from tallymark.jobs import loads
from tallymark.runtime.scratch import scratch_path
from tallymark.sources.store import Store
from tallymark.sources.tables import table_path


def load_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check-in lines and return each with a status: ``ok``, ``bad_time`` or ``malformed``."""
    input_path = table_path(data_dir, "checkin_lines")
    store = loads.load_checkins(spark, input_path, scratch_path(spark, "store"))
    status = when(col("check_in_time").isNull(), "bad_time").otherwise("ok")
    loaded_df = store.read(loads.CHECKINS).withColumn("status", status)
    return _union_malformed_rows(store, loaded_df, "line_no")


def load_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headline lines and return each with a status: ``ok`` or ``malformed``."""
    input_path = table_path(data_dir, "headline_lines")
    store = loads.load_headlines(spark, input_path, scratch_path(spark, "store"))
    loaded_df = store.read(loads.HEADLINES).withColumn("status", lit("ok"))
    return _union_malformed_rows(store, loaded_df, "line_no")


def load_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load token sets and return each with a status: ``ok``, ``superseded`` or ``malformed``."""
    input_path = table_path(data_dir, "token_set_lines")
    store = loads.load_token_sets(
        spark, input_path, input_path, scratch_path(spark, "store")
    )
    loaded_df = store.read(loads.TOKEN_SETS).withColumn("status", lit("ok"))
    superseded_df = store.read(loads.SUPERSEDED_TOKEN_SETS).withColumn(
        "status", lit("superseded")
    )
    enriched_df = loaded_df.union(superseded_df).withColumns(
        {"n_tokens": size("tokens"), "token_text": array_join("tokens", " ")}
    )
    return _union_malformed_rows(store, enriched_df.drop("tokens"), "line_no", "side")


def load_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load grade lines and return each with a status: ``ok``, ``no_grade`` or ``malformed``."""
    input_path = table_path(data_dir, "grade_lines")
    store = loads.load_grades(spark, input_path, scratch_path(spark, "store"))
    status = when(col("grade").isNull(), "no_grade").otherwise("ok")
    loaded_df = store.read(loads.GRADES).withColumn("status", status)
    return _union_malformed_rows(store, loaded_df, "line_no")


def load_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transcripts and flatten them to one row per entry."""
    input_path = table_path(data_dir, "transcript_lines")
    store = loads.load_transcripts(spark, input_path, scratch_path(spark, "store"))
    entries_df = explode_grades(store.read(loads.TRANSCRIPTS))
    return entries_df.select("line_no", "pos", "student", "course", "grade")


def _union_malformed_rows(
    store: Store, loaded_df: DataFrame, *key_cols: str
) -> DataFrame:
    malformed_df = store.read(QUARANTINE).select(
        *key_cols, lit("malformed").alias("status")
    )
    return malformed_df.unionByName(loaded_df, allowMissingColumns=True)
