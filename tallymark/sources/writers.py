"""Writers for the report output formats.

A report is a directory of part files that are written in parallel and are in sorted order when read
by file name. Each report is published atomically with a ``_SUCCESS`` marker and never overwrites an
existing path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, desc, lit

from tallymark.functions.numbers import decimal_text
from tallymark.functions.text import json_string
from tallymark.operators.ranking import collect_ranked
from tallymark.runtime.files import publishing


def sort_probabilities(probabilities: DataFrame) -> DataFrame:
    """Sort by location, descending probability, then user. IDs sort as strings (10 before 9)."""
    location = col("loc_id").cast("string")
    user = col("user_id").cast("string")
    return probabilities.orderBy(location, desc("prob"), user)


def sort_pairs(pairs: DataFrame) -> DataFrame:
    """Sort pairs by the first record ID, then the second."""
    return pairs.orderBy("rid1", "rid2")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort ascending by the ``key`` column. Strings sort by code point."""
    return df.orderBy(key)


def format_pair_line() -> Column:
    """Format a pair as ``(rid1,rid2)<TAB>sim``."""
    sim = decimal_text(col("sim"))
    return concat(lit("("), "rid1", lit(","), "rid2", lit(")\t"), sim)


def format_rank_line() -> Column:
    """Format a ranked result as ``student: course,rank``."""
    return concat("student", lit(": "), "course", lit(","), "rank")


def write_probabilities(probabilities: DataFrame, path: str) -> None:
    """Write ``"location"<TAB>"user,prob"`` lines as two JSON strings, at full precision."""
    value = concat_ws(",", "user_id", decimal_text(col("prob")))
    line = concat_ws(
        "\t", json_string(col("loc_id").cast("string")), json_string(value)
    )
    _write_atomically(sort_probabilities(probabilities).select(line), path, "text")


def write_top_terms(top_terms: DataFrame, path: str) -> None:
    """Write ``period<TAB>term,weight;term,weight...`` lines, periods ascending, terms by rank."""
    item = concat_ws(",", "term", decimal_text(col("weight")))
    partitioned = top_terms.repartitionByRange("period")
    periods = collect_ranked(
        partitioned, ["period"], item, "terms"
    ).sortWithinPartitions("period")
    _write_atomically(periods.select(concat_ws("\t", "period", "terms")), path, "text")


def write_term_counts(term_counts: DataFrame, path: str) -> None:
    """Write JSON Lines with ``period`` and ``counts``, a map of term to count."""
    _write_atomically(term_counts.select("period", "counts"), path, "json")


def write_similar_pairs(pairs: DataFrame, path: str) -> None:
    """Write one line per pair using :func:`format_pair_line`, sorted by record IDs."""
    _write_atomically(sort_pairs(pairs).select(format_pair_line()), path, "text")


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write one line per result using :func:`format_rank_line`, in input order."""
    _write_atomically(
        sort_by_key(ranks, "seq").select(format_rank_line()), path, "text"
    )


def write_averages(averages: DataFrame, path: str) -> None:
    """Write a headerless ``course,mean`` CSV sorted by course. Null means are left empty."""
    df = sort_by_key(averages, "course").select(
        "course", decimal_text(col("avg_grade"))
    )
    _write_atomically(
        df,
        path,
        "csv",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _write_atomically(
    df: DataFrame, path: str, file_format: str, **options: str | bool
) -> None:
    with publishing(df.sparkSession, path) as staging_path:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(staging_path, format=file_format, **options)
