"""Standard corpus queries. Each takes ``(spark, data_dir)`` and processes all ``documents``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from tallymark.llm.alignment import align_documents
from tallymark.llm.decontamination import find_contamination
from tallymark.llm.documents import read_benchmark, read_documents, read_labels
from tallymark.llm.importance import resample_documents
from tallymark.llm.language_model import score_documents
from tallymark.llm.license_templates import BASE_PHRASES
from tallymark.llm.licenses import scan_licenses
from tallymark.llm.mixing import Recipe, plan_mixture
from tallymark.llm.near_duplicates import find_near_duplicate_components
from tallymark.llm.packing import pack_documents
from tallymark.llm.quality_rules import apply_quality_rules
from tallymark.llm.repeats import find_repeats
from tallymark.llm.token_files import read_token_files, write_token_files
from tallymark.runtime.scratch import scratch_path

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 0

_SOURCE_NUMBERS = {
    "web": range(0, 8),
    "news": range(8, 13),
    "books": range(13, 17),
    "science": range(17, 20),
}
STANDARD_RECIPE = Recipe(
    domains={
        f"src{n}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for n in numbers
    },
    weights={
        "domain": {"web": 45, "news": 20, "books": 20, "science": 15},
        "lang": {"en": 55, "de": 15, "fr": 15, "es": 15},
    },
    max_epochs=2,
)


def target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id, is_target``, flagging labelled documents of good quality and not toxic."""
    is_target = (col("quality") == 1) & (col("toxic") == 0)
    return read_labels(spark, data_dir).select("doc_id", is_target.alias("is_target"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    docs = read_documents(spark, data_dir)
    return pack_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    is_holdout = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_documents(spark, data_dir), is_holdout)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows and return removal counts and a hash of the remaining text."""
    n_removed = col("n_bytes") - length("kept")
    return find_repeats(read_documents(spark, data_dir), 100).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the quality target and whether it is sampled."""
    docs = read_documents(spark, data_dir)
    return resample_documents(docs, target_labels(spark, data_dir)).drop("row_key")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), path, FILE_END_ID)
    contents = read_token_files(spark, path)
    return contents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with the standard recipe, one row per document draw."""
    return plan_mixture(read_documents(spark, data_dir), STANDARD_RECIPE).drop(
        "row_key"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    labels = read_labels(spark, data_dir).select(
        "doc_id", (col("quality") == 1).alias("is_good")
    )
    results = apply_quality_rules(read_documents(spark, data_dir), labels).drop(
        "cutoffs"
    )
    return results.withColumn("failed_rules", array_join("failed_rules", ","))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and highest match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 85% four-word shingle similarity."""
    components = find_near_duplicate_components(
        read_documents(spark, data_dir), 4, 0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlap = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), 10
    )
    item_ids = sort_array(col("items").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document and hash the alignment groups."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", groups).otherwise(sha2(groups, 256))

    aligned = align_documents(read_documents(spark, data_dir), groups_as=hash_groups)
    return aligned.withColumnRenamed("groups", "groups_sha256")
